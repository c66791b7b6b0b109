"""URL rules and web archives."""

import base64
import hashlib
import io
import random
import re
import zipfile

import pyarrow as pa
import pytest

from emporium.llm import archives, url_rules
from emporium.llm.jobs import URL_RULES

PAGES = "page_id bigint, url string, html string, host string, rule string"


def judged(url, rules):
    """Host, path, rule and verdict by trying every rule."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h + p), v == "block", h + p, v) for h, p, v in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_match_trying_every_rule(table):
    rng = random.Random(2)
    rules = URL_RULES + [("a.net", "/en", "block"), ("b.a.net", "", "allow"), ("net", "/long/path/", "allow"), ("a.net", "/en", "allow")]
    urls = [None, "", "no scheme", "http://", "HTTP://A.NET", "http://a.net?x=/", "x://É.net/", "http://a.b.c.net/en/1#://", "ftp://net/"]
    for _ in range(300):
        host = ".".join(rng.choice(["a", "B", "net", "org", "example", "com", ""]) for _ in range(rng.randint(1, 5)))
        urls.append(f"http://{host}/" + "/".join(rng.choice(["en", "de", "fr", "long", "path", ""]) for _ in range(3)))
    pages = table([(i, u, "", "clash", "clash") for i, u in enumerate(urls)] + [(1, "http://x.net/", "", "", "")], PAGES)
    got = url_rules.judge_urls(pages, table(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        if r.page_id != 1:
            assert (r.host, r.path, r.rule, r.verdict) == judged(urls[r.page_id], rules), urls[r.page_id]
    none = table([], "host string, path string, verdict string")
    assert {r.verdict for r in url_rules.judge_urls(pages, none).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), none).count() == 0


def test_rules_of_many_shapes(table):
    rng = random.Random(3)
    name = lambda parts: ".".join(rng.choice("ab") for _ in range(parts))
    rules = [(name(rng.randint(1, 6)), "/" + "p" * rng.randint(0, 150), rng.choice(["block", "allow"])) for _ in range(1_500)]
    urls = [f"http://{name(rng.randint(1, 8))}/{'p' * rng.randint(0, 200)}" for _ in range(100)]
    pages = table([(i, u, "", "", "") for i, u in enumerate(urls)], PAGES)
    got = url_rules.judge_urls(pages, table(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: judged(u, rules) for i, u in enumerate(urls)}


def test_archives_on_storage_that_arrow_names_otherwise(monkeypatch):
    monkeypatch.setattr(archives.fs, "FileSystem", type("Named", (), {"from_uri": staticmethod(lambda path: path)}))
    assert [archives.file_store(p) for p in ("s3a://b/s3a://c", "s3n://b/c", "s3://b/c", "/s3a/c", "hdfs://h/c")] == [
        "s3://b/s3a://c", "s3://b/c", "s3://b/c", "/s3a/c", "hdfs://h/c"]


@pytest.mark.parametrize("large", [False, True])
def test_members_of_a_foreign_package(large):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        with package.open("a", "w", force_zip64=large) as member:
            member.write(b"first")
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        for i in range(70_000 if large else 3):  # more entries than the short directory end can count
            package.writestr(f"dir/{i}", b"%d" % i)
        package.comment = b"note"
    file = pa.BufferReader(data.getvalue())
    members = archives.package_members(file)
    assert "packed" not in members and len(members) == (70_001 if large else 4)
    assert file.read_at(members["a"][1], members["a"][0]) == b"first"
    assert file.read_at(members["dir/2"][1], members["dir/2"][0]) == b"2"


def test_pages_come_back_from_packages(spark, table, tmp_path):
    rows = [(i, f"http://x/{i}\r\nX: y", f"<p>{i % 7}é</p>" * (i % 7), "", "") for i in range(60)]
    rows += [(100, None, None, "", ""), (101, "u", "", "", ""), (102, "u", "big " * 100_000, "", "")]
    packages = archives.write_packages(table(rows, PAGES), str(tmp_path / "new"), package_bytes=700)
    assert packages.count() > 3
    with zipfile.ZipFile(packages.first().path) as package:
        assert package.testzip() is None
    got = archives.payload_sizes(archives.read_packages(packages)).collect()
    html = {r[0]: (r[2] or "").encode() for r in rows}
    assert sorted(r.page_id for r in got) == sorted(html)
    for r in got:
        last = max(i for i, t in html.items() if t == html[r.page_id])
        digest = base64.b32encode(hashlib.sha1(html[r.page_id]).digest()).decode()
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), digest)
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == last else ("revisit", last))
    payloads = {r.page_id: r.payload for r in archives.read_packages(packages).collect() if r.record_type == "response"}
    assert all(payload == html[i] for i, payload in payloads.items())


def test_archives_of_odd_tables(table):
    assert archives.archive_pages(table([], PAGES)).count() == 0
    got = archives.payload_sizes(archives.archive_pages(table([(None, None, None, "", ""), (1, "u", "a", "", ""), (1, "u", "a", "", "")], PAGES)))
    assert sorted((r.page_id or 0, r.record_type) for r in got.collect()) == [(0, "response"), (1, "response"), (1, "response")]
