"""Sharding and mixing, which both rest on running totals."""

import random
import re
import zlib

from emporium.llm import mixing, sharding
from emporium.llm.prefix import running_totals

DOCS = "doc_id bigint, text string, source string, shard string, _range int"


def made_docs(n, seed=1):
    """Made-up documents: a third are copies of one text, some are null, empty or long."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = "same old text" if i % 3 == 0 else " ".join("é" * rng.randint(1, 9) for _ in range(rng.randint(0, 60)))
        if i % 17 == 0:
            text = [None, "", " \n\t", "x" * 5000][i // 17 % 4]
        rows.append((i, text, [None, "", "a", "b", "big", "big", "big"][rng.randint(0, 6)], "clash", 7))
    return rows


def test_running_totals_match_a_plain_loop(table):
    rows = [(i * 7 % 100, i % 5, None if i % 4 == 0 else "g") for i in range(100)]
    got = running_totals(table(rows, "k int, v int, g string"), ["k"], ["v"], group="g").collect()
    for row in got:
        assert row.v_before == sum(v for k, v, g in rows if g == row.g and k < row.k)


def test_shards_are_balanced_gapless_and_whole(table):
    rows = made_docs(400)
    got = sharding.shard_by_bytes(table(rows, DOCS), 5).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert sorted(r.doc_id for r in got) == sorted(texts)
    assert all(r["size"] == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in got)
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    for shard in range(5):
        part = [r for r in got if r.shard == shard]
        assert abs(sum(r["size"] for r in part) - total / 5) <= largest
        assert sorted(r.slot for r in part) == list(range(len(part)))


def test_shards_of_no_few_and_repeated_rows(table):
    assert sharding.shard_by_bytes(table([], DOCS), 4).count() == 0
    same = [(None, None, None, None, None)] * 3 + [(1, "a", "s", "", 0)] * 3
    got = sharding.shard_by_bytes(table(same, DOCS), 4).collect()
    assert len(got) == 6 and {r.shard for r in got} <= set(range(4))


def reshared(sizes, weights, repeats):
    """Targets by the rule itself: share, stop at the limit, share the excess again."""
    targets, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    excess = float(sum(sizes.values()))
    while excess > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += excess * weights[s] / total
        excess = sum(max(0.0, targets[s] - repeats * sizes[s]) for s in sizes)
        targets = {s: min(targets[s], repeats * sizes[s]) for s in sizes}
        open_ = {s for s in open_ if targets[s] < repeats * sizes[s] - 1e-9}
    return targets


def test_mix_meets_each_budget(table):
    rows = made_docs(500, seed=2)
    docs = table(rows, DOCS)
    got = mixing.mix_sources(docs, [1, 2, 3]).collect()
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[2] for r in rows}
    assert {r.doc_id: r["size"] for r in got} == words
    names = sorted({s for s in source.values() if s is not None}) + [None]
    sizes = {s: sum(w for d, w in words.items() if source[d] == s) for s in names}
    want = reshared(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, 3)
    for name in names:
        part = [r for r in got if r.source == name]
        assert all(r.source_size == sizes[name] and abs(r.target - want[name]) < 1e-6 for r in part)
        assert sum(r.taken for r in part) == round(part[0].target)
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    again = mixing.mix_sources(docs.repartition(7), [1, 2, 3]).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}


def test_mix_rows_hold_the_words_taken(table):
    docs = table(made_docs(200, seed=3), DOCS)
    plan = mixing.mix_sources(docs, [1, 2, 3])
    rows = mixing.take_mix(docs, plan)
    assert rows.columns == docs.columns
    texts, taken = {}, {r.doc_id: r.taken for r in plan.collect() if r.taken}
    for r in rows.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert {d: sum(len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in parts) for d, parts in texts.items()} == taken
    whole = {r[0]: r[1] for r in made_docs(200, seed=3)}
    assert all(whole[d].startswith(t) for d, parts in texts.items() for t in parts)


def test_mix_of_nothing(table):
    assert mixing.mix_sources(table([], DOCS), [1, 2, 3]).count() == 0
    assert [r.taken for r in mixing.mix_sources(table([(1, None, None, None, None)], DOCS), [1]).collect()] == [0]
