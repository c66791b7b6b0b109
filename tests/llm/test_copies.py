"""Exact duplicates, near duplicates and repeated lines against plain loops."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from emporium.llm import bag_minhash, exact_dups, line_dups, near_dups

DOCS = "doc_id bigint, text string, class string, a bigint"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_fingerprint_does_not_depend_on_the_pieces():
    text = random.Random(1).randbytes(1000)
    for prime in exact_dups.PRIMES:
        assert len({exact_dups.fingerprint(text, prime, n) for n in (7, 64, 999, 5000)}) == 1
        assert exact_dups.fingerprint(b"\0" + text, prime) != exact_dups.fingerprint(text, prime)


def test_exact_groups(table):
    texts = ["Same", "same", "sAmE", "É", "é", None, "", "long text " * 50, "Long Text " * 50, "long text " * 49 + "long texT_", "x"]
    rows = [(i, t, "extra", 0) for i, t in enumerate(texts * 3)] + [(None, "x", "", 1), (5, None, "", 1)]
    want = {}
    for i, t, *_ in rows:
        want.setdefault(ascii_lower(t), []).append(i)
    for huge in (1 << 24, 100):  # whole, and by pieces spread over tasks
        got = exact_dups.exact_duplicates(table(rows, DOCS), huge_bytes=huge, piece_bytes=64).collect()
        assert len(got) == len(rows)
        by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in want.items()}
        for r in got:
            ids = by_digest[r.text_sha256]
            keep = max(i for i in ids if i is not None)
            assert r.doc_id in ids and (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)
    assert exact_dups.exact_duplicates(table([], DOCS)).count() == 0


def test_equal_fingerprints_of_different_texts_are_told_apart(table, monkeypatch):
    monkeypatch.setattr(exact_dups, "PRIMES", (3, 3))
    rows = [(i, f"{i % 40:02d}", "", 0) for i in range(80)]
    got = exact_dups.exact_duplicates(table(rows, DOCS)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(i, i % 40 + 40, 2) for i in range(80)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    agree, true = [], []
    for trial in range(60):
        items = rng.integers(0, 2**40, 40).astype(np.uint64)
        a, b = rng.integers(1, 30, 40), rng.integers(1, 30, 40)
        b[:20] = a[:20]
        bag = np.repeat([0, 1], 40)
        s = bag_minhash.signatures(bag, np.tile(items, 2), np.concatenate([a, b]), 2, 256)
        agree.append((s[0] == s[1]).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree) - np.mean(true)) < 0.01


def test_signatures_do_not_depend_on_company():
    items = np.arange(1, 500, dtype=np.uint64)
    alone = bag_minhash.signatures(np.zeros(3, np.int64), items[:3], np.array([1, 4, 700]), 1, 64)
    bag = np.concatenate([np.zeros(3, np.int64), np.ones(499, np.int64)])
    both = bag_minhash.signatures(bag, np.concatenate([items[:3], items]), np.array([1, 4, 700] + [1] * 499), 2, 64)
    assert (alone[0] == both[0]).all()


def runs(text):
    words = ascii_lower(text).split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_match_all_pairs(table):
    rng = random.Random(9)
    words = ["w%d" % i for i in range(300)]
    texts = []
    for group in range(30):
        base = [rng.choice(words) for _ in range(rng.choice([3, 5, 30, 120, 400]))]
        for copy in range(rng.choice([1, 2, 6])):
            text = list(base)
            for _ in range(rng.randint(0, len(base) // 30)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    texts += [None, "", " \n", None, "spam " * 3000, "Spam " * 2900, texts[0].upper(), texts[3]]
    got = {r.doc_id: r for r in near_dups.near_duplicates(table([(i, t, "c", 1) for i, t in enumerate(texts)], DOCS)).collect()}
    bags, top = [runs(t) for t in texts], list(range(len(texts)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and bags[j] and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                a, b = sorted((find(i), find(j)))
                top[b] = a
    assert {i: r.class_id for i, r in got.items()} == {i: find(i) for i in range(len(texts))}
    sizes = Counter(find(i) for i in range(len(texts)))
    assert all(r.class_size == sizes[r.class_id] for r in got.values())


def test_near_duplicates_of_odd_tables(table):
    assert near_dups.near_duplicates(table([], DOCS)).count() == 0
    got = near_dups.near_duplicates(table([(1, "a b", "", 0), (1, "a b", "", 0), (None, "c", "", 0)], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.class_size) for r in got) == [(0, 0, 1), (1, 1, 2), (1, 1, 2)]


PRINTS = "doc_id bigint, content binary, bands array<bigint>, elements binary"


def test_links_beside_a_text_that_meets_many_others(table):
    """Two similar texts share only a band in which a third, like neither, meets far more texts."""
    hub, x, y = np.arange(100), np.arange(15, 115), np.arange(20, 120)
    rows = [(0, b"hub", [1, *range(10, 30)], hub), (1, b"x", [1], x), (2, b"y", [1], y)]
    rows += [(b, b"other%d" % b, [b], np.arange(1000 * b, 1000 * b + 50)) for b in range(10, 30)]
    prints = table([(i, c, b, e.astype(np.uint32).tobytes()) for i, c, b, e in rows], PRINTS)
    found = near_dups.similar_texts(prints).collect()
    assert {bytes(r["node"]): bytes(r["class"]) for r in found} == {b"x": b"x", b"y": b"x"}


def test_many_pairs_in_one_band(table):
    rows = [(n, b"%02d" % n, [1], np.arange(100) + 1000 * (n // 2) + n % 2) for n in range(80)]
    prints = table([(i, c, b, e.astype(np.uint32).tobytes()) for i, c, b, e in rows], PRINTS)
    found = near_dups.similar_texts(prints).collect()
    assert {bytes(r["node"]): bytes(r["class"]) for r in found} == {b"%02d" % n: b"%02d" % (n // 2 * 2) for n in range(80)}


def test_possible_links_leave_out_no_similar_pair(table):
    rng = np.random.default_rng(2)
    sets = []
    for n in range(150):
        own = rng.permutation(60)[:rng.integers(45, 61)]
        sets.append(np.concatenate([own, 1000 * n + 100 + np.arange(rng.integers(0, 8))]).astype(np.uint32).tobytes())
    names = [b"%03d" % n for n in range(len(sets))]
    texts = table([(name, name, own) for name, own in zip(names, sets)], "node binary, class binary, elements binary")
    got = {(bytes(r.a), bytes(r.b)) for r in near_dups.possible_links(texts).collect()}
    want = {(a, b) for i, a in enumerate(names) for j, b in enumerate(names)
            if i < j and near_dups.overlap(sets[i], sets[j]) >= 0.8}
    assert want and want <= got


def test_texts_of_one_class_do_not_meet(table):
    """Twice as many copies make about twice as many meetings, not four times, and none is lost."""
    def meet(copies):
        rows = [(1, 0, 100, b"c%d" % n, b"copies") for n in range(copies)] + [(1, 0, 100, b"x", b"x"), (1, 0, 100, b"y", b"y")]
        rows += [(2, 1, 100, b"c%d" % n, b"copies") for n in range(copies)]  # an element of no other class
        rare = table(rows, "element bigint, place bigint, size bigint, node binary, class binary")
        found = near_dups.meetings(rare).where("class != class_b").collect()
        pairs = {tuple(sorted((bytes(r.node), bytes(r.node_b)))) for r in found}
        assert pairs == {tuple(sorted((b"c%d" % n, other))) for n in range(copies) for other in (b"x", b"y")} | {(b"x", b"y")}
        return near_dups.meetings(rare).count()

    assert meet(400) < 2.2 * meet(200)


def test_chains_are_one_class(spark):
    links = spark.createDataFrame([(f"{i:03d}", f"{i + 1:03d}") for i in range(40)] + [("x", "y")], "a string, b string")
    got = {r["node"]: r["class"] for r in near_dups.classes(links).collect()}
    assert got == {**{f"{i:03d}": "000" for i in range(41)}, "x": "x", "y": "x"}


def without_repeats(docs):
    """Remove repeated three-line windows one by one."""
    first, left = {}, {}
    for d, text in sorted(docs.items()):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for at in range(len(filled) - 2):
            places = filled[at:at + 3]
            key = tuple(lines[i].strip(" ") for i in places)
            if key in first:
                gone |= set(places) - (set(first[key][1]) if first[key][0] == d else set())
            else:
                first[key] = (d, places)
        left[d] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return left


@pytest.mark.parametrize("share", [1, 50, 1_000])  # no window is frequent, some are, all are
def test_repeated_lines(table, monkeypatch, share):
    monkeypatch.setattr(line_dups, "FREQUENT_SHARE", share)
    rng = random.Random(4)
    docs = {d: "\n".join(rng.choice(["a", "b ", "c", "", "long line"]) for _ in range(rng.randint(1, 25))) for d in range(60)}
    docs |= {100: "", 101: "one\ntwo\nthree", 102: "zero\none\n\ntwo\n three\nfour", 103: "\n".join(["again"] * 9)}
    got = line_dups.remove_repeated_lines(table([(d, t, "", 0) for d, t in docs.items()] + [(200, None, "", 0)], DOCS)).collect()
    assert {r.doc_id: r.text for r in got} == {**without_repeats(docs), 200: None}
    assert next(r for r in got if r.doc_id == 102).removed == [1, 3, 4]
    assert next(r for r in got if r.doc_id == 200).n_lines == 0
    assert line_dups.remove_repeated_lines(table([], DOCS)).count() == 0


def test_repeated_sentences_within_lines(table):
    passage = "The river rose in the night. By noon it had reached the lower mill and the road. Nobody crossed before the next week."
    short = "Yes. No. See below."
    docs = {
        1: f"First of all. {passage} {short} So much for that.",
        2: f"Another start. {passage} Another end.\nlast line",
        3: f"A third one. {short} It stays.",
        4: passage.replace(". ", ", "),
        5: passage.replace(". ", ", "),
    }
    got = {r.doc_id: r for r in line_dups.remove_repeated_lines(table([(d, t, "", 0) for d, t in docs.items()], DOCS)).collect()}
    assert [got[d].text for d in (1, 3, 4)] == [docs[d] for d in (1, 3, 4)]
    assert (got[2].text, got[2].n_lines, got[2].removed) == ("Another start. Another end.\nlast line", 2, [])
    assert (got[5].text, got[5].removed) == ("", [0])
