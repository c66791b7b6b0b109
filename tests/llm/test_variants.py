"""SimHash components and spelling variants against plain loops."""

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from emporium.llm import simhash, spelling

DOCS = "doc_id bigint, text string, print string, word string, n bigint"


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    found = {doc: doc for doc, _ in prints}
    moved = True
    while moved:
        moved = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2 and found[b] < found[a]:
                    found[a], moved = found[b], True
    return found


def test_fingerprints_and_components(table):
    rng = random.Random(8)
    words = ["Éa", "b", "C", "dd", "e f"]
    texts = [None, "", " \n", "one", "ONE", "two words", "long\ttext " * 70_000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 6))) for _ in range(150)]
    rows = [(i, text, "clash", "", 0) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.simhash_components(table(rows, DOCS)).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.component_id for i, r in got.items()} == plain_components([(i, plain_fingerprint(t)) for i, t in enumerate(texts)])
    assert simhash.simhash_components(table([], DOCS)).count() == 0
    again = simhash.simhash_components(table([(None, "x", "", "", 0), (7, "x", "", "", 0), (7, "x", "", "", 0)], DOCS)).collect()
    assert [r.component_id for r in again] == [7, 7, 7]


def test_close_prints_are_connected(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64)]
    for _ in range(400):
        near = rng.choice(prints)
        for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
            near ^= 1 << bit
        prints.append(near)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = {(r.a, r.b) for r in simhash.close_prints(spark.createDataFrame([(p,) for p in signed], "print bigint")).collect()}
    found = plain_components([(p, p % (1 << 64)) for p in signed])
    linked = {p: p for p in signed}
    for _ in signed:
        before = dict(linked)
        for a, b in links:
            linked[a] = linked[b] = min(linked[a], linked[b])
        if linked == before:
            break
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links) and linked == found


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts):
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows, forms = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
        rows[word] = (n, len(others))
    def root(word):
        return root(forms[word]) if word in forms else word
    return {(w, forms.get(w), root(w), n, k, counts.get(forms.get(w))) for w, (n, k) in rows.items()}


def test_spelling_variants(table, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", "123 ,;", "short words only", "Straße STRAße " * 5, "x" * 9000 + " " + ("y" * 9000 + " ") * 6 + ("y" * 8999 + " ") * 40]
    for _ in range(60):
        word = "".join(rng.choice("abÉé") for _ in range(rng.randint(5, 9)))
        for power in range(4):
            texts.append(f"{word} " * (6 * 6**rng.randint(0, power)))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "É", "bb"]) + word[at + 1:]
    rows = [(i, text, "", "clash", 0) for i, text in enumerate(texts)]
    want = plain_variants(texts)
    assert any(form and root != form for _, form, root, *_ in want)
    for tile in (256, 4):  # whole groups, and groups of many blocks
        monkeypatch.setattr(spelling, "TILE", tile)
        got = [tuple(r) for r in spelling.spelling_variants(table(rows, DOCS)).collect()]
        assert len(got) == len(want) and set(got) == want
    assert spelling.spelling_variants(table([], DOCS)).count() == 0
    assert spelling.spelling_variants(table(rows, DOCS).where(F.col("doc_id") < 4)).count() == 0
