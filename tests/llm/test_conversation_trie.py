"""The trie of conversations against one built by plain loops. All turns are made up for the tests."""

import hashlib
import random

from emporium.llm.conversation_trie import conversation_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, path bigint"


def plain_trie(convs):
    """Every node's row by plain loops over ``convs``: id to list of (role, text)."""
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs_of in members.items():
        subtree = [other for other in members if other[:len(node)] == node]
        children = [other for other in subtree if len(other) == len(node) + 1]
        leaves = [a for a in subtree if not any(len(b) == len(a) + 1 and b[:len(a)] == a for b in subtree)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(map(str, sorted(c for c in convs_of if len(convs[c]) == len(node))))
        rows.add((min(convs_of), len(node), min(members[node[:-1]]) if node else None, len(convs_of), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(convs):
    return [(conv, place, role, text, "clash", 0) for conv, turns in convs.items() for place, (role, text) in enumerate(turns)]


def check(spark, table, convs):
    members = spark.createDataFrame([(c,) for c in convs], "conv_id bigint")
    got = [tuple(r) for r in conversation_trie(table(rows_of(convs), TURNS), members).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(convs)


def test_random_conversations(spark, table):
    rng = random.Random(5)
    convs = {rng.randrange(10**6): [("user", rng.choice(["a", "é", ""])) for _ in range(rng.randrange(9))] for _ in range(150)}
    check(spark, table, convs)


def test_long_chains_and_many_copies(spark, table):
    long = [("user", str(i)) for i in range(150)]
    convs = {100 + d: long[:d] for d in range(0, 150, 3)}  # each one goes on from the last
    convs |= {1000 + d: [*long[:d], *[("branch", "x")] * (149 - d)] for d in range(0, 140, 20)}  # side branches of falling length
    convs |= {2000 + k: long[:2] for k in range(60)}
    check(spark, table, convs)


def test_order_nulls_and_repeated_rows(table):
    rows = [
        (1, 5, "user", None, "", 0), (1, None, None, "first", "", 0), (1, 5, "user", None, "", 0),
        (2, 1, "", "first", None, None), (2, 2, "user", "", None, None), (2, 3, "user", "", None, None),
        (None, 1, "user", "nobody's", "", 0),
    ]
    got = sorted(conversation_trie(table(rows, TURNS)).collect(), key=lambda r: r.depth)
    assert [(r.conv_id, r.depth, r.n_convs) for r in got] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 2)]
    assert got[0].saved_tokens == len("first") and got[3].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert conversation_trie(table([], TURNS)).count() == 0
