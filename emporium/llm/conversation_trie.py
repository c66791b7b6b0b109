"""The trie of conversation prefixes, with totals of every subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.prefix import running_totals
from emporium.operators.frames import union_all
from emporium.workspace import materialize

# A path is contracted in stretches of this many levels, each round in stretches this many times as long.
STRETCH = 32
# Members of a node whose ids are joined to one text.
JOINED = 4096


def place_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1, in order of ``turn``, null first), a hash pair ``a``, ``b`` of role and text, and the text's ``size`` in bytes.

    Turns that share a number are ordered by their hashes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"), F.lit(1).alias("row"),
    )
    return running_totals(rows, ["turn", "a", "b"], ["row"], group="conv_id").select(
        "conv_id", (F.col("row_before") + 1).alias("depth"), "a", "b", "size")


def trie_nodes(placed: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for each conversation the node where it ends.

    A prefix is known by the sums of its turns' hashes, which also depend on
    the turn's depth. Each node belongs to the ``path`` of one of its
    conversations, the one that comes first in a random order. So the nodes of
    a path lie in one line, path and depth name a node, and a way down the trie
    changes paths only about as often as the logarithm of the conversations.
    """
    hashes = [F.xxhash64("depth", c, F.lit(c)).cast("decimal(20,0)").alias(c) for c in ("a", "b")]
    summed = running_totals(placed.select("conv_id", "depth", "size", *hashes), ["depth"], ["a", "b"], group="conv_id")
    prefix = lambda *sums: F.struct(*[x.cast("decimal(38,0)").alias(name) for x, name in zip(sums, "ab")])
    summed = summed.select(
        "conv_id", "depth", "size", prefix(F.col("a_before"), F.col("b_before")).alias("above"),
        prefix(F.col("a") + F.col("a_before"), F.col("b") + F.col("b_before")).alias("prefix"))
    start, no_depth = prefix(F.lit(0), F.lit(0)), F.lit(0).cast("long")
    last = summed.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("prefix", "depth").alias("prefix"))
    ends = materialize(members.where("conv_id is not null").distinct().join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("depth", no_depth).alias("depth"), F.coalesce("prefix", start).alias("prefix")), "ends")

    luck = F.struct(F.xxhash64("conv_id").alias("luck"), "conv_id")
    known = [F.min("conv_id").alias("conv_id"), F.min(luck)["conv_id"].alias("path"), F.count("*").alias("n_convs")]
    nodes = summed.groupBy("depth", "prefix", "above", "size").agg(*known)
    root = ends.agg(*known).where("n_convs > 0").select(
        no_depth.alias("depth"), start.alias("prefix"), F.lit(None).cast(summed.schema["above"].dataType).alias("above"),
        no_depth.alias("size"), "conv_id", "path", "n_convs")
    nodes = materialize(nodes.unionByName(root), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"),
                           F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    linked = materialize(nodes.join(parents, ["depth", "above"], "left").drop("above"), "nodes")
    return linked, ends.join(linked.select("depth", "prefix", "path"), ["depth", "prefix"]).select("conv_id", "path", "depth")


def rake(tree: DataFrame) -> DataFrame:
    """``tree`` without its leaves, whose totals go to their parents."""
    gains = tree.where("children = 0 and parent_path is not null").groupBy(
        F.col("parent_path").alias("path"), F.col("parent_depth").alias("depth")
    ).agg(F.count("*").alias("raked"), *[F.sum(F.col(c) + F.col(f"{c}_up")).alias(f"{c}_in") for c in ("leaves", "saved")])
    none = F.lit(0)
    return tree.where("children > 0").join(gains, ["path", "depth"], "left").select(
        "path", "depth", "parent_path", "parent_depth", (F.col("children") - F.coalesce("raked", none)).alias("children"),
        *[(F.col(c) + F.coalesce(f"{c}_in", none)).alias(c) for c in ("leaves", "saved")], "leaves_up", "saved_up")


def mark_chains(tree: DataFrame, stretch: int) -> DataFrame:
    """``tree`` with ``below``: the depth of the node on the same path that stands for this one after compressing.

    A node with one child is merged into the next node below that has another
    number of children, or that is the last of its path within the stretch of
    levels. ``<total>_below`` is what the merged nodes between the two add.
    """
    block = F.floor(F.col("depth") / stretch)
    deeper = Window.partitionBy("path", "block").orderBy(F.desc("depth"))
    merged = (F.col("children") == 1) & F.lag("depth").over(deeper).isNotNull()
    marked = tree.withColumn("block", block).withColumn("merged", merged)
    next_kept = F.last(F.when(~F.col("merged"), F.col("depth")), ignorenulls=True).over(
        deeper.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = marked.withColumn("below", next_kept)
    chain = Window.partitionBy("path", "block", "below").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    # What a node hands to its parent, without the total of the node that stays.
    handed = {c: F.col(f"{c}_up") + F.when(F.col("merged"), F.col(c)).otherwise(0) for c in ("leaves", "saved")}
    return marked.withColumns({f"{c}_below": F.coalesce(F.sum(x).over(chain), F.lit(0)) for c, x in handed.items()})


def compress(marked: DataFrame) -> DataFrame:
    """The tree that is left of ``marked`` (from ``mark_chains``) when each chain is one node.

    That node is the chain's lowest. It keeps its own totals and hands up
    what the merged nodes add to them as ``<total>_up``.
    """
    top = lambda c: F.min_by(c, "depth").alias(c)
    own = lambda c: F.max_by(c, "depth").alias(c)
    up = lambda c: F.min_by(F.col(f"{c}_below") + F.col(f"{c}_up") + F.when(F.col("merged"), F.col(c)).otherwise(0), "depth").alias(f"{c}_up")
    return marked.groupBy("path", "below").agg(
        top("parent_path"), top("parent_depth"), own("children"), own("leaves"), own("saved"), up("leaves"), up("saved"),
    ).withColumnRenamed("below", "depth")


def subtree_totals(tree: DataFrame) -> DataFrame:
    """``path``, ``depth`` and the sums of ``leaves`` and ``saved`` over the subtree of every node of ``tree``.

    ``tree`` names nodes by ``path`` and ``depth``, as ``trie_nodes`` does, and
    has ``parent_path``, ``parent_depth``, the number of ``children``, and each
    node's own ``leaves`` and ``saved``. Rounds of raking the leaves and compressing
    chains shrink it to nothing, in a number of rounds that grows with the
    logarithm of its size. Raked nodes know their totals. Merged ones get
    theirs from the node that stood for them, last rounds first.
    """
    names = ["path", "depth", "leaves", "saved"]
    tree = materialize(tree.withColumns({f"{c}_up": F.lit(0).cast("long") for c in ("leaves", "saved")}), "tree")
    rounds, stretch = [], STRETCH
    while not tree.isEmpty():
        marked = materialize(mark_chains(rake(tree), stretch), "chains")
        rounds.append((tree.where("children = 0").select(*names), marked.where("merged")))
        tree = materialize(compress(marked), "tree")
        stretch *= STRETCH
    totals = tree.select(*names)
    for raked, merged in reversed(rounds):
        known = totals.select("path", F.col("depth").alias("below"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        expanded = merged.join(known, ["path", "below"]).select(
            "path", "depth", (F.col("leaves") + F.col("leaves_below") + F.col("l")).alias("leaves"),
            (F.col("saved") + F.col("saved_below") + F.col("s")).alias("saved"))
        totals = materialize(totals.unionByName(expanded).unionByName(raked), "totals")
    return totals


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the comma-joined ids of each node, as rows come sorted by node and id."""
    for batch in batches:
        chunks: list[tuple[int, int, int, list[str]]] = []
        for path, depth, conv in zip(*(batch.column(c).to_pylist() for c in ("path", "depth", "conv_id"))):
            if not chunks or chunks[-1][:2] != (path, depth) or len(chunks[-1][3]) == JOINED:
                chunks.append((path, depth, conv, []))
            chunks[-1][3].append(str(conv))
        yield pa.record_batch([
            *[pa.array([chunk[k] for chunk in chunks], pa.int64()) for k in range(3)],
            pa.array([",".join(ids) for *_, ids in chunks], pa.string()),
        ], ["path", "depth", "first", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its texts of ids, read in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for path, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "depth", "ids"))):
            if node == (path, depth):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (path, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"path": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch([pa.array([row[k] for row in done], kind) for k, kind in enumerate(kinds.values())], [*kinds])


def end_digests(ends: DataFrame) -> DataFrame:
    """``path``, ``depth`` and ``ends_sha256`` of the nodes where conversations end.

    The digest is of their ids in ascending order, joined with commas. Tasks
    first join up to 4,096 ids each, so few rows of a node meet.
    """
    node = ["path", "depth"]
    joined = ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id").mapInArrow(
        _join_ids, "path bigint, depth bigint, first bigint, ids string")
    return joined.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(
        _digest_ids, "path bigint, depth bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node at depth d is a sequence of d turns; the root has none. ``members``
    (``conv_id``) may also name conversations without turns, which end at the root.

    Returns for each node ``conv_id`` (the least of the conversations that begin
    with it), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` in its
    subtree, itself included, ``saved_tokens`` (bytes that its subtree would repeat if every
    conversation stored its own turns) and ``ends_sha256`` of the ids that end at it.

    Turns go by ``turn``, null first, and those that share a number in an order
    fixed by their content; repeated rows are turns of their own. A null role
    or text is empty. Rows without ``conv_id`` belong to no conversation.
    Without conversations there is no node.
    """
    everyone = union_all([table.select(F.col("conv_id").cast("long")) for table in (turns, members) if table is not None])
    nodes, ends = trie_nodes(place_turns(turns), everyone)
    children = nodes.where("parent_path is not null").groupBy(
        F.col("parent_path").alias("path"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, ["path", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    totals = subtree_totals(nodes.select(
        "path", "depth", "parent_path", F.when(F.col("parent_path").isNotNull(), F.col("depth") - 1).alias("parent_depth"),
        F.col("n_children").alias("children"), F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    ))
    nobody = hashlib.sha256().hexdigest()
    return nodes.join(totals, ["path", "depth"]).join(end_digests(ends), ["path", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
