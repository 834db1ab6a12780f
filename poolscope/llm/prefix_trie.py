"""The trie of conversation beginnings, with totals for every subtree.

Conversations that start alike share the nodes of their common turns.  Totals
of subtrees are rolled up in bands of fixed height: a node adds its values only
to its ancestors within its band, then the totals of band roots are rolled up in
the same way, with bands as steps, and handed down to the band above.  So a
node meets at most ``HEIGHT`` ancestors at once, and the number of passes grows
with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.session import materialize

HEIGHT = 8
# Turns of one conversation that are put in order together.
TURN_BLOCK = 4096
# Conversation ids whose digests are prepared together.
ID_BLOCK = 4096
VALUES = ("leaves", "saved")


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth: conv_id, depth, the 128-bit hash of
    the turns up to there (high, low), and the code points of the last one's text.

    A long conversation is ordered in blocks of turn numbers, so no task has to
    sort or add up all of it.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"))
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 62))))
    order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = rows.withColumn("place", F.row_number().over(order))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def offsets(of: DataFrame, *sums: Column) -> DataFrame:
        """For each block, what the conversation's earlier blocks add up to."""
        return of.groupBy("conv_id", "block").agg(*sums)

    counts = offsets(rows, F.count("*").alias("n")).select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    deep = placed.join(counts, ["conv_id", "block"]).withColumn("depth", F.col("earlier") + F.col("place"))
    # The hash of a beginning combines those of its turns, each with its depth.
    deep = deep.select("conv_id", "block", "depth", "size", F.xxhash64("depth", "a", "b").alias("high"), F.xxhash64("b", "depth", "a").alias("low"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    inside = deep.withColumns({"high": F.bit_xor("high").over(so_far), "low": F.bit_xor("low").over(so_far)})
    sums = offsets(deep, F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low")).select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("high", "low")))
    paths = inside.join(sums, ["conv_id", "block"]).select(
        "conv_id", "depth", F.col("high").bitwiseXOR(F.col("high_before")).alias("high"), F.col("low").bitwiseXOR(F.col("low_before")).alias("low"), "size")
    members = rows.select("conv_id")
    if conversations is not None:
        members = members.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    return paths.union(members.distinct().select("conv_id", zero, zero, zero, zero))


def _subtree_totals(paths: DataFrame, values: DataFrame, deepest: int, height: int) -> DataFrame:
    """Totals of ``VALUES`` over the subtree of each node.

    A node is named by its smallest conversation and its depth.  ``paths`` says
    which node (``node``) each conversation passes at each depth; ``values``
    has node, depth and the values.
    """
    # A conversation adds the values of the nodes named after it; from some depth on, all its nodes are.
    known = paths.join(values.withColumnRenamed("node", "conv_id"), ["conv_id", "depth"], "left").withColumn(
        "band", F.floor(F.col("depth") / height))
    bands = known.groupBy("conv_id", "band").agg(F.collect_list(F.struct("depth", "node", *VALUES)).alias("steps"))

    def from_below(value: str) -> Column:
        below = F.filter("steps", lambda s: s["depth"] >= F.col("top.depth"))
        return F.aggregate(below, F.lit(0).cast("long"), lambda total, s: total + F.coalesce(s[value], F.lit(0))).alias(value)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node", "depth").agg(*(F.sum(v).alias(v) for v in VALUES))

    own = F.exists("steps", lambda s: s["node"] == F.col("conv_id"))
    within = summed(bands.where(own).withColumn("top", F.explode("steps")).select("top.node", "top.depth", *map(from_below, VALUES)))
    if deepest < height:
        return within
    within = materialize(within)
    at_root = F.col("depth") % height == 0
    step = (F.col("depth") / height).cast("long").alias("depth")
    complete = _subtree_totals(paths.where(at_root).select("conv_id", step, "node"), within.where(at_root).select("node", step, *VALUES),
                               deepest // height, height)
    # Each band root hands its total to its ancestors in the band above.
    roots = complete.where("depth > 0").select(F.col("node").alias("conv_id"), (F.col("depth") - 1).alias("band"), *VALUES)
    handed = roots.join(bands.select("conv_id", "band", "steps"), ["conv_id", "band"]).select(F.explode("steps").alias("top"), *VALUES)
    return summed(within.unionByName(handed.select("top.node", "top.depth", *VALUES)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number,
    null first; equal numbers by a hash of their content.  A null role or text
    counts as empty.  ``conversations`` may name further conversations by
    conv_id, which have no turns.  Rows without a conv_id take no part, an empty
    table gives no nodes, and other columns are ignored.

    A node is a distinct sequence of first turns; the root has none.  Nodes have
    conv_id (the smallest that starts so; with depth it names the node), depth,
    parent_conv_id, n_convs, n_children, and over the subtree with its top
    n_leaves and saved_tokens: the code points of texts that need no second
    pass if each node is processed once for all its conversations.  Ends have
    conv_id, depth, and member, a conversation that ends at that node.
    """
    paths = materialize(turn_paths(turns, conversations))
    # Conversations that are equal as a whole follow one path, which counts for all of them.
    last = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor(F.xxhash64("depth", "high", "low")).alias("whole"))
    last = materialize(last)
    equal = materialize(last.groupBy("whole", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    single = paths.join(equal.select("conv_id", "copies"), "conv_id")
    nodes = materialize(single.groupBy("depth", "high", "low").agg(
        F.min("conv_id").alias("node"), F.sum("copies").alias("n_convs"), F.max("size").alias("size")))
    passed = materialize(single.join(nodes.select("depth", "high", "low", "node"), ["depth", "high", "low"]).select("conv_id", "depth", "node"))
    above = passed.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    named = nodes.select(F.col("node").alias("conv_id"), "depth", "n_convs", "size").join(above, ["conv_id", "depth"], "left")
    named = materialize(named)
    children = named.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    counted = materialize(named.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    values = counted.select(F.col("conv_id").alias("node"), "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(passed, values, deepest, height).withColumnRenamed("node", "conv_id")
    result = counted.join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    ends = last.withColumnRenamed("conv_id", "member").join(equal.select("whole", "depth", "conv_id"), ["whole", "depth"])
    ends = ends.join(passed, ["conv_id", "depth"]).select(F.col("node").alias("conv_id"), "depth", "member")
    return result, ends


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending member ids at each node, comma-joined, as ends_sha256.

    Ids are joined in blocks of neighbouring numbers first, and the blocks of a
    node then pass one by one through its digest, so no list is held whole.
    """
    block = F.floor(F.col("member") / ID_BLOCK)
    parts = ends.groupBy("conv_id", "depth", block.alias("block")).agg(F.array_join(F.array_sort(F.collect_set("member")), ",").alias("ids"))

    def digest(batches):
        node, found = None, None
        for batch in batches:
            rows = []
            for conv_id, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv_id, depth) == node:
                    found.update(b",")
                else:
                    if node:
                        rows.append((*node, found.hexdigest()))
                    node, found = (conv_id, depth), hashlib.sha256()
                found.update(ids.encode())
            yield _digests(rows)
        if node:
            yield _digests([(*node, found.hexdigest())])

    return (parts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["conv_id", "depth", "ends_sha256"])
