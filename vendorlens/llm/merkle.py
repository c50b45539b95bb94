"""Merkle manifest of a dataset: one root digest for all rows, and for each
row the proof that it belongs to it.

The rows of each group form a binary tree, in order; the roots of the groups,
in group order, form another one above.  A level of a tree is kept as strings:
an aligned block of nodes holds their digests, in hexadecimal and one after
the other, in one string.  Substrings of two digests hash to the parents, and
the substring beside a node's own is its sibling.  The roots of the blocks are
the nodes of a smaller tree, which is built in the same way.

A node without a partner is hashed alone.  Hexadecimal digits of digests are
what gets hashed, not the bytes they stand for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch, without

DIGITS = 64
#: Nodes of a block are 2 to this power, which bounds what a task holds at once.
BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS
STEP = "struct<left:string,right:string>"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns' values as text, each preceded by its length in
    bytes and a colon; a null is a dash, so that no two rows read alike."""

    def written(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof from leaf to root, as one string."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def add_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` and ``proof``.

    ``proof`` lists one step for each level between leaf and root, with the
    sibling to the left or to the right, or neither for a node without partner.
    Columns of these names are replaced.  All columns pass through the
    shuffles, so leave long texts out.

    Rows of a group stand in the order of ``order`` (null first), those equal in
    it by their digests.  A null group is a group, the first one.  Repeated rows
    are leaves of their own.  An empty table gives an empty table.
    """
    leaves = without(leaves, "subroot", "root", "proof")
    scratch = Scratch(leaves.sparkSession)
    whole_row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")
    trees = _trees(leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("node"), whole_row), scratch)
    tops = trees.groupBy("group").agg(F.min("root").alias("node"))
    one_tree = tops.select(F.lit(0).alias("group"), F.col("group").alias("order"), "node", F.struct("group").alias("row"))
    above = _opened(_trees(one_tree, scratch)).select(
        F.col("row.group").alias("of_group"), F.col("proof").alias("last_steps"), F.col("root").alias("last_root")
    )
    joined = trees.join(above, F.col("group").eqNullSafe(F.col("of_group"))).select(
        "members", "levels", F.concat("above", "last_steps").alias("above"), F.col("root").alias("subroot"), F.col("last_root").alias("root")
    )
    return _opened(joined, "subroot").select("row.*", "subroot", "root", "proof")


def _placed(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """``nodes`` with their ``place`` in the group, from 0, and the group's size.

    Rows are sorted over many partitions; a group's rows in a partition follow
    one another, so the counts of the partitions before give the places.
    """
    ordered = nodes.repartitionByRange("group", "order").sortWithinPartitions("group", "order", "node")
    laid = scratch.store(ordered.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    runs = laid.groupBy(part.alias("p"), F.col("group").alias("g")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    # A group has at most one run in each partition, so these windows stay small.
    whole = Window.partitionBy("g")
    before = F.sum("n").over(whole.orderBy("p").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("g", "p", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))
    return laid.join(starts, (part == F.col("p")) & F.col("group").eqNullSafe(F.col("g"))).select(
        *nodes.columns, (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size"
    )


def _digest(level: Column, place: Column) -> Column:
    return F.substr(level, place * DIGITS + 1, F.lit(DIGITS))


def _parents(level: Column) -> Column:
    """The next level of a block: digests of neighbouring pairs."""
    last = F.floor((F.octet_length(level) - 1) / (2 * DIGITS)).cast("int")
    pair = lambda i: F.sha2(F.substr(level, i * (2 * DIGITS) + 1, F.lit(2 * DIGITS)), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), last), pair), "").cast("binary")


def _blocks(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Blocks of neighbouring nodes with all their levels; the last level is
    the block's root.  In a group of one block, levels end at a single node."""
    members = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
    gathered = _placed(nodes, scratch).groupBy("group", F.shiftright("place", BLOCK_LEVELS).alias("block"), "size").agg(members.alias("members"))
    # Levels above n nodes: the binary digits of n - 1.
    height = F.when(F.col("size") > 1, F.length(F.bin(F.least("size", F.lit(BLOCK)) - 1))).otherwise(0)
    # Bytes, since a position in them is found at once; in text it is counted out.
    lowest = F.array(F.array_join("members.node", "").cast("binary"))
    levels = F.aggregate(
        F.array_repeat(F.lit(0), height), lowest, lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1))))
    )
    return scratch.store(gathered.select("group", "block", "size", F.col("members.row").alias("members"), levels.alias("levels")))


def _trees(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """The blocks of (group, order, node, row) nodes, with the steps from the
    block's root to the ``root`` of its group (``above``)."""
    blocks = _blocks(nodes, scratch)
    top = F.element_at("levels", -1).cast("string")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        return blocks.select("group", "members", "levels", F.array().cast(f"array<{STEP}>").alias("above"), top.alias("root"))
    tops = blocks.select("group", F.col("block").alias("order"), top.alias("node"), F.struct("group", "block").alias("row"))
    above = _opened(_trees(tops, scratch)).select(
        F.col("row.group").alias("of_group"), F.col("row.block").alias("of_block"), F.col("proof").alias("above"), "root"
    )
    mine = F.col("group").eqNullSafe(F.col("of_group")) & (F.col("block") == F.col("of_block"))
    return blocks.join(above, mine).select("group", "members", "levels", "above", "root")


def _opened(blocks: DataFrame, *more: str) -> DataFrame:
    """A row for each node of the blocks, with its ``proof``."""

    def step(level: Column, place: Column) -> Column:
        beside = _digest(level, place.bitwiseXOR(F.lit(1))).cast("string")
        right = place % 2 == 0
        return F.struct(F.when(right, "").otherwise(beside).alias("left"), F.when(right, beside).otherwise("").alias("right"))

    each = blocks.select("levels", "above", "root", *more, F.posexplode("members").alias("place", "row"))
    below = F.slice("levels", 1, F.size("levels") - 1)
    inside = F.transform(below, lambda level, i: step(level, F.call_function("shiftright", F.col("place"), i)))
    return each.select("row", *more, "root", F.concat(inside, "above").alias("proof"))
