"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the mix.  Within a source, the expected copies of
its documents are summed up in order of size, one random offset is added, and
a document is taken once for each whole number that its stretch of the sum
crosses.  The copies taken therefore follow the target closely at every size
of document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, max_repeats: float = 2
) -> DataFrame:
    """(source, source_size) rows with ``target``, the words each should give.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``budget`` times the total size.  No target passes ``max_repeats``
    times its source's size; the excess is shared by weight among the others
    until none is above.  The table has a row per source, so ordering it in
    one task is cheap.
    """
    if budget > max_repeats:
        raise ValueError("the budget cannot pass max_repeats times the sources")
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    cap = F.col("source_size") * float(max_repeats)
    # Sources reach their cap in the order of cap per weight.  The level that
    # the others share is the first that does not pass the next source's cap;
    # levels only fall after it, so it is the largest of those.
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    levels = (
        sources.withColumn("_w", weight)
        .withColumn("full_at", cap / F.col("_w"))
        .withColumn("_capped", F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
        .withColumn("_level", (F.sum("source_size").over(whole) * float(budget) - F.col("_capped")) / F.col("_open"))
        .withColumn("_shared", F.max(F.when(F.col("_level") <= F.col("full_at"), F.col("_level"))).over(whole))
    )
    level = F.coalesce("_shared", "full_at")
    return levels.select("source", "source_size", F.least(cap, level * F.col("_w")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    max_repeats: int = 2,
    seed: int = 7,
    group_docs: int = 400,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the document, 0 included and never
    above ``max_repeats``.  The same rows and ``seed`` give the same mix.  A
    null or blank text has size 0; a null source is a source of its own; an
    empty table gives an empty table.  Columns named like the new ones are
    replaced.

    Documents are numbered within (source, size class, slot) groups of about
    ``group_docs`` rows, and the groups' own sums place them in the source's
    order, so no source has to fit in one task.  The sums come from stored
    sizes, so the texts are read twice in all.
    """
    new = {"size", "source_size", "target", "copies"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    size = word_count(F.col("text")).alias("size")
    # Sizes of one class differ by about a tenth.
    size_class = F.floor(F.log2(F.col("size") + 1) * 7).cast("int")
    classed = docs.select(F.struct(*kept).alias("_row"), "source", size).withColumn("_class", size_class)
    sized = Scratch(docs.sparkSession).store(docs.select("doc_id", "source", size).withColumn("_class", size_class))
    classes = sized.groupBy("source", "_class").agg(F.count(F.lit(1)).alias("_docs"), F.sum("size").alias("_words"))
    sizes = classes.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, budget, max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target"
    )
    earlier = Window.partitionBy("source").orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        classes.withColumn("_before", F.coalesce(F.sum("_docs").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "_source", F.col("_class").alias("_of_class"), "_before", "source_size", "target",
            F.ceil(F.col("_docs") / group_docs).alias("_slots"),
        )
    )
    placed = classed.join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_of_class"))
    ).withColumn("_slot", F.pmod(F.xxhash64(F.lit(seed), "_row.doc_id"), F.col("_slots")))
    group = ["source", "_class", "_slot"]
    slots = sized.select("source", "_class", "doc_id").join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_of_class"))
    )
    slots = (
        slots.withColumn("_slot", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_slots")))
        .groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    )
    by_slot = Window.partitionBy("source", "_class").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select(
        F.col("source").alias("_s"), F.col("_class").alias("_c"), F.col("_slot").alias("_t"),
        F.coalesce(F.sum("_n").over(by_slot), F.lit(0)).alias("_ahead"),
    )
    within = Window.partitionBy(*group).orderBy("size", F.xxhash64(F.lit(seed), "_row.doc_id"), "_row.doc_id")
    numbered = placed.withColumn("_place", F.row_number().over(within)).join(
        starts,
        F.col("source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c")) & (F.col("_slot") == F.col("_t")),
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    upto = F.col("_before") + F.col("_ahead") + F.col("_place")
    copies = F.floor(upto * expected + offset) - F.floor((upto - 1) * expected + offset)
    return numbered.select("_row.*", "size", "source_size", "target", copies.cast("int").alias("copies"))
