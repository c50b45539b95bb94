"""Exact and approximate quantiles, grouped by key columns.

Exact quantiles interpolate linearly at position q * (n - 1) of the sorted
values (0-based), the definition every threshold in the analyses uses.

Spark's ``percentile`` aggregate computes the same thing, but it holds all
distinct values of a group in one buffer on one task, which does not
scale to a column of billions of values.  ``exact_quantiles`` instead

1. counts equal values, so that a frequent value is one row;
2. sorts the distinct values by (key, value) over many partitions and stores
   them once in the shared checkpoint folder;
3. sums the counts of each (partition, key) block, which gives the first rank
   of every block and tells which block holds each wanted rank;
4. sums the counts inside those blocks only, picks the values at the wanted
   ranks and interpolates.

This is the only method, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.session import materialize

_POSITION_BITS = 33


def _numbered(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order`` and give every row its (partition, position) pair.

    Both the per-partition counts and the rows themselves are read from
    this result, so it is written once to the shared checkpoint folder:
    the numbers become stored data, identical for both readers and after
    a lost executor.
    """
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ordered = ordered.withColumns(
        {
            "_pid": F.shiftright("_id", _POSITION_BITS),
            "_pos": F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    ).drop("_id")
    return materialize(ordered)


def interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """lo + frac * (hi - lo) with the convention that a result mixing
    infinities, or putting weight on an infinity next to a different
    value, is undefined (NULL)."""
    inf = F.lit(float("inf"))
    infinite = (F.abs(lo) == inf) | (F.abs(hi) == inf)
    return (
        F.when(frac == 0, lo)
        .when(lo == hi, lo)
        .when(infinite, F.lit(None).cast("double"))
        .otherwise(lo + frac * (hi - lo))
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    levels: Sequence[float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per ``keys``.

    NULL and NaN values are ignored; infinities count as values.  Returns
    one row per key group with at least one value and per level:
    ``keys..., level, value``.
    """
    keys = list(keys)
    grouping = keys or ["_all"]
    data = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
    if not keys:
        data = data.withColumn("_all", F.lit(0))
    data = data.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = data.groupBy(*grouping, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ordered = _numbered(counts, [*grouping, "_v"])

    blocks = ordered.groupBy("_pid", *grouping).agg(F.sum("_c").alias("_rows"))
    before = Window.partitionBy(*grouping).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns(
        {
            "_start": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
            "_n": F.sum("_rows").over(Window.partitionBy(*grouping)),
        }
    )
    # A block can hold several wanted ranks; each becomes a rank inside it.
    wanted = (
        _level_positions(blocks, levels)
        .withColumn("_rank", F.explode(F.array_distinct(F.array("_lo", "_hi"))))
        .where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_rows")))
        .select(
            *[F.col(k).alias(f"_of_{k}") for k in grouping], F.col("_pid").alias("_block"), "level", "_frac",
            (F.col("_rank") == F.col("_lo")).alias("_is_lo"), (F.col("_rank") == F.col("_hi")).alias("_is_hi"),
            (F.col("_rank") - F.col("_start")).alias("_inside"),
        )
    )
    same = F.col("_pid") == F.col("_block")
    for k in grouping:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    upto = F.sum("_c").over(Window.partitionBy("_pid", *grouping).orderBy("_v"))
    picked = (
        ordered.join(wanted, same, "left_semi")
        .withColumn("_upto", upto)
        .join(wanted, same & (F.col("_inside") < F.col("_upto")) & (F.col("_inside") >= F.col("_upto") - F.col("_c")))
    )
    result = picked.groupBy(*grouping, "level").agg(
        F.max(F.when(F.col("_is_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_is_hi"), F.col("_v"))).alias("_vhi"),
        F.max("_frac").alias("_frac"),
    )
    value_at = interpolate(F.col("_vlo"), F.col("_vhi"), F.col("_frac"))
    return result.select(*keys, "level", value_at.alias("value"))


def _level_positions(df: DataFrame, levels: Sequence[float]) -> DataFrame:
    return (
        df.withColumn("level", F.explode(F.array(*[F.lit(float(q)) for q in levels])))
        .withColumn("_at", F.col("level") * (F.col("_n") - 1))
        .withColumn("_lo", F.floor("_at").cast("long"))
        .withColumn("_frac", F.col("_at") - F.col("_lo"))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
    )


def every_level(found: DataFrame, levels: Sequence[float], key: str | None = None, values: Sequence[str] = ()) -> DataFrame:
    """``found`` with a row, NULL where there were no values, for each level
    (and each of ``values`` in column ``key``)."""
    spark = found.sparkSession
    rows = [(v, float(q)) for v in values for q in levels] if key else [(float(q),) for q in levels]
    grid = spark.createDataFrame(rows, f"{key} string, level double" if key else "level double")
    return grid.join(found, [key, "level"] if key else ["level"], "left")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1..n in the given order without a single-partition
    window: a range-partitioned sort, per-partition row counts, and each
    partition's offset (a running sum over one row per partition)."""
    ordered = _numbered(df, order)
    parts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    # One row per sorted partition.
    ranked = ordered.join(F.broadcast(offsets.select("_pid", "_first", "_start")), "_pid")
    return ranked.withColumn(
        name, (F.col("_start") + F.col("_pos") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_pos", "_first", "_start")


def approx_quantiles(
    df: DataFrame,
    value: str,
    levels: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles from Spark's streaming sketch (Greenwald-Khanna).

    Each returned value is an input value whose rank lies within n /
    ``accuracy`` of q * n; the sketch's memory per group is bounded by
    ``accuracy``, not by n.  NULL and NaN values are ignored.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    data = df.select(*[F.col(k) for k in keys], v.alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    qs = F.array(*[F.lit(float(q)) for q in levels])
    grouped = data.groupBy(*keys) if keys else data.groupBy()
    sketch = grouped.agg(F.percentile_approx("_v", qs, accuracy).alias("_vals"))
    return sketch.select(
        *keys,
        F.posexplode(F.arrays_zip(qs.alias("level"), F.col("_vals").alias("value"))).alias("_i", "_z"),
    ).select(*keys, F.col("_z.level").alias("level"), F.col("_z.value").alias("value"))
