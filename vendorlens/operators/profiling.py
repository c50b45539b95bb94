"""Profiles of a table: shape, missing values, statistics, modes, top
values, correlations, histograms, density curves and box plots.

Every multi-column profile unpivots the table once into (column_name,
value) rows and groups by column, so all columns are profiled in one pass
instead of one job per column.  Groups are never collected whole: counts
and sums are aggregated partially before the shuffle, and quantiles use
the sorted, distributed ``exact_quantiles``.  Small per-column statistics
(at most a few rows per column) are broadcast back onto the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from vendorlens.functions.expressions import finite_or_null, nan_to_null
from vendorlens.operators.quantiles import exact_quantiles, interpolate

_INF = float("inf")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def to_long(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str] = (),
    as_type: str = "double",
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` (cast to ``as_type``) into (ids..., name, value)."""
    cast = df.select(*ids, *[F.col(c).cast(as_type).alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)


def finite_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """(ids..., column_name, value) for the finite values of ``columns``."""
    long = to_long(df, columns, ids)
    return long.withColumn("value", finite_or_null("value")).where(F.col("value").isNotNull())


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type and the table's row count."""
    cols = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.explode(F.array(*cols)).alias("c"), "row_count").select(
        "c.position", "c.column_name", "c.data_type", "row_count"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column in one aggregate.  Infinity is a value;
    NaN counts as missing."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if f.dataType.simpleString() in ("double", "float"):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*exprs)
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "null_count")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per column.

    Values are read as double; NULL and NaN are skipped, infinities kept.
    A statistic that is undefined (deviation of fewer than two values or
    of values with an infinity, a mean of both infinities) is NULL.
    """
    long = to_long(df, columns).withColumn("value", nan_to_null("value"))
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("_mean"),
        F.stddev_samp("value").alias("_std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count_if(F.abs("value") == _INF).alias("_inf"),
    )
    stats = stats.select(
        "column_name",
        "count",
        nan_to_null("_mean").alias("mean"),
        F.when(F.col("_inf") == 0, nan_to_null("_std")).alias("std"),
        "min",
        "max",
    )
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"])
    wide = qs.groupBy("column_name").agg(
        *[
            F.max(F.when(F.col("level") == q, F.col("value"))).alias(n)
            for q, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))
        ]
    )
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return named.join(stats, "column_name", "left").join(wide, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def column_modes(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of every column and its frequency;
    ties go to the smallest value (numeric order for numbers, code-point
    order for text).  A column of only NULLs gives NULL and 0."""

    def modes(long: DataFrame) -> DataFrame:
        counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
        best = counts.groupBy("column_name").agg(
            F.min(F.struct((-F.col("count")).alias("n"), F.col("value").alias("v"))).alias("m")
        )
        return best.select("column_name", F.col("m.v").alias("value"), (-F.col("m.n")).alias("frequency"))

    num = modes(to_long(df, numeric).withColumn("value", nan_to_null("value")))
    txt = modes(to_long(df, text, as_type="string"))
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(df.columns) if c in set(numeric) | set(text)],
        "position int, column_name string",
    )
    both = (
        num.select("column_name", F.col("value").alias("mode_number"), F.lit(None).cast("string").alias("mode_text"), "frequency")
        .unionByName(
            txt.select("column_name", F.lit(None).cast("double").alias("mode_number"), F.col("value").alias("mode_text"), "frequency")
        )
    )
    return (
        names.join(both, "column_name", "left")
        .select(
            "column_name",
            "mode_number",
            "mode_text",
            F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        )
    )


def top_value_counts(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of each text column with
    their counts; ties by value.  The per-column top-k runs as a grouped
    limit, so each partition sends only its own top ``k`` per column."""
    long = to_long(df, columns, as_type="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").count()
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``.

    Each pair uses the rows where both values are finite; fewer than two
    such rows or zero variance give NULL.  Every row emits one (x, y) entry
    per pair of the upper triangle (``stack``), the co-moments are
    aggregated per pair (partially, before the shuffle), and each pair's
    coefficient is written for both orders.
    """
    cols = list(columns)
    n = len(cols)
    finite = df.select(*[finite_or_null(c).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    stacked = ", ".join(f"{i}, {j}, c{i}, c{j}" for i, j in pairs)
    points = finite.selectExpr(f"stack({len(pairs)}, {stacked}) AS (i, j, x, y)")
    points = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = points.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(
        defined,
        F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
        ),
    )
    def cell(a: str, b: str):
        return F.struct(F.col(a).alias("i"), F.col(b).alias("j"), F.col("r").alias("correlation"))

    both = moments.withColumn("r", r).select(
        F.explode(
            F.when(F.col("i") == F.col("j"), F.array(cell("i", "j"))).otherwise(F.array(cell("i", "j"), cell("j", "i")))
        ).alias("c")
    ).select("c.*")
    names = F.array(*[F.lit(c) for c in cols])
    grid = df.sparkSession.range(n * n).select(
        (F.col("id") / n).cast("int").alias("i"), (F.col("id") % n).cast("int").alias("j")
    )
    grid = grid.select("i", "j", F.get(names, F.col("i")).alias("column_x"), F.get(names, F.col("j")).alias("column_y"))
    return grid.join(both, ["i", "j"], "left").select("column_x", "column_y", "correlation")


def _range_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    return long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
    ).withColumns(
        {
            "lo": F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")),
            "hi": F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")),
        }
    )


def histogram(long: DataFrame, keys: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts of ``value`` per key group.

    The bins span the group's minimum to maximum (widened by 0.5 each way
    for a constant group); the maximum falls in the last bin.  Empty bins
    are returned with count 0.  Input must hold finite values only.
    """
    keys = list(keys)
    stats = _range_stats(long, keys).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    grid = stats.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    # One row per key group: bounded by the number of profiled columns.
    placed = long.join(F.broadcast(stats.select(*keys, "lo", "w")), keys).withColumn(
        "bin",
        F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"))),
    )
    counts = placed.groupBy(*keys, "bin").count()
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w") + F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _gaussian_sum(weighted: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of Gaussian kernels over the weighted values at every point.

    ``weighted`` holds (keys, value, weight); ``points`` holds (keys, k, x,
    n, h).  Equal values are pre-grouped by the caller, and every value
    meets only the fixed set of points of its own group.
    """
    keys = list(keys)
    per_group = points.groupBy(*keys, "n", "h").agg(
        F.sort_array(F.collect_list(F.struct("k", "x"))).alias("_pts")
    )
    spread = weighted.join(F.broadcast(per_group), keys).select(
        *keys, "n", "h", "value", "weight", F.explode("_pts").alias("p")
    )
    z = (F.col("p.x") - F.col("value")) / F.col("h")
    return spread.groupBy(*keys, F.col("p.k").alias("k"), F.col("p.x").alias("x")).agg(
        (
            F.sum(F.col("weight") * F.exp(-0.5 * z * z))
            / (F.first("n") * F.first("h") * F.sqrt(F.lit(2 * 3.141592653589793)))
        ).alias("density")
    )


def kernel_density(long: DataFrame, keys: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density curve per key group at ``points`` evenly
    spaced points from the minimum to the maximum, with Scott's bandwidth
    h = s * n^(-1/5).  Groups with fewer than two values or no spread have
    no curve.  Input must hold finite values only."""
    keys = list(keys)
    stats = _range_stats(long, keys).where((F.col("n") >= 2) & (F.col("sd") > 0))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
    grid = stats.select(
        *keys, "n", "h", "_min", "_max", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")
    ).withColumn("x", F.col("_min") + F.col("k") * (F.col("_max") - F.col("_min")) / (points - 1))
    weighted = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("weight"))
    dens = _gaussian_sum(weighted, grid.select(*keys, "k", "x", "n", "h"), keys)
    return dens.select(*keys, F.col("k").cast("int").alias("k"), "x", "density")


def density_at(long: DataFrame, at: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Kernel density (as in ``kernel_density``) at given points ``at``
    holding (keys, k, x); NULL where the group has no curve."""
    keys = list(keys)
    stats = _range_stats(long, keys).where((F.col("n") >= 2) & (F.col("sd") > 0))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
    pts = at.join(stats.select(*keys, "n", "h"), keys)
    weighted = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("weight"))
    dens = _gaussian_sum(weighted, pts.select(*keys, "k", "x", "n", "h"), keys)
    return at.join(dens.select(*keys, "k", "density"), [*keys, "k"], "left")


def box_fences(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Quartiles and the 1.5 IQR fences per key group."""
    keys = list(keys)
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], keys)
    wide = qs.groupBy(*keys).agg(
        F.max(F.when(F.col("level") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("level") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("level") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.withColumns({"lower_fence": F.col("q1") - 1.5 * iqr, "upper_fence": F.col("q3") + 1.5 * iqr})


def box_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Box-plot numbers per key group: n, quartiles, whiskers (the most
    extreme observed values inside the fences) and the outlier count.
    Input must hold finite values only."""
    keys = list(keys)
    fences = box_fences(long, keys)
    inside = (F.col("value") >= F.col("lower_fence")) & (F.col("value") <= F.col("upper_fence"))
    # One row per key group: bounded by the number of profiled columns.
    marked = long.join(F.broadcast(fences), keys)
    stats = marked.groupBy(*keys, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return stats.select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def box_outliers(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct values beyond the fences per key group, with how often
    each occurs.  Input must hold finite values only."""
    keys = list(keys)
    fences = box_fences(long, keys)
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    marked = long.join(F.broadcast(fences), keys).where(outside)
    return marked.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("occurrences"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column (NULL included) with their row counts."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


__all__ = [
    "box_outliers",
    "box_stats",
    "column_modes",
    "correlation_matrix",
    "density_at",
    "describe",
    "distinct_values",
    "finite_long",
    "histogram",
    "interpolate",
    "kernel_density",
    "null_counts",
    "numeric_columns",
    "table_shape",
    "text_columns",
    "to_long",
    "top_value_counts",
]
