"""Lasting changes in the level of weekly sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers, so that equal cuts compare as equal.
EXACT = "decimal(38,0)"


def demand_level_shifts(sales: DataFrame, side: int = 4, least_explained: float = 0.2) -> DataFrame:
    """For each brand the week from which its weekly units moved most clearly to
    another level, with the mean before and after.

    Weeks are counted back from the latest sale.  A cut with at least ``side``
    weeks before and after it leaves squared differences from the two means; the
    best cut leaves fewest.  With running sums ``s`` of ``k`` of ``n`` weeks and
    the whole sum ``S``, that is the one with the largest (n s - k S)^2 / (k (n - k)).
    ``explained`` is the share of the squared differences that it removes, and the
    brand has ``shifted`` if that is at least ``least_explained``.

    Sales are summed per brand and week before a brand's weeks are put in a row.
    """
    first, last = sales.agg(F.min("SalesDate"), F.max("SalesDate")).first()
    weeks = ((last - first).days + 1) // 7 if last else 0
    age = F.datediff(F.lit(last), "SalesDate")
    week = (weeks - 1 - F.floor(age / 7)).cast("int")
    weekly = sales.groupBy("Brand", F.when(week >= 0, week).alias("week")).agg(F.sum("SalesQuantity").alias("units"))
    sold = F.map_from_entries(F.collect_list(F.when(F.col("week").isNotNull(), F.struct("week", "units"))))
    numbers = F.sequence(F.lit(0), F.lit(max(weeks, 1) - 1))
    series = weekly.groupBy("Brand").agg(sold.alias("sold")).select(
        "Brand", F.transform(numbers, lambda i: F.coalesce(F.element_at("sold", i), F.lit(0)).cast(EXACT)).alias("units")
    )
    total = lambda values: F.aggregate(values, F.lit(0).cast(EXACT), lambda a, x: (a + x).cast(EXACT))
    summed = series.select("Brand", "units", total(F.col("units")).alias("sum"), total(F.transform("units", lambda x: x * x)).alias("squares"))

    def gain(k: Column, before: Column) -> Column:
        """n times what a cut after ``k`` weeks removes, times k (n - k)."""
        apart = (before * weeks - F.col("sum") * k).cast(EXACT)
        return (apart * apart).cast(EXACT)

    def better(best: Column, units: Column, i: Column) -> Column:
        k, before = i + 1, (best["running"] + units).cast(EXACT)
        now, width = gain(k, before), (k * (weeks - k)).cast(EXACT)
        allowed = (k >= side) & (k <= weeks - side)
        ahead = allowed & (best["k"].isNull() | (now * best["width"] > best["gain"] * width))
        pick = lambda new, old: F.when(ahead, new).otherwise(best[old]).alias(old)
        return F.struct(before.alias("running"), pick(k, "k"), pick(before, "before"), pick(now, "gain"), pick(width, "width"))

    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    start = F.struct(
        F.lit(0).cast(EXACT).alias("running"), none("int", "k"), none(EXACT, "before"), none(EXACT, "gain"), none(EXACT, "width")
    )
    numbered = F.transform("units", lambda x, i: F.struct(x.alias("x"), i.alias("i")))
    cut = summed.select("Brand", "sum", "squares", F.aggregate(numbered, start, lambda best, w: better(best, w["x"], w["i"])).alias("cut"))
    spread = (F.col("squares") * weeks - F.col("sum") * F.col("sum")).cast("double")
    explained = F.when(spread > 0, F.col("cut.gain").cast("double") / F.col("cut.width").cast("double") / spread)
    rest = (F.col("sum") - F.col("cut.before")).cast("double")
    return cut.where(F.lit(weeks >= 2 * side)).select(
        "Brand",
        F.date_add(F.date_sub(F.lit(last), 7 * weeks - 1), F.col("cut.k") * 7).alias("shift_week"),
        (F.col("cut.before").cast("double") / F.col("cut.k")).alias("mean_before"),
        (rest / (weeks - F.col("cut.k"))).alias("mean_after"),
        explained.alias("explained"),
        F.coalesce(explained >= least_explained, F.lit(False)).alias("shifted"),
    )
