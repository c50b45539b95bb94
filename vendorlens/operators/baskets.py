"""Brands that purchase orders combine."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETS = "brands array<bigint>, orders bigint, support double, lift double"


def brands_ordered_together(purchases: DataFrame, percent: int = 1) -> DataFrame:
    """Every set of two or more brands that at least ``percent`` per cent of all
    orders hold completely, with its support and lift.

    Frequent-pattern trees grow in parallel, one for each share of the frequent
    brands.  An order is the set of its brands, so its lines are reduced to
    distinct pairs first.
    """
    held = purchases.select("PONumber", "Brand").distinct()
    orders = held.groupBy("PONumber").agg(F.collect_list("Brand").alias("items")).select("items")
    n = held.select(F.count_distinct("PONumber")).first()[0]
    if not n:
        return purchases.sparkSession.createDataFrame([], SETS)
    least = -(-percent * n // 100)
    # Half an order below the limit, so that rounding cannot move it.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(orders).freqItemsets
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("brand"), (F.col("freq") / n).alias("alone"))
    return (
        found.where(F.size("items") > 1)
        .select(F.array_sort("items").alias("brands"), F.col("freq").alias("orders"))
        .withColumn("brand", F.explode("brands"))
        .join(single, "brand")
        .groupBy("brands", "orders")
        .agg(F.product("alone").alias("by_chance"))
        .select("brands", "orders", (F.col("orders") / n).alias("support"), (F.col("orders") / n / F.col("by_chance")).alias("lift"))
    )
