"""Totals for a dashboard that filters by store, vendor and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["Store", "VendorNumber", "month"]


def dashboard_totals(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sales and purchases for every combination of store, vendor and month and
    every subtotal of them; null stands for a dimension that is summed over.

    Lines are summed per combination and brand first, and the subtotals are made
    from these sums.  Brands stay apart until then, so ``brands_sold`` counts each
    brand once in every subtotal, without the lines being repeated for it.
    """
    sold = sales.select(
        "Store",
        F.col("VendorNo").alias("VendorNumber"),
        F.trunc("SalesDate", "month").alias("month"),
        F.col("Brand").alias("sold_brand"),
        F.col("SalesQuantity").alias("sold_units"),
        F.col("SalesDollars").alias("sales_dollars"),
    )
    bought = purchases.select(
        "Store",
        "VendorNumber",
        F.trunc("PODate", "month").alias("month"),
        F.col("Quantity").alias("purchased_units"),
        F.col("Dollars").alias("purchase_dollars"),
    )
    kinds = {
        "sold_units": "bigint",
        "sales_dollars": "decimal(25,2)",
        "purchased_units": "bigint",
        "purchase_dollars": "decimal(25,2)",
    }
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in kinds.items()]
    finest = sold.unionByName(bought, allowMissingColumns=True).groupBy(*DIMENSIONS, "sold_brand").agg(*sums)
    subsets = [[d for i, d in enumerate(DIMENSIONS) if kept >> i & 1] for kept in range(1 << len(DIMENSIONS))]
    by_brand = finest.groupingSets([[*map(F.col, s), F.col("sold_brand")] for s in subsets], *DIMENSIONS, "sold_brand").agg(
        F.grouping_id().alias("summed_over"), *sums
    )
    return by_brand.groupBy(*DIMENSIONS, "summed_over").agg(*sums, F.count("sold_brand").alias("brands_sold")).drop("summed_over")
