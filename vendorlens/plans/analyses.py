"""Business analyses over the vendor summary.

Each function takes the summary S or its profitable rows P (see
``vendorlens.operators.summary``) and returns a small result DataFrame.
Groupings by vendor name or product description drop NULL names, merge
vendor numbers or brands that share a name, and compare names exactly.
Rankings always break ties by name, so results are deterministic.

Top-k results are ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition; the rank
numbering afterwards sees only those k rows.  Thresholds (quantiles,
totals) are one-row results attached as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.functions.expressions import dollar_label, round2_half_even, safe_divide
from vendorlens.operators.common import with_scalars
from vendorlens.operators.profiling import box_stats
from vendorlens.operators.quantiles import exact_quantiles, global_rank
from vendorlens.session import materialize


def ranked_top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _named(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def brand_performance(profitable: DataFrame) -> DataFrame:
    """Per product description: total sales and the unweighted mean margin
    of its summary rows."""
    return (
        _named(profitable, "Description")
        .groupBy("Description")
        .agg(
            F.sum("TotalSalesDollars").cast("decimal(35,2)").alias("TotalSalesDollars"),
            F.avg("ProfitMargin").alias("ProfitMargin"),
        )
    )


def promotion_candidates(
    profitable: DataFrame, sales_level: float = 0.15, margin_level: float = 0.85
) -> DataFrame:
    """Descriptions with sales at or below the ``sales_level`` quantile and
    mean margin at or above the ``margin_level`` quantile of all brands,
    lowest sales first.  Both thresholds are repeated on every row."""
    brands = brand_performance(profitable)
    long = brands.select(
        F.lit("sales").alias("m"), F.col("TotalSalesDollars").cast("double").alias("v")
    ).unionByName(brands.select(F.lit("margin").alias("m"), F.col("ProfitMargin").alias("v")))
    qs = exact_quantiles(long, "v", sorted({sales_level, margin_level}), ["m"])
    thresholds = qs.agg(
        F.max(F.when((F.col("m") == "sales") & (F.col("level") == sales_level), F.col("value"))).alias(
            "sales_threshold"
        ),
        F.max(F.when((F.col("m") == "margin") & (F.col("level") == margin_level), F.col("value"))).alias(
            "margin_threshold"
        ),
    )
    hits = with_scalars(brands, thresholds).where(
        (F.col("TotalSalesDollars") <= F.col("sales_threshold"))
        & (F.col("ProfitMargin") >= F.col("margin_threshold"))
    )
    ranked = global_rank(hits, [F.asc("TotalSalesDollars"), F.asc("Description")])
    return ranked.select(
        "rank", "Description", "TotalSalesDollars", "ProfitMargin", "sales_threshold", "margin_threshold"
    )


def low_sales_brands(profitable: DataFrame, cap: float = 10_000) -> DataFrame:
    """Descriptions whose total sales are strictly below ``cap``."""
    return brand_performance(profitable).where(F.col("TotalSalesDollars") < F.lit(cap))


def top_by_sales(profitable: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` names of ``key`` with the largest summed sales, with money
    labels."""
    totals = (
        _named(profitable, key)
        .groupBy(key)
        .agg(F.sum("TotalSalesDollars").cast("decimal(35,2)").alias("TotalSalesDollars"))
    )
    top = ranked_top(totals, [F.desc("TotalSalesDollars"), F.asc(key)], k)
    return top.select("rank", key, "TotalSalesDollars", dollar_label("TotalSalesDollars").alias("label"))


def top_vendors_by_sales(profitable: DataFrame, k: int = 10) -> DataFrame:
    return top_by_sales(profitable, "VendorName", k)


def top_brands_by_sales(profitable: DataFrame, k: int = 10) -> DataFrame:
    return top_by_sales(profitable, "Description", k)


def vendor_totals(profitable: DataFrame) -> DataFrame:
    """Per vendor name: total purchase dollars, gross profit and sales."""
    return (
        _named(profitable, "VendorName")
        .groupBy("VendorName")
        .agg(
            F.sum("TotalPurchaseDollars").cast("decimal(35,2)").alias("TotalPurchaseDollars"),
            F.sum("GrossProfit").cast("decimal(36,2)").alias("GrossProfit"),
            F.sum("TotalSalesDollars").cast("decimal(35,2)").alias("TotalSalesDollars"),
        )
    )


def _contribution(profitable: DataFrame) -> DataFrame:
    totals = vendor_totals(profitable)
    grand = totals.agg(F.sum("TotalPurchaseDollars").alias("_all"))
    shares = with_scalars(totals, grand).withColumn(
        "PurchaseContributionPct", safe_divide("TotalPurchaseDollars", "_all") * 100
    )
    return shares.select(
        "VendorName",
        *[
            round2_half_even(c).alias(c)
            for c in ("TotalPurchaseDollars", "GrossProfit", "TotalSalesDollars", "PurchaseContributionPct")
        ],
    )


def vendor_purchase_contribution(profitable: DataFrame, k: int = 10) -> DataFrame:
    """Pareto view: the ``k`` vendors with the largest purchases, each
    one's rounded share of all purchases and the running total of the
    rounded shares, with money labels."""
    order = [F.desc("TotalPurchaseDollars"), F.asc("VendorName")]
    top = ranked_top(_contribution(profitable), order, k)
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return top.select(
        "rank",
        "VendorName",
        "TotalPurchaseDollars",
        "GrossProfit",
        "TotalSalesDollars",
        "PurchaseContributionPct",
        F.sum("PurchaseContributionPct").over(running).alias("CumulativeContributionPct"),
        dollar_label("TotalPurchaseDollars").alias("purchase_label"),
        dollar_label("GrossProfit").alias("profit_label"),
        dollar_label("TotalSalesDollars").alias("sales_label"),
    )


def top_vendor_share_with_other(profitable: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` vendors' rounded purchase shares and one more row,
    'Other Vendors', holding 100 minus their sum."""
    top = vendor_purchase_contribution(profitable, k).select("rank", "VendorName", "PurchaseContributionPct")
    other = top.agg(
        (F.coalesce(F.max("rank"), F.lit(0)) + 1).cast("int").alias("rank"),
        F.lit("Other Vendors").alias("VendorName"),
        (F.lit(100.0) - F.coalesce(F.sum("PurchaseContributionPct"), F.lit(0.0))).alias("PurchaseContributionPct"),
    )
    return top.unionByName(other)


ORDER_SIZES = [("Small", 1), ("Medium", 2), ("Large", 3)]


def order_size_buckets(profitable: DataFrame) -> DataFrame:
    """Label rows Small, Medium or Large by terciles of purchased quantity.

    Edges are the minimum, the 1/3 and 2/3 quantiles and the maximum;
    buckets are closed on the right, so equal quantities share a label.
    Repeated edges stop the job, as the bins would be ambiguous.
    """
    edges = exact_quantiles(profitable, "TotalPurchaseQuantity", [0.0, 1 / 3, 2 / 3, 1.0])
    e = edges.agg(
        *[
            F.max(F.when(F.abs(F.col("level") - q) < 1e-12, F.col("value"))).alias(f"e{i}")
            for i, q in enumerate([0.0, 1 / 3, 2 / 3, 1.0])
        ]
    )
    repeated = (F.col("e0") == F.col("e1")) | (F.col("e1") == F.col("e2")) | (F.col("e2") == F.col("e3"))
    e = e.withColumn(
        "e1",
        F.when(repeated, F.raise_error(F.lit("order-size tercile edges repeat")).cast("double")).otherwise(
            F.col("e1")
        ),
    )
    x = F.col("TotalPurchaseQuantity").cast("double")
    labelled = with_scalars(profitable, e).withColumn(
        "OrderSize",
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x <= F.col("e1"), F.lit("Small"))
        .when(x <= F.col("e2"), F.lit("Medium"))
        .otherwise(F.lit("Large")),
    )
    return labelled.select(
        "VendorNumber",
        "VendorName",
        "Brand",
        "PurchasePrice",
        "TotalPurchaseQuantity",
        safe_divide("TotalPurchaseDollars", "TotalPurchaseQuantity").alias("UnitPurchasePrice"),
        "OrderSize",
    )


def order_size_labels(spark) -> DataFrame:
    return spark.createDataFrame(ORDER_SIZES, "OrderSize string, ordinal int")


def bulk_purchase_effect(profitable: DataFrame) -> DataFrame:
    """Rows and unweighted mean unit price per order-size label; all three
    labels are listed, empty ones with 0 rows and a NULL mean."""
    buckets = order_size_buckets(profitable)
    per = buckets.groupBy("OrderSize").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("UnitPurchasePrice").alias("mean_unit_price")
    )
    return (
        order_size_labels(profitable.sparkSession)
        .join(per, "OrderSize", "left")
        .select(
            "OrderSize",
            "ordinal",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "mean_unit_price",
        )
    )


def unit_price_box_by_order_size(profitable: DataFrame) -> DataFrame:
    """Box-plot numbers of the unit purchase price within each label."""
    # Stored once: the buckets feed the size check, the quartiles and the
    # whisker pass.
    buckets = materialize(order_size_buckets(profitable))
    long = buckets.select(
        "OrderSize", F.col("UnitPurchasePrice").alias("value")
    ).where(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
        & F.col("OrderSize").isNotNull()
    )
    return box_stats(long, ["OrderSize"])


def low_turnover_vendors(summary: DataFrame, k: int = 10) -> DataFrame:
    """Vendors with slow-moving stock: among rows that sold less than was
    bought (turnover below 1), the ``k`` lowest mean turnovers."""
    slow = _named(summary, "VendorName").where(F.col("StockTurnover") < 1)
    means = slow.groupBy("VendorName").agg(F.avg("StockTurnover").alias("StockTurnover"))
    return ranked_top(means, [F.asc("StockTurnover"), F.asc("VendorName")], k).select(
        "rank", "VendorName", "StockTurnover"
    )


def unsold_value(df: DataFrame) -> Column:
    """Cost of bought units not sold; negative when more was sold."""
    return (F.col("TotalPurchaseQuantity") - F.col("TotalSalesQuantity")) * F.col("PurchasePrice")


def unsold_capital_by_vendor(profitable: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendor names with the most capital in unsold stock."""
    per = (
        _named(profitable, "VendorName")
        .groupBy("VendorName")
        .agg(F.sum(unsold_value(profitable)).cast("decimal(38,2)").alias("UnsoldInventoryValue"))
    )
    top = ranked_top(per, [F.desc("UnsoldInventoryValue"), F.asc("VendorName")], k)
    return top.select("rank", "VendorName", "UnsoldInventoryValue", dollar_label("UnsoldInventoryValue").alias("label"))


def total_unsold_capital(profitable: DataFrame) -> DataFrame:
    """Grand total of capital in unsold stock, with its label."""
    total = profitable.agg(
        F.coalesce(F.sum(unsold_value(profitable)), F.lit(0)).cast("decimal(38,2)").alias("total")
    )
    return total.select("total", dollar_label("total").alias("label"))
