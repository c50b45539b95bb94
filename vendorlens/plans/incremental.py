"""Keeping the stored vendor summary current batch by batch.

The cleaned summary cannot be merged by itself: its names are stripped,
its Volume is already a number, and it has dropped sales of brands that
were not yet bought.  So the job stores the three partial aggregates the
summary is made of -- purchase totals per the seven summary keys, sales
totals per vendor and brand, freight per vendor -- next to the summary.

A new batch is aggregated the same way and stored under its batch id, and
the summary is rebuilt from the totals of all batches (sums are associative,
and a key whose values were all NULL stays NULL).  A batch that is run again,
after a stop or by mistake, replaces its own totals, so nothing counts twice.
Old input lines are never read again.  The result equals a rebuild over all
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.operators import summary as sm
from vendorlens.sources.storage import location, write_table

_SUMS = {
    "purchase": (sm.PURCHASE_KEYS, {"TotalPurchaseQuantity": "bigint", "TotalPurchaseDollars": "decimal(25,2)"}),
    "sales": (
        ["VendorNo", "Brand"],
        {
            "TotalSalesQuantity": "bigint",
            "TotalSalesDollars": "decimal(25,2)",
            "TotalSalesPrice": "decimal(20,2)",
            "TotalExciseTax": "decimal(25,2)",
        },
    ),
    "freight": (["VendorNumber"], {"FreightCost": "decimal(25,2)"}),
}


def partial_table(summary_table: str, kind: str) -> str:
    return f"{summary_table}__{kind}_totals"


def batch_partials(purchases, purchase_prices, sales, vendor_invoice) -> dict[str, DataFrame]:
    return {
        "purchase": sm.purchase_summary(purchases, purchase_prices),
        "sales": sm.sales_summary(sales),
        "freight": sm.freight_summary(vendor_invoice),
    }


def stored_totals(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The totals of all stored batches, summed per key."""
    keys, sums = _SUMS[kind]
    return (
        spark.read.parquet(path).groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.items()])
    )


def upsert_vendor_summary(
    spark: SparkSession,
    purchases: DataFrame,
    purchase_prices: DataFrame,
    sales: DataFrame,
    vendor_invoice: DataFrame,
    root: str,
    batch_id: str,
    summary_table: str = "vendor_sales_summary",
) -> DataFrame:
    """Merge one batch of purchases, sales and invoices into the stored
    summary (creating it on the first batch) and return the stored rows.

    Groups seen before are updated, new groups inserted, every row of a
    vendor gets its new freight total, and the KPIs are recomputed.
    Running a ``batch_id`` again replaces what it stored before.
    """
    totals = {}
    for kind, rows in batch_partials(purchases, purchase_prices, sales, vendor_invoice).items():
        path = location(root, partial_table(summary_table, kind))
        (
            rows.withColumn("batch", F.lit(f"id-{batch_id}"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
        )
        totals[kind] = stored_totals(spark, path, kind)
    rebuilt = sm.clean_summary(sm.join_summary(totals["purchase"], totals["sales"], totals["freight"]))
    return write_table(rebuilt, summary_table, root, key="VendorNumber, Brand")


def refresh_summary_table(spark: SparkSession, root: str, summary_table: str = "vendor_sales_summary") -> DataFrame:
    """Re-clean a stored summary in place: recompute the KPIs from its
    totals, read Volume leniently, fill NULL numbers with 0 and strip the
    names.  The table is replaced only after the new rows are completely
    written (staged), and a second run leaves it unchanged."""
    spark.catalog.refreshTable(summary_table)
    return write_table(sm.recompute_summary(spark.table(summary_table)), summary_table, root, key="VendorNumber, Brand")
