"""Alerts for vendors that have had no purchase order for a while.

The stream keeps each vendor's order days, never its lines.  An alert is a gap
between two order days, or since the last one, so it follows from the days alone:
a late order can withdraw, shorten or split it, and the order in which lines
arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.sources.storage import write_table
from vendorlens.streaming.summaries import Totals, maintain_table

ORDER_DAY = ["VendorNumber", "PODate"]
GAP = ["VendorNumber", "silent_since"]


def silent_vendors(order_days: DataFrame, longest: int = 14) -> DataFrame:
    """Every gap of more than ``longest`` days after a vendor's order day.

    ``back_on`` is the next order day.  It is null while the vendor is silent, and
    the days then count up to the latest order day of all vendors.
    """
    latest = order_days.select(F.max("PODate")).scalar()
    back_on = F.lead("PODate").over(Window.partitionBy("VendorNumber").orderBy("PODate"))
    gaps = order_days.select("VendorNumber", F.col("PODate").alias("silent_since"), back_on.alias("back_on"))
    days = F.datediff(F.coalesce("back_on", latest), "silent_since")
    return gaps.withColumn("silent_days", days).where(F.col("silent_days") > longest)


def watch_vendors(
    purchase_stream: DataFrame, table: str, root: str, checkpoint: str, longest: int = 14, until_done: bool = True
) -> DataFrame:
    """Keep the order days of all vendors in the view ``table`` and raise an alert
    for every new gap after each batch.

    Alerts are appended to the table ``<table>_alerts``, which a notifier can
    follow: one row for each gap, with the latest order day known when it was
    raised.  A gap that has a row gets no second one, also when a batch runs again
    after a stop.  Use ``silent_vendors`` on the view for the gaps as they now stand.

    With ``until_done`` the job ends when all files are read and returns those gaps;
    otherwise it returns the running query.
    """
    spark = purchase_stream.sparkSession
    raised = f"{table}_alerts"

    def raise_alerts() -> None:
        days = spark.table(table)
        latest = days.select(F.max("PODate")).scalar()
        new = silent_vendors(days, longest).select(*GAP, latest.alias("raised_on"))
        if spark.catalog.tableExists(raised):
            new = new.join(spark.table(raised), GAP, "left_anti")
        new = new.persist()
        if not new.isEmpty():
            write_table(new, raised, root, mode="append")
        new.unpersist()

    def order_days(purchases: DataFrame) -> DataFrame:
        return purchases.groupBy(*ORDER_DAY).agg(F.count("*").alias("lines"))

    days = Totals(purchase_stream.select(*ORDER_DAY), order_days)
    query = maintain_table(days, table, root, checkpoint, ORDER_DAY, until_done, after_batch=raise_alerts)
    return silent_vendors(spark.table(table), longest) if until_done else query
