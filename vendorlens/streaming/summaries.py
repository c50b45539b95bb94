"""Structured Streaming versions of the summary jobs.

Inputs are folders that receive new files over time (Parquet or CSV, with
a declared schema).  The checkpoint folder records which files each
micro-batch consumed, so a restarted job resumes exactly where it stopped
and never counts a file twice.

Every micro-batch is summed up by itself and stored (``foreachBatch``): one
row per group that it has lines of (vendor and brand, vendor, or vendor and
day).  The job's result adds up the stored batches.  A replayed batch stores
the same rows again and counts once, so the result is exact after each batch
and after restarts, and late lines count in their own day or group.

The totals are sums, which can be added up later, so no batch has to load and
save the groups that it does not touch, as a stateful aggregation does.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendorlens.operators import summary as sm
from vendorlens.sources.storage import write_table

PURCHASES_SCHEMA = (
    "InventoryId string, Store bigint, Brand bigint, Description string, Size string, "
    "VendorNumber bigint, VendorName string, PONumber bigint, PODate date, ReceivingDate date, "
    "InvoiceDate date, PayDate date, PurchasePrice decimal(10,2), Quantity bigint, "
    "Dollars decimal(15,2), Classification bigint"
)
SALES_SCHEMA = (
    "InventoryId string, Store bigint, Brand bigint, Description string, Size string, "
    "SalesQuantity bigint, SalesDollars decimal(15,2), SalesPrice decimal(10,2), SalesDate date, "
    "Volume double, Classification bigint, ExciseTax decimal(15,2), VendorNo bigint, VendorName string"
)
INVOICE_SCHEMA = (
    "VendorNumber bigint, VendorName string, InvoiceDate date, PONumber bigint, PODate date, "
    "PayDate date, Quantity bigint, Dollars decimal(15,2), Freight decimal(15,2), Approval string"
)
DECLARED_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "retail_sales": SALES_SCHEMA,
    "vendor_invoice": INVOICE_SCHEMA,
}


SALES_KEYS = ["VendorNo", "Brand"]
FREIGHT_KEYS = ["VendorNumber"]
DAILY_KEYS = ["SalesDate", "VendorNo"]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the files arriving under ``path`` (a folder or glob),
    read oldest first with the declared ``schema``.

    A batch takes all files present, unless ``files_per_batch`` limits it; few
    files at a time leave most of a cluster idle."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("quote", '"').option("escape", '"')
        # A file with other columns, another order or bad values stops the stream.
        reader = reader.option("enforceSchema", False).option("mode", "FAILFAST")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


@dataclass(frozen=True)
class Totals:
    """A stream of lines and how some of them are summed up per group.

    All values of ``of`` are sums or counts, so those of two batches add up.
    """

    lines: DataFrame
    of: Callable[[DataFrame], DataFrame]


#: Every so many batches all groups are stored, so reading need not go back further.
WHOLE_EVERY = 20


def _added_up(path: str, schema: StructType, keys: list[str], last: int) -> str:
    """SQL for the totals of each group over the stored batches up to ``last``."""
    whole = (last + 1) // WHOLE_EVERY * WHOLE_EVERY - 1
    by = ", ".join(f"`{k}`" for k in keys)
    values = {f"`{f.name}`": f.dataType.simpleString() for f in schema if f.name not in keys}
    # A batch that ran again has stored equal rows twice.
    once = ", ".join(f"max({v}) AS {v}" for v in values)
    sums = ", ".join(f"CAST(sum({v}) AS {kind}) AS {v}" for v, kind in values.items())
    return (
        f"SELECT {by}, {sums} FROM (SELECT {by}, {once} "
        f"FROM parquet.`{path}` WHERE batch BETWEEN {whole} AND {last} GROUP BY {by}, batch) GROUP BY {by}"
    )


def maintain_table(
    totals: Totals,
    table: str,
    root: str,
    checkpoint: str,
    keys: list[str],
    until_done: bool = True,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    after_batch: Callable[[], None] | None = None,
):
    """Sum up a stream and keep the view ``table`` equal to the totals of all
    its lines after every micro-batch.

    A batch adds only the groups it changes, in a folder of its own below
    ``root``; nothing stored before is rewritten.  Every ``WHOLE_EVERY``-th
    batch adds all groups, and older folders are then no longer read.  The
    view moves on once a batch is stored, so readers never see half of one.

    ``keys`` name a group in the stored rows.  ``finish`` turns a batch's groups
    into those rows, for steps that come after the sums.  ``after_batch`` runs
    when the view is current.  With ``until_done`` the job processes every
    file present and stops; otherwise it keeps running and the returned query
    handle controls it.
    """
    path = f"{root.rstrip('/')}/{table}"

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = totals.of(batch)
        rows = finish(rows) if finish else rows
        schema = rows.schema
        if batch_id and (batch_id + 1) % WHOLE_EVERY == 0:
            both = spark.sql(_added_up(path, schema, keys, batch_id - 1)).unionByName(rows)
            sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name not in keys]
            rows = both.groupBy(*keys).agg(*sums)
        rows.write.mode("append").parquet(f"{path}/batch={batch_id}")
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS {_added_up(path, schema, keys, batch_id)}")
        if after_batch:
            after_batch()

    writer = totals.lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def streaming_sales_totals(sales_stream: DataFrame) -> Totals:
    """Sales totals per vendor number and brand (as ``sales_summary``)."""
    used = sales_stream.select(*SALES_KEYS, "SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax")
    return Totals(used, sm.sales_summary)


def streaming_freight_totals(invoice_stream: DataFrame) -> Totals:
    """Freight per vendor (as ``freight_summary``)."""
    return Totals(invoice_stream.select(*FREIGHT_KEYS, "Freight"), sm.freight_summary)


def streaming_purchase_totals(purchase_stream: DataFrame) -> Totals:
    """Totals of priced purchase lines; ``sm.purchase_summary_from_totals``
    attaches the price list to those of a batch."""
    used = purchase_stream.select(
        "VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice", "Quantity", "Dollars"
    )
    return Totals(used, sm.purchase_line_totals)


def _daily_vendor_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("SalesQuantity").cast("bigint").alias("units"),
        F.sum("SalesDollars").cast("decimal(25,2)").alias("dollars"),
        F.sum("ExciseTax").cast("decimal(25,2)").alias("tax"),
    )


def streaming_daily_vendor_sales(sales_stream: DataFrame) -> Totals:
    """Lines, units, dollars and excise tax per sales day and vendor."""
    used = sales_stream.select(*DAILY_KEYS, "SalesQuantity", "SalesDollars", "ExciseTax")
    return Totals(used, _daily_vendor_sales)


_EMPTY = {
    "purchase": "VendorNumber bigint, VendorName string, Brand bigint, Description string, "
    "PurchasePrice decimal(10,2), ActualPrice decimal(10,2), Volume string, "
    "TotalPurchaseQuantity bigint, TotalPurchaseDollars decimal(25,2)",
    "sales": "VendorNo bigint, Brand bigint, TotalSalesQuantity bigint, TotalSalesDollars decimal(25,2), "
    "TotalSalesPrice decimal(20,2), TotalExciseTax decimal(25,2)",
    "freight": "VendorNumber bigint, FreightCost decimal(25,2)",
}


def maintain_vendor_summary(
    spark: SparkSession,
    purchase_stream: DataFrame,
    sales_stream: DataFrame,
    invoice_stream: DataFrame,
    purchase_prices: DataFrame,
    root: str,
    checkpoint_root: str,
    summary_table: str = "vendor_sales_summary",
    until_done: bool = True,
):
    """Keep the cleaned vendor summary current from three input streams.

    Each stream maintains its own totals (``maintain_table``).  After any
    micro-batch of any stream, the summary is rebuilt from the three totals
    -- they hold one row per key, not the lines -- and replaces
    ``summary_table``.  A sale or invoice
    that arrives before its purchases waits in its totals and joins
    the summary when they arrive.  Summaries are
    written one at a time.
    """
    names = {
        "purchase": f"{summary_table}__purchase_totals",
        "sales": f"{summary_table}__sales_totals",
        "freight": f"{summary_table}__freight_totals",
    }
    lock = threading.Lock()

    def current(kind: str) -> DataFrame:
        if spark.catalog.tableExists(names[kind]):
            return spark.table(names[kind])
        return spark.createDataFrame([], _EMPTY[kind])

    def rebuild() -> None:
        with lock:
            rebuilt = sm.clean_summary(sm.join_summary(current("purchase"), current("sales"), current("freight")))
            write_table(rebuilt, summary_table, root)

    streams = {
        "purchase": streaming_purchase_totals(purchase_stream),
        "sales": streaming_sales_totals(sales_stream),
        "freight": streaming_freight_totals(invoice_stream),
    }
    keys = {"purchase": sm.PURCHASE_KEYS, "sales": SALES_KEYS, "freight": FREIGHT_KEYS}
    finish = {"purchase": lambda totals: sm.purchase_summary_from_totals(totals, purchase_prices)}
    queries = [
        maintain_table(
            totals, names[kind], root, f"{checkpoint_root.rstrip('/')}/{kind}", keys[kind], until_done,
            finish.get(kind), rebuild,
        )
        for kind, totals in streams.items()
    ]
    if not until_done:
        return queries
    if not spark.catalog.tableExists(summary_table):
        rebuild()
    spark.catalog.refreshTable(summary_table)
    return spark.table(summary_table)


def csv_landing_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    schema: str,
    root: str,
    checkpoint: str,
    until_done: bool = True,
    files_per_batch: int | None = None,
):
    """Append every CSV file arriving under ``landing`` to the Parquet
    table ``table`` exactly once, with the declared ``schema``.

    The file sink commits each micro-batch atomically in its own log, and
    the checkpoint records the files consumed, so a file is appended once
    across stops and restarts and never half.  Readers of the table see
    only committed files.
    """
    path = f"{root.rstrip('/')}/{table}"
    stream = read_stream(spark, landing, schema, fmt="csv", files_per_batch=files_per_batch)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if until_done:
        writer.trigger(availableNow=True).start().awaitTermination()
        return spark.read.parquet(path)
    return writer.start()
