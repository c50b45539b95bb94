"""Reading the raw tables.

The six raw tables are the files a chain of stores hands over: purchase
order lines, the price list, vendor invoices, store sales, and the stock
on hand at the start and end of the year.  Each is a Parquet dataset named
after the table inside one folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "purchase_prices",
    "purchases",
    "vendor_invoice",
    "retail_sales",
    "begin_inventory",
    "end_inventory",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table as a lazy DataFrame; filters and column selections
    made later reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class SourceTables:
    """The four tables the vendor summary is built from."""

    purchases: DataFrame
    purchase_prices: DataFrame
    sales: DataFrame
    vendor_invoice: DataFrame


def read_sources(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables(
        purchases=read_table(spark, folder, "purchases"),
        purchase_prices=read_table(spark, folder, "purchase_prices"),
        sales=read_table(spark, folder, "retail_sales"),
        vendor_invoice=read_table(spark, folder, "vendor_invoice"),
    )


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}
