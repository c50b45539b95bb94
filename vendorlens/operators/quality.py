"""Data-quality checks and drill-downs over the raw tables.

These report problems instead of hiding them: rows are never dropped or
deduplicated silently, they are returned (and stored by the jobs) so a
data team can see them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.expressions import DECIMAL_TEXT, strip_text
from vendorlens.session import materialize


def invalid_volume_rows(purchase_prices: DataFrame) -> DataFrame:
    """Price-list rows whose Volume is present but is not a decimal number
    (after removing leading and trailing white space)."""
    text = strip_text("Volume")
    return purchase_prices.where(F.col("Volume").isNotNull() & ~text.rlike(DECIMAL_TEXT)).select(
        "Brand", "VendorNumber", "Volume"
    )


def volume_check(purchase_prices: DataFrame) -> tuple[DataFrame, bool]:
    """The rows whose Volume is not a number, and whether the price list
    passed (no such row).  The strict summary cleaning stops on the same
    rows, so a failed check explains a failed strict build."""
    rejected = invalid_volume_rows(purchase_prices)
    return rejected, rejected.isEmpty()


def purchases_excluded_from_summary(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Purchase lines the summary leaves out, with the reason: 'price'
    when the unit price is NULL or not above 0, else 'unlisted' when no
    price-list row has the brand."""
    # One row per listed brand: the side the lines are checked against
    # stays as small as the catalog, whatever the list's repeats.
    listed = purchase_prices.select(F.col("Brand").alias("_listed")).where(F.col("_listed").isNotNull()).distinct()
    priced = F.coalesce(F.col("PurchasePrice") > 0, F.lit(False))
    reason = F.when(~priced, "price").when(F.col("_listed").isNull(), "unlisted")
    checked = purchases.join(listed, F.col("Brand") == F.col("_listed"), "left")
    return checked.select(*purchases.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_summary_keys(summary: DataFrame) -> DataFrame:
    """(VendorNumber, Brand) keys found on two or more summary rows."""
    return (
        summary.groupBy("VendorNumber", "Brand")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


def vendor_rows(table: DataFrame, vendor: int, key: str = "VendorNumber") -> DataFrame:
    """One vendor's rows of a raw table; the filter reaches the scan."""
    return table.where(F.col(key) == F.lit(vendor))


def vendor_lookup(purchases, purchase_prices, vendor_invoice, sales, vendor: int) -> DataFrame:
    """One vendor's rows from the four raw tables, as (table_name, row)
    with the row as JSON text, for inspection side by side."""
    parts = [
        ("purchases", vendor_rows(purchases, vendor)),
        ("purchase_prices", vendor_rows(purchase_prices, vendor)),
        ("vendor_invoice", vendor_rows(vendor_invoice, vendor)),
        ("retail_sales", vendor_rows(sales, vendor, "VendorNo")),
    ]
    out = None
    for name, df in parts:
        part = df.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def vendor_purchases_by_brand(purchases: DataFrame, vendor: int) -> DataFrame:
    """One vendor's purchased units and dollars per brand and unit price;
    lines with a NULL brand or price are left out, NULL amounts count 0."""
    rows = vendor_rows(purchases, vendor).where(F.col("Brand").isNotNull() & F.col("PurchasePrice").isNotNull())
    return rows.groupBy("Brand", "PurchasePrice").agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("Quantity"),
        F.coalesce(F.sum("Dollars"), F.lit(0)).cast("decimal(25,2)").alias("Dollars"),
    )


def vendor_purchases_by_order(purchases: DataFrame, vendor: int) -> DataFrame:
    """One vendor's purchased units and dollars per purchase order."""
    return (
        vendor_rows(purchases, vendor)
        .groupBy("PONumber")
        .agg(
            F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("Quantity"),
            F.coalesce(F.sum("Dollars"), F.lit(0)).cast("decimal(25,2)").alias("Dollars"),
        )
    )


def vendor_sales_by_brand(sales: DataFrame, vendor: int) -> DataFrame:
    """One vendor's units, revenue, summed unit prices and excise tax per
    brand; NULL amounts count 0."""
    return (
        vendor_rows(sales, vendor, "VendorNo")
        .groupBy("Brand")
        .agg(
            F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("bigint").alias("SalesQuantity"),
            F.coalesce(F.sum("SalesDollars"), F.lit(0)).cast("decimal(25,2)").alias("SalesDollars"),
            F.coalesce(F.sum("SalesPrice"), F.lit(0)).cast("decimal(20,2)").alias("SalesPrice"),
            F.coalesce(F.sum("ExciseTax"), F.lit(0)).cast("decimal(25,2)").alias("ExciseTax"),
        )
    )


def busiest_sales_vendor(sales: DataFrame) -> DataFrame:
    """One row: the VendorNo with the most sales rows (ties: the smallest)."""
    counts = sales.where(F.col("VendorNo").isNotNull()).groupBy("VendorNo").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("VendorNo")).limit(1).select("VendorNo")


def approx_distinct_per_key(df: DataFrame, key: str, value: str, log_entries: int = 14) -> DataFrame:
    """Approximate distinct count of ``value`` per ``key``, in one pass.

    A theta sketch keeps the smallest ``2**log_entries`` hashes of a key's
    values.  Counts up to that many are exact; beyond it the relative error
    is about ``2**(-log_entries / 2)``, below 1% by default.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    sketch = F.theta_sketch_agg(value, log_entries)
    return rows.groupBy(key).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("brands"))


#: Columns of the brand and the vendor in the tables that name them.
_VENDOR = {"purchases": "VendorNumber", "retail_sales": "VendorNo"}
_DOLLARS = {"purchases": ("Dollars", "Quantity", "PurchasePrice"), "retail_sales": ("SalesDollars", "SalesQuantity", "SalesPrice")}


#: Up to so many digests are sent to every task, else rows and digests are shuffled.
FEW_DIGESTS = 500_000


def repeated_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each table, its rows that stand there more than once, each once with the
    number of its ``_copies``.

    Rows are first counted by a digest of 8 bytes, and only those that share one are
    compared in full.  So no task gathers whole rows of a table without copies.
    """
    marked = {name: rows.withColumn("_digest", F.xxhash64(F.lit(name), *rows.columns)) for name, rows in tables.items()}
    digests = reduce(DataFrame.unionByName, [rows.select("_digest") for rows in marked.values()])
    shared = materialize(digests.groupBy("_digest").agg(F.count("*").alias("_n")).where("_n > 1").select("_digest"))
    if shared.count() <= FEW_DIGESTS:
        shared = F.broadcast(shared)
    return {
        name: rows.join(shared, "_digest", "left_semi")
        .groupBy(*tables[name].columns)
        .agg(F.count("*").alias("_copies"))
        .where("_copies > 1")
        for name, rows in marked.items()
    }


def failing_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, row) for every row of the raw tables that breaks a
    reference, an amount or the order of its dates, or repeats another row; ``row``
    holds it as JSON.

    A null price or date breaks nothing.  Of equal rows all but one count as
    ``repeated``.  References are looked up among distinct keys of the price list
    and the orders, so no table is joined to lines of another one.
    """
    listed = tables["purchase_prices"].select("Brand").distinct()
    pairs = tables["purchase_prices"].groupBy("Brand", "VendorNumber").agg(F.count("*").alias("times"))
    orders = tables["purchases"].select("PONumber").distinct()
    repeated = repeated_rows(tables)
    found: list[DataFrame] = []

    def fail(table: str, check: str, rows: DataFrame) -> None:
        columns = [F.col(c) for c in tables[table].columns]
        found.append(rows.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.to_json(F.struct(*columns)).alias("row")))

    for name, rows in tables.items():
        fail(name, "repeated", repeated[name].withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies")))))
        if name not in ("purchase_prices", "vendor_invoice"):
            fail(name, "unlisted", rows.join(listed, "Brand", "left_anti"))
        if name in _VENDOR:
            own = pairs.select("Brand", F.col("VendorNumber").alias(_VENDOR[name]))
            fail(name, "other_vendor", rows.join(listed, "Brand", "left_semi").join(own, ["Brand", _VENDOR[name]], "left_anti"))
            amount, quantity, price = _DOLLARS[name]
            fail(name, "dollars", rows.where(F.col(amount) != F.col(quantity) * F.col(price)))
    twice = pairs.where("times > 1").select("Brand", "VendorNumber")
    fail("purchase_prices", "listed_twice", tables["purchase_prices"].join(twice, ["Brand", "VendorNumber"], "left_semi"))
    fail("purchases", "dates", tables["purchases"].where("ReceivingDate < PODate OR PayDate < InvoiceDate"))
    fail("vendor_invoice", "no_order", tables["vendor_invoice"].join(orders, "PONumber", "left_anti"))
    return reduce(DataFrame.unionByName, found)


#: Every check of ``failing_rows``, so that those without failures are reported too.
RAW_CHECKS = (
    [(t, "repeated") for t in ("purchase_prices", "purchases", "vendor_invoice", "retail_sales", "begin_inventory", "end_inventory")]
    + [(t, "unlisted") for t in ("purchases", "retail_sales", "begin_inventory", "end_inventory")]
    + [(t, c) for t in ("purchases", "retail_sales") for c in ("other_vendor", "dollars")]
    + [("purchase_prices", "listed_twice"), ("purchases", "dates"), ("vendor_invoice", "no_order")]
)


def failed_counts(quarantine: DataFrame) -> DataFrame:
    """The number of failing rows for each table and check, 0 included."""
    checks = quarantine.sparkSession.createDataFrame(RAW_CHECKS, "table_name string, check_name string")
    counts = quarantine.groupBy("table_name", "check_name").agg(F.count("*").alias("failed_rows"))
    filled = F.coalesce("failed_rows", F.lit(0)).alias("failed_rows")
    return checks.join(counts, ["table_name", "check_name"], "left").select("table_name", "check_name", filled)
