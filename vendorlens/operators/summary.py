"""The vendor-by-brand summary and its parts.

The summary ("S") has one row per purchase group: vendor number and name,
brand, description, unit purchase price, list price and volume.  Each row
carries the group's purchase totals, the sales totals of its vendor and
brand, and the vendor's total freight, followed by four KPIs.

Plan shape.  Purchase lines are summed per (vendor, name, brand,
description, price) *before* they meet the price list, and sales and
invoices are summed per key before their joins.  Only aggregated rows are
joined, so a brand or vendor holding a large share of the lines never
lands in one join partition, and the price-list join stays cheap whether
Spark broadcasts the list or shuffles it.  The result is the same as
joining line by line: every list row of a brand meets every line of it,
so a brand listed twice doubles its totals (or yields two rows when the
list rows differ in price or volume), and a brand bought at two prices
yields two rows that each carry the full sales totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.expressions import lenient_double, safe_divide, strict_double, strip_text

PURCHASE_KEYS = [
    "VendorNumber",
    "VendorName",
    "Brand",
    "Description",
    "PurchasePrice",
    "ActualPrice",
    "Volume",
]

SUMMARY_COLUMNS = [
    "VendorNumber",
    "VendorName",
    "Brand",
    "Description",
    "PurchasePrice",
    "ActualPrice",
    "Volume",
    "TotalPurchaseQuantity",
    "TotalPurchaseDollars",
    "TotalSalesQuantity",
    "TotalSalesDollars",
    "TotalSalesPrice",
    "TotalExciseTax",
    "FreightCost",
    "GrossProfit",
    "ProfitMargin",
    "StockTurnover",
    "SalesToPurchaseRatio",
]

# Declared types of the summary columns, in order.
SUMMARY_TYPES = {
    "VendorNumber": "bigint",
    "VendorName": "string",
    "Brand": "bigint",
    "Description": "string",
    "PurchasePrice": "decimal(10,2)",
    "ActualPrice": "decimal(10,2)",
    "Volume": "double",
    "TotalPurchaseQuantity": "bigint",
    "TotalPurchaseDollars": "decimal(25,2)",
    "TotalSalesQuantity": "bigint",
    "TotalSalesDollars": "decimal(25,2)",
    "TotalSalesPrice": "decimal(20,2)",
    "TotalExciseTax": "decimal(25,2)",
    "FreightCost": "decimal(25,2)",
    "GrossProfit": "decimal(26,2)",
    "ProfitMargin": "double",
    "StockTurnover": "double",
    "SalesToPurchaseRatio": "double",
}

NUMERIC_SUMMARY_COLUMNS = [c for c in SUMMARY_COLUMNS if SUMMARY_TYPES[c] != "string"]
TEXT_SUMMARY_COLUMNS = [c for c in SUMMARY_COLUMNS if SUMMARY_TYPES[c] == "string"]
KPI_COLUMNS = ["GrossProfit", "ProfitMargin", "StockTurnover", "SalesToPurchaseRatio"]


def freight_summary(vendor_invoice: DataFrame) -> DataFrame:
    """FreightCost per vendor: the sum of its invoices' non-null Freight.

    Repeated invoices count each time; a vendor whose freight is all NULL
    gets NULL.  Partial aggregation runs before the shuffle.
    """
    return vendor_invoice.groupBy("VendorNumber").agg(
        F.sum("Freight").cast("decimal(25,2)").alias("FreightCost")
    )


def sales_summary(sales: DataFrame) -> DataFrame:
    """Units, revenue, summed unit prices and excise tax per vendor number
    and brand, every row counted (repeats and late rows included)."""
    return sales.groupBy("VendorNo", "Brand").agg(
        F.sum("SalesQuantity").cast("bigint").alias("TotalSalesQuantity"),
        F.sum("SalesDollars").cast("decimal(25,2)").alias("TotalSalesDollars"),
        F.sum("SalesPrice").cast("decimal(20,2)").alias("TotalSalesPrice"),
        F.sum("ExciseTax").cast("decimal(25,2)").alias("TotalExciseTax"),
    )


def priced_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase lines with a positive unit price (NULL and 0 drop)."""
    return purchases.where(F.col("PurchasePrice") > 0)


def purchase_line_totals(purchases: DataFrame) -> DataFrame:
    """Quantity and dollars of priced lines per vendor, name, brand,
    description and price; NULL keys form their own groups."""
    return (
        priced_purchases(purchases)
        .groupBy("VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice")
        .agg(F.sum("Quantity").alias("Quantity"), F.sum("Dollars").alias("Dollars"))
    )


def price_list_terms(purchase_prices: DataFrame) -> DataFrame:
    """The price list reduced to what the summary attaches: list price and
    volume text per brand (the list also repeats vendor and name columns,
    which the purchase lines already carry)."""
    return purchase_prices.select("Brand", F.col("Price").alias("ActualPrice"), "Volume")


def purchase_summary_from_totals(line_totals: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Attach list terms to per-group purchase totals and roll up by the
    seven summary keys.  Every list row of a brand meets its groups."""
    return (
        line_totals.join(price_list_terms(purchase_prices), "Brand", "inner")
        .groupBy(*PURCHASE_KEYS)
        .agg(
            F.sum("Quantity").cast("bigint").alias("TotalPurchaseQuantity"),
            F.sum("Dollars").cast("decimal(25,2)").alias("TotalPurchaseDollars"),
        )
    )


def purchase_summary(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Purchased units and dollars per vendor, name, brand, description,
    purchase price, list price and volume, over priced lines of listed
    brands.  Names are compared as stored."""
    return purchase_summary_from_totals(purchase_line_totals(purchases), purchase_prices)


def join_summary(purchase_sum: DataFrame, sales_sum: DataFrame, freight_sum: DataFrame) -> DataFrame:
    """The raw 14-column summary: purchase groups with their vendor and
    brand's sales totals and their vendor's freight.  Purchase groups
    without sales or freight stay (with NULL totals); sales that were
    never bought drop out."""
    s = sales_sum.withColumnRenamed("Brand", "SalesBrand")
    joined = purchase_sum.join(
        s,
        (purchase_sum["VendorNumber"] == s["VendorNo"]) & (purchase_sum["Brand"] == s["SalesBrand"]),
        "left",
    ).drop("VendorNo", "SalesBrand")
    return joined.join(freight_sum, "VendorNumber", "left").select(*SUMMARY_COLUMNS[:14])


def raw_summary(purchases, purchase_prices, sales, vendor_invoice) -> DataFrame:
    return join_summary(
        purchase_summary(purchases, purchase_prices),
        sales_summary(sales),
        freight_summary(vendor_invoice),
    )


def _zero(name: str) -> Column:
    return F.lit(0).cast(SUMMARY_TYPES[name])


def _fill_zero(df: DataFrame, names: list[str]) -> DataFrame:
    return df.withColumns({n: F.coalesce(F.col(n).cast(SUMMARY_TYPES[n]), _zero(n)) for n in names})


def derive_kpis(df: DataFrame) -> DataFrame:
    """GrossProfit (sales minus purchase dollars; freight and tax are not
    deducted), ProfitMargin (percent of sales), StockTurnover (units sold
    per unit bought) and SalesToPurchaseRatio, with guarded division."""
    df = df.withColumn(
        "GrossProfit", (F.col("TotalSalesDollars") - F.col("TotalPurchaseDollars")).cast("decimal(26,2)")
    )
    return df.withColumns(
        {
            "ProfitMargin": safe_divide("GrossProfit", "TotalSalesDollars") * 100,
            "StockTurnover": safe_divide("TotalSalesQuantity", "TotalPurchaseQuantity"),
            "SalesToPurchaseRatio": safe_divide("TotalSalesDollars", "TotalPurchaseDollars"),
        }
    )


def _volume(strict: bool) -> Column:
    return strict_double("Volume", "Volume") if strict else lenient_double("Volume")


def _strip_names(df: DataFrame) -> DataFrame:
    return df.withColumns({"VendorName": strip_text("VendorName"), "Description": strip_text("Description")})


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(SUMMARY_TYPES[c]).alias(c) for c in SUMMARY_COLUMNS])


_TOTALS = [c for c in NUMERIC_SUMMARY_COLUMNS if c not in KPI_COLUMNS]


def clean_summary(raw: DataFrame, strict_volume: bool = False) -> DataFrame:
    """Fill first, then derive (the stored summary's cleaning).

    Volume text becomes a number (text that is not a number becomes NULL,
    or stops the job with ``strict_volume``); every NULL number becomes 0;
    names lose leading and trailing white space; then the four KPIs are
    derived.  A product that never sold therefore shows its loss and a
    margin of -infinity, and 0 / 0 stays NULL.
    """
    df = _fill_zero(raw.withColumn("Volume", _volume(strict_volume)), _TOTALS)
    return _typed(derive_kpis(_strip_names(df)))


def clean_summary_derive_first(raw: DataFrame) -> DataFrame:
    """Derive first, then fill (the exploration's variant).

    KPIs come from the raw totals, so a group without sales gets NULL KPIs,
    which the fill then turns into 0 along with every other NULL number.
    """
    df = derive_kpis(raw).withColumn("Volume", lenient_double("Volume"))
    return _typed(_strip_names(_fill_zero(df, NUMERIC_SUMMARY_COLUMNS)))


def recompute_summary(stored: DataFrame) -> DataFrame:
    """Re-clean a stored summary: recompute the four KPIs from its totals,
    read Volume leniently, fill NULL numbers (KPIs included) with 0 and
    strip the names.  Running it on its own output changes nothing.  A
    summary stored without Volume or names gets them as missing values."""
    absent = [c for c in ("Volume", "VendorName", "Description") if c not in stored.columns]
    stored = stored.withColumns({c: F.lit(None).cast("string") for c in absent})
    df = derive_kpis(stored).withColumn("Volume", lenient_double("Volume"))
    return _typed(_strip_names(_fill_zero(df, NUMERIC_SUMMARY_COLUMNS)))


def vendor_summary(purchases, purchase_prices, sales, vendor_invoice, strict_volume=False) -> DataFrame:
    """S: the cleaned 18-column vendor-by-brand summary."""
    return clean_summary(raw_summary(purchases, purchase_prices, sales, vendor_invoice), strict_volume)


def profitable_rows(summary: DataFrame) -> DataFrame:
    """P: rows whose GrossProfit, ProfitMargin and TotalSalesQuantity are
    all above 0 (a NULL in any of them drops the row).  Every analysis of
    vendors and brands starts from these rows."""
    return summary.where(
        (F.col("GrossProfit") > 0) & (F.col("ProfitMargin") > 0) & (F.col("TotalSalesQuantity") > 0)
    )
