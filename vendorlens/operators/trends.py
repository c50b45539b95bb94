"""Vendor cost and trend views over the raw tables.

Both reduce the line tables to one row per key before they meet: orders
and invoices per vendor, purchases and sales per vendor and month.  The
month-over-month change is a window per vendor, whose rows are the
vendor's months, never its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.functions.expressions import safe_divide
from vendorlens.operators.quantiles import global_rank


def freight_share_by_vendor(purchases: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Freight paid per vendor as a share of the dollars bought from it.

    Invoice copies (rows equal in PONumber) are merged, so each order's
    freight counts once; purchase dollars are the sum of all the vendor's
    lines.  Vendors are ranked by freight share, highest first, ties by
    vendor number; a vendor without invoices has no freight and is not
    ranked.
    """
    invoices = vendor_invoice.groupBy("PONumber").agg(
        F.min("VendorNumber").alias("VendorNumber"), F.max("Freight").alias("Freight")
    )
    freight = invoices.groupBy("VendorNumber").agg(
        F.count(F.lit(1)).alias("invoiced_orders"),
        F.sum("Freight").cast("decimal(25,2)").alias("FreightCost"),
    )
    bought = purchases.groupBy("VendorNumber").agg(
        F.sum("Dollars").cast("decimal(25,2)").alias("PurchaseDollars")
    )
    share = freight.join(bought, "VendorNumber", "left").withColumn(
        "freight_pct", safe_divide("FreightCost", "PurchaseDollars") * 100
    )
    ranked = global_rank(share, [F.desc_nulls_last("freight_pct"), F.asc("VendorNumber")])
    return ranked.select("rank", "VendorNumber", "invoiced_orders", "FreightCost", "PurchaseDollars", "freight_pct")


def vendor_monthly_trend(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Per vendor number and calendar month: purchase dollars (by order
    date), sales dollars (by sales date), and the change of each from the
    month before.  A month without purchases or sales counts as 0; only a
    vendor's first month has no change."""
    bought = purchases.groupBy(
        "VendorNumber", F.trunc("PODate", "month").alias("month")
    ).agg(F.sum("Dollars").cast("decimal(25,2)").alias("purchase_dollars"))
    sold = sales.groupBy(
        F.col("VendorNo").alias("VendorNumber"), F.trunc("SalesDate", "month").alias("month")
    ).agg(F.sum("SalesDollars").cast("decimal(25,2)").alias("sales_dollars"))
    months = bought.join(sold, ["VendorNumber", "month"], "full_outer").fillna(0, ["purchase_dollars", "sales_dollars"])
    w = Window.partitionBy("VendorNumber").orderBy("month")
    last = F.lag("month").over(w)

    def change(column: str):
        before = F.when(last == F.add_months("month", -1), F.lag(column).over(w)).when(last.isNotNull(), F.lit(0))
        return (F.col(column) - before).cast("decimal(26,2)")

    return months.select(
        "VendorNumber",
        "month",
        "purchase_dollars",
        "sales_dollars",
        change("purchase_dollars").alias("purchase_change"),
        change("sales_dollars").alias("sales_change"),
    )


def store_stock_turnover(sales: DataFrame, begin_inventory: DataFrame, end_inventory: DataFrame) -> DataFrame:
    """Per inventory item (one brand in one store): units on hand at the
    start and end of the year, units sold, and stock turnover = units sold
    over the mean of the two counts.

    An item missing from a snapshot had nothing on hand then (0).  Items
    sold without any recorded stock get an infinite turnover, and items
    with neither stock nor sales get NULL, as division does everywhere in
    the library.  Sales are summed per item before the joins, so all three
    sides are item-sized.
    """
    sold = sales.groupBy("InventoryId").agg(
        F.min("Store").alias("_s_store"),
        F.min("Brand").alias("_s_brand"),
        F.sum("SalesQuantity").cast("bigint").alias("units_sold"),
    )
    begin = begin_inventory.select(
        "InventoryId", F.col("Store").alias("_b_store"), F.col("Brand").alias("_b_brand"),
        F.col("onHand").alias("begin_on_hand"),
    )
    end = end_inventory.select(
        "InventoryId", F.col("Store").alias("_e_store"), F.col("Brand").alias("_e_brand"),
        F.col("onHand").alias("end_on_hand"),
    )
    items = begin.join(end, "InventoryId", "full_outer").join(sold, "InventoryId", "full_outer")
    b = F.coalesce(F.col("begin_on_hand"), F.lit(0)).cast("bigint")
    e = F.coalesce(F.col("end_on_hand"), F.lit(0)).cast("bigint")
    u = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    return items.select(
        "InventoryId",
        F.coalesce("_b_store", "_e_store", "_s_store").alias("Store"),
        F.coalesce("_b_brand", "_e_brand", "_s_brand").alias("Brand"),
        b.alias("begin_on_hand"),
        e.alias("end_on_hand"),
        u.alias("units_sold"),
        safe_divide(u, (b + e) / 2).alias("stock_turnover"),
    )


def explain_sales_change(sales: DataFrame, since: str = "2025-07-01") -> DataFrame:
    """Each vendor's sales before and since a day, and what made the difference:
    units, prices, and brands gained or dropped.

    A brand sold in both halves changes by its units at the earlier mean price, and
    by the rest, which is its price.  The four causes add up to the whole change.
    """
    late = F.col("SalesDate") >= F.lit(since).cast("date")

    def total(name: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))

    brands = sales.groupBy("VendorNo", "Brand").agg(
        total("SalesQuantity", ~late).alias("u1"),
        total("SalesQuantity", late).alias("u2"),
        total("SalesDollars", ~late).alias("d1"),
        total("SalesDollars", late).alias("d2"),
    )
    change = F.col("d2") - F.col("d1")
    both = (F.col("u1") > 0) & (F.col("u2") > 0)
    volume = (F.col("u2") - F.col("u1")) * F.col("d1").cast("double") / F.col("u1")

    def cause(amount: Column, when: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(when, amount)), F.lit(0)).cast(kind)

    money = "decimal(38,2)"
    return brands.groupBy("VendorNo").agg(
        F.sum("d1").cast(money).alias("dollars_before"),
        F.sum("d2").cast(money).alias("dollars_after"),
        cause(volume, both, "double").alias("volume_effect"),
        cause(change.cast("double") - volume, both, "double").alias("price_effect"),
        cause(change, F.col("u1") <= 0, money).alias("new_brands"),
        cause(change, (F.col("u1") > 0) & (F.col("u2") <= 0), money).alias("dropped_brands"),
    )
