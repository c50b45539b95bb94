"""Stock control and purchase planning: counted against expected stock,
what stores will lack, price changes of vendors, and demand forecasts.

Every job sums the lines per key before it joins or orders anything, so
a store, brand or vendor with many lines never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days in one forecast period.
PERIOD = 28


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)


def reconcile_store_stock(
    begin_inventory: DataFrame, end_inventory: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Counted stock at the end of the year next to what opening stock,
    deliveries and sales imply, per store and brand.

    Lines count if they were received or sold between the two counts, both
    days included.  A negative ``difference`` means missing stock.
    """
    opened = begin_inventory.select(F.min("startDate")).scalar()
    closed = end_inventory.select(F.max("endDate")).scalar()
    parts = {
        "begin_units": begin_inventory.select("Store", "Brand", F.col("onHand").alias("units")),
        "received_units": purchases.where(F.col("ReceivingDate").between(opened, closed)).select(
            "Store", "Brand", F.col("Quantity").alias("units")
        ),
        "sold_units": sales.where(F.col("SalesDate").between(opened, closed)).select(
            "Store", "Brand", F.col("SalesQuantity").alias("units")
        ),
        "counted_units": end_inventory.select("Store", "Brand", F.col("onHand").alias("units")),
    }
    moved = None
    for name, rows in parts.items():
        part = rows.select("Store", "Brand", *[(F.col("units") if c == name else F.lit(None).cast("bigint")).alias(c) for c in parts])
        moved = part if moved is None else moved.unionByName(part)
    expected = F.col("begin_units") + F.col("received_units") - F.col("sold_units")
    return (
        moved.groupBy("Store", "Brand")
        .agg(*[_total(c) for c in parts])
        .select(
            "Store", "Brand", "begin_units", "received_units", "sold_units", expected.alias("expected_units"),
            "counted_units", (F.col("counted_units") - expected).alias("difference"),
        )
    )


def plan_store_reorders(sales: DataFrame, end_inventory: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units each store will lack of a brand before a new order can arrive.

    The brand's vendor is the one it was last ordered from (ties: the
    smallest number), and an order takes as long as that vendor's slowest
    delivery.  Sales are spread evenly over the days of the sales table.  A
    brand that was never ordered has no vendor and no shortage figure.
    """
    days = sales.select(F.datediff(F.max("SalesDate"), F.min("SalesDate")) + 1).scalar()
    sold = sales.groupBy("Store", "Brand").agg(_total("SalesQuantity"))
    stock = end_inventory.groupBy("Store", "Brand").agg(_total("onHand"))
    last = F.max(F.struct("PODate", (-F.col("VendorNumber")).alias("number")))
    vendors = purchases.groupBy("Brand").agg((-last["number"]).alias("VendorNumber"))
    delays = purchases.groupBy("VendorNumber").agg(
        F.max(F.datediff("ReceivingDate", "PODate")).cast("int").alias("lead_days")
    )
    # Whole units that sell in the lead time, rounded up in integers.
    scaled = F.col("SalesQuantity") * F.col("lead_days")
    needed = F.call_function("div", scaled + F.pmod(-scaled, F.col("_days")), F.col("_days"))
    on_hand = F.coalesce("onHand", F.lit(0)).cast("bigint")
    return (
        sold.join(stock, ["Store", "Brand"], "left")
        .join(vendors.join(delays, "VendorNumber", "left"), "Brand", "left")
        .withColumn("_days", days.cast("bigint"))
        .select(
            "Store", "Brand", "VendorNumber", F.col("SalesQuantity").alias("sold_units"), on_hand.alias("on_hand"),
            "lead_days",
            F.when(F.col("lead_days").isNotNull(), F.greatest(needed - on_hand, F.lit(0))).cast("bigint").alias("short_units"),
        )
    )


def purchase_price_changes(purchases: DataFrame) -> DataFrame:
    """Every change of a vendor's price for a brand, and what it cost since.

    The price of a day is the highest unit price ordered that day; lines
    without a positive price are left out.  ``units`` and ``extra_dollars``
    run until the next change.  A pair's first price is no change.
    """
    pair = ["VendorNumber", "Brand"]
    daily = (
        purchases.where(F.col("PurchasePrice") > 0)
        .groupBy(*pair, "PODate")
        .agg(F.max("PurchasePrice").alias("new_price"), F.sum("Quantity").alias("units"))
    )
    by_day = Window.partitionBy(*pair).orderBy("PODate")
    priced = daily.withColumn("old_price", F.lag("new_price").over(by_day))
    changed = F.coalesce((F.col("new_price") != F.col("old_price")).cast("int"), F.lit(0))
    step = F.col("new_price") - F.col("old_price")
    return (
        priced.withColumn("_changed", changed)
        .withColumn("_change", F.sum("_changed").over(by_day))
        .where(F.col("_change") > 0)
        .groupBy(*pair, "_change")
        .agg(
            F.min("PODate").alias("change_date"),
            F.min_by("old_price", "PODate").alias("old_price"),
            F.min_by("new_price", "PODate").alias("new_price"),
            F.sum("units").cast("bigint").alias("units"),
        )
        .select(
            *pair, "change_date", "old_price", "new_price",
            (100 * step.cast("double") / F.col("old_price").cast("double")).alias("change_pct"),
            "units", (F.col("units") * step).cast("decimal(38,2)").alias("extra_dollars"),
        )
    )


def forecast_brand_demand(sales: DataFrame) -> DataFrame:
    """Units each brand will sell in the 28 days after the latest sale, and
    the same forecast made 28 days earlier next to what was then sold.

    Simple exponential smoothing over 28-day periods: the latest period
    weighs half, the one before a quarter, and so on, over the whole periods
    that the table covers.  A brand without earlier sales gets 0.
    """
    latest = sales.select(F.max("SalesDate")).scalar()
    covered = sales.select(F.datediff(F.max("SalesDate"), F.min("SalesDate")) + 1).scalar()
    aged = sales.select(
        "Brand", "SalesQuantity",
        F.floor(F.datediff(latest, F.col("SalesDate")) / PERIOD).alias("age"),
        F.greatest(F.floor(covered / PERIOD), F.lit(2)).alias("periods"),
    )

    def smoothed(first: int) -> Column:
        """Forecast from the periods of age ``first`` and above."""
        used = (F.col("age") >= first) & (F.col("age") < F.col("periods"))
        share = F.pow(F.lit(0.5), F.col("age") - first + 1) / (1 - F.pow(F.lit(0.5), F.col("periods") - first))
        return F.greatest(F.coalesce(F.sum(F.when(used, F.col("SalesQuantity") * share)), F.lit(0.0)), F.lit(0.0))

    actual = F.sum(F.when(F.col("age") == 0, F.col("SalesQuantity")))
    return aged.groupBy("Brand").agg(
        F.coalesce(actual, F.lit(0)).cast("bigint").alias("actual_units"),
        smoothed(1).alias("backtest_units"),
        smoothed(0).alias("forecast_units"),
    )
