"""What sold goods cost: at the price in force on the day of the sale, and
with the oldest stock sold first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def margin_at_price_in_force(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every sale next to the latest price that its vendor had charged for the
    brand by then; date, cost and margin are null if there was none.

    A price holds from its order day until the pair's next one.  Sales meet
    these spans in one join on vendor and brand, so each sale finds one span at
    most and the sales are shuffled once, or not at all while the price spans are
    small enough to broadcast.
    """
    pair = Window.partitionBy("VendorNumber", "Brand").orderBy("PODate")
    daily = (
        purchases.where("PurchasePrice > 0").groupBy("VendorNumber", "Brand", "PODate").agg(F.max("PurchasePrice").alias("price"))
    )
    prices = daily.select(
        F.col("VendorNumber").alias("VendorNo"),
        F.col("Brand").alias("PricedBrand"),
        F.col("PODate").alias("price_date"),
        F.lead("PODate").over(pair).alias("until"),
        F.col("price").alias("unit_cost"),
    )
    in_force = (
        (sales["VendorNo"] == prices["VendorNo"])
        & (sales["Brand"] == prices["PricedBrand"])
        & (sales["SalesDate"] >= prices["price_date"])
        & (prices["until"].isNull() | (sales["SalesDate"] < prices["until"]))
    )
    margin = F.col("SalesDollars") - F.col("SalesQuantity") * F.col("unit_cost")
    columns = ["Store", "Brand", "VendorNo", "SalesDate", "SalesQuantity", "SalesDollars"]
    return sales.join(prices, in_force, "left").select(
        *[sales[c] for c in columns], "price_date", "unit_cost", margin.cast("decimal(38,2)").alias("margin_dollars")
    )


def fifo_gross_profit(
    begin_inventory: DataFrame, purchase_prices: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Monthly gross profit per brand with the oldest stock sold first.

    All units of a brand stand in a row: supplied ones from the opening stock on,
    then by day of delivery, the cheapest of a day first; sold ones by month.  Each
    summed delivery and each month covers a span of that row, and where two spans
    overlap, that many units are sold at the delivery's unit cost.  Spans are
    summed before they are lined up, so no task sees single lines or units.

    Opening stock costs the brand's highest list price.  Units without a known
    cost keep their place; a month that meets one, or more units than were
    supplied, has no gross profit.
    """
    list_cost = purchase_prices.groupBy("Brand").agg(F.max("PurchasePrice").cast("double").alias("cost"))
    opening = (
        begin_inventory.where("onHand > 0")
        .groupBy("Brand")
        .agg(F.sum("onHand").alias("supplied"))
        .join(list_cost, "Brand", "left")
        .select("Brand", F.lit(None).cast("date").alias("day"), "cost", "supplied")
    )
    unit_cost = F.col("Dollars").cast("double") / F.col("Quantity")
    delivered = (
        purchases.where("Quantity > 0")
        .groupBy("Brand", F.col("ReceivingDate").alias("day"), unit_cost.alias("cost"))
        .agg(F.sum("Quantity").alias("supplied"))
    )
    so_far = Window.partitionBy("Brand").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    oldest_first = so_far.orderBy(F.asc_nulls_first("day"), "cost")
    supply = opening.unionByName(delivered).select(
        "Brand", "cost", "supplied", F.sum("supplied").over(oldest_first).alias("supply_end")
    )
    months = (
        sales.where("SalesQuantity > 0")
        .groupBy("Brand", F.trunc("SalesDate", "month").alias("month"))
        .agg(F.sum("SalesQuantity").alias("units"), F.sum("SalesDollars").cast("decimal(25,2)").alias("sales_dollars"))
        .withColumn("sold_end", F.sum("units").over(so_far.orderBy("month")))
    )
    sold_from, supplied_from = F.col("sold_end") - F.col("units"), F.col("supply_end") - F.col("supplied")
    met = F.least("sold_end", "supply_end") - F.greatest(sold_from, supplied_from)
    overlap = (months["Brand"] == supply["Brand"]) & (supplied_from < F.col("sold_end")) & (sold_from < F.col("supply_end"))
    return (
        months.join(supply, overlap, "left")
        .groupBy(months["Brand"], "month", "units", "sales_dollars")
        .agg(
            F.sum(F.when(F.col("cost").isNotNull(), met).otherwise(0)).alias("costed_units"),
            F.coalesce(F.sum(met * F.col("cost")), F.lit(0.0)).alias("cost_dollars"),
        )
        .withColumn(
            "gross_profit",
            F.when(F.col("costed_units") == F.col("units"), F.col("sales_dollars").cast("double") - F.col("cost_dollars")),
        )
    )
