"""Days on which a store stood without a brand, and stock that another store
could use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_stockouts(
    begin_inventory: DataFrame, end_inventory: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Every unbroken run of days on which the stock of a store and brand was at or
    below 0, from opening stock, deliveries and sales between the two counts.

    Stock only changes on days with lines, so each such day stands for all days
    until the next one, and no row is made for the days between.
    """
    opened = begin_inventory.select(F.min("startDate")).scalar()
    closed = end_inventory.select(F.max("endDate")).scalar()
    received = purchases.where(F.col("ReceivingDate").between(opened, closed))
    sold = sales.where(F.col("SalesDate").between(opened, closed))
    moves = (
        begin_inventory.select("Store", "Brand", opened.alias("day"), F.col("onHand").alias("units"))
        .unionByName(received.select("Store", "Brand", F.col("ReceivingDate").alias("day"), F.col("Quantity").alias("units")))
        .unionByName(sold.select("Store", "Brand", F.col("SalesDate").alias("day"), (-F.col("SalesQuantity")).alias("units")))
    )
    in_order = Window.partitionBy("Store", "Brand").orderBy("day")
    levels = (
        moves.groupBy("Store", "Brand", "day")
        .agg(F.sum("units").alias("units"))
        .select(
            "Store",
            "Brand",
            "day",
            F.sum("units").over(in_order).alias("stock"),
            F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), closed).alias("until"),
        )
        .withColumn("out", F.col("stock") <= 0)
    )
    starts = F.col("out") & ~F.coalesce(F.lag("out").over(in_order), F.lit(False))
    runs = levels.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order)).where("out")
    return (
        runs.groupBy("Store", "Brand", "run")
        .agg(F.min("day").alias("first_day"), F.max("until").alias("last_day"), F.min("stock").cast("bigint").alias("lowest_units"))
        .select("Store", "Brand", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days_out"), "lowest_units")
    )


def plan_store_transfers(end_inventory: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """Units to move from stores that hold more of a brand than they sold in the last
    ``days`` to stores that hold less.

    Spare units and lacking units of a brand stand in two rows, the largest stores
    first, and those at the same place are matched.  Each store covers a span of its
    row, so spans are joined, not units.
    """
    latest = sales.select(F.max("SalesDate")).scalar()
    recent = sales.where(F.datediff(latest, "SalesDate") < days).select("Store", "Brand", (-F.col("SalesQuantity")).alias("units"))
    # Older sales only tell that the store carries the brand; they change no balance.
    balance = (
        end_inventory.select("Store", "Brand", F.col("onHand").alias("units"))
        .unionByName(recent)
        .groupBy("Store", "Brand")
        .agg(F.sum("units").alias("spare"))
    )

    def spans(rows: DataFrame, name: str) -> DataFrame:
        largest = Window.partitionBy("Brand").orderBy(F.desc("units"), "Store").rowsBetween(Window.unboundedPreceding, 0)
        end = F.sum("units").over(largest)
        return rows.select("Brand", F.col("Store").alias(f"{name}_store"), (end - F.col("units")).alias(f"{name}_start"), end.alias(f"{name}_end"))

    givers = spans(balance.where("spare > 0").withColumn("units", F.col("spare")), "from")
    takers = spans(balance.where("spare < 0").withColumn("units", -F.col("spare")), "to")
    met = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return (
        givers.join(takers, "Brand")
        .where((F.col("from_start") < F.col("to_end")) & (F.col("to_start") < F.col("from_end")))
        .select("Brand", "from_store", "to_store", met.cast("bigint").alias("units"))
    )
