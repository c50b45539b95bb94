"""The most sold brands of a stream, from a bounded number of counters.

The list is a Misra-Gries summary, which merges: the sums of a batch are added to
the counters, and if there are then too many, the largest of those beyond the
limit is taken off all, which removes at least that many counters.  What has been
taken off in total is therefore at most the summed units divided by the number of
counters, in any order of the rows and for any size of batches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.sources.storage import write_table


def counters(state: DataFrame | None, sums: DataFrame, most: int) -> DataFrame:
    """``state`` and ``sums`` (Brand, units) merged into at most ``most`` counters.
    The row without brand holds the units of all brands and is kept as it is."""
    whole = sums.agg(F.lit(None).cast("bigint").alias("Brand"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    both = sums.unionByName(whole)
    if state is not None:
        both = both.unionByName(state.select("Brand", "units"))
    merged = both.groupBy("Brand").agg(F.sum("units").alias("units"))
    largest = merged.where("Brand IS NOT NULL").orderBy(F.desc("units")).limit(most + 1)
    over = largest.select(F.when(F.count("*") > most, F.min("units")).otherwise(0)).scalar()
    left = F.when(F.col("Brand").isNull(), F.col("units")).otherwise(F.col("units") - over)
    return merged.select("Brand", left.alias("units")).where("Brand IS NULL OR units > 0")


def most_sold(state: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """The brands that hold at least ``share`` of all units, and none that holds
    less than ``share - error``.  ``units`` is at most ``error`` of all too low."""
    whole = state.where("Brand IS NULL").select("units").scalar()
    return state.where(F.col("Brand").isNotNull() & (F.col("units") >= whole * (share - 0.75 * error))).select("Brand", "units")


def watch_sales(
    sales_stream: DataFrame,
    table: str,
    root: str,
    checkpoint: str,
    share: float = 0.001,
    error: float = 0.0001,
    until_done: bool = True,
):
    """Keep the counters of a sales stream in ``table``, current after each batch;
    ``most_sold`` lists the brands from them.

    Rows with no or negative units are left out.  The stored counters carry the
    number of the last batch in them, so a batch that runs again after a stop is
    not added twice.  With ``until_done`` the job ends when all files are read and
    returns the list; otherwise it returns the running query.
    """
    spark = sales_stream.sparkSession
    most = math.ceil(2 / error)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # each query has a session of its own
        state = spark.table(table) if spark.catalog.tableExists(table) else None
        if state is not None and state.first()["batch"] >= batch_id:
            return
        sums = batch.groupBy("Brand").agg(F.sum("SalesQuantity").alias("units")).persist()
        write_table(counters(state, sums, most).withColumn("batch", F.lit(batch_id).cast("bigint")), table, root)
        sums.unpersist()

    sold = sales_stream.where("SalesQuantity > 0 AND Brand IS NOT NULL").select("Brand", "SalesQuantity")
    writer = sold.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    if not until_done:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    spark.catalog.refreshTable(table)
    return most_sold(spark.table(table), share, error)
