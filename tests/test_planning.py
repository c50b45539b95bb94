"""Stock and planning jobs on small hand-worked tables, and the forecast's
error on stored sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vendorlens.functions.expressions import composed
from vendorlens.operators import planning
from vendorlens.plans import jobs
from vendorlens.sources.tables import read_table


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2025-{text}")


SALES = "Store bigint, Brand bigint, SalesDate date, SalesQuantity bigint"
PURCHASES = (
    "Store bigint, Brand bigint, VendorNumber bigint, PODate date, ReceivingDate date, "
    "PurchasePrice decimal(10,2), Quantity bigint"
)
BEGIN = "Store bigint, Brand bigint, onHand bigint, startDate date"
END = "Store bigint, Brand bigint, onHand bigint, endDate date"


def test_stock_is_counted_between_the_two_dates(spark):
    begin = spark.createDataFrame([(1, 7, 10, day("01-01"))], BEGIN)
    end = spark.createDataFrame([(1, 7, 11, day("01-31")), (2, 7, 3, day("01-31"))], END)
    bought = [(1, 7, 5, day("01-02"), day(d), Decimal(1), n) for d, n in (("01-31", 6), ("02-01", 50))]
    sold = [(1, 7, day("01-01"), 4), (1, 7, day("02-01"), 9), (3, 8, day("01-05"), 2)]
    out = planning.reconcile_store_stock(
        begin, end, spark.createDataFrame(bought, PURCHASES), spark.createDataFrame(sold, SALES)
    )
    assert sorted(map(tuple, out.collect())) == [
        (1, 7, 10, 6, 4, 12, 11, -1), (2, 7, 0, 0, 0, 0, 3, 3), (3, 8, 0, 0, 2, -2, 0, 2),
    ]


def test_reorders_cover_the_slowest_delivery(spark):
    sales = spark.createDataFrame(
        [(1, 7, day("01-01"), 10), (1, 7, day("01-10"), 11), (1, 8, day("01-03"), 1), (2, 9, day("01-04"), -5)], SALES
    )
    end = spark.createDataFrame([(1, 7, 2, day("01-31"))], END)
    bought = [
        (1, 7, 5, day("01-02"), day("01-03"), Decimal(1), 1),
        (4, 7, 3, day("01-02"), day("01-04"), Decimal(1), 1),  # same day: the smaller number
        (1, 9, 3, day("01-01"), day("01-06"), Decimal(0), 1),  # the vendor's slowest delivery
    ]
    out = planning.plan_store_reorders(sales, end, spark.createDataFrame(bought, PURCHASES))
    # 21 units in 10 days are 10.5 in 5 days: 11, of which 2 are there.
    assert sorted(map(tuple, out.collect())) == [
        (1, 7, 3, 21, 2, 5, 9), (1, 8, None, 1, 0, None, None), (2, 9, 3, -5, 0, 5, 0),
    ]


def test_price_changes_up_down_and_back(spark):
    prices = [("01-01", "2.00", 5), ("01-05", "2.00", 1), ("01-05", "2.50", 4), ("01-06", "2.50", 10),
              ("01-09", "2.00", 3), ("01-10", "0.00", 99), ("01-11", "2.00", -1)]
    rows = [(i, 7, 5, day(d), None, Decimal(p), n) for i, (d, p, n) in enumerate(prices)]
    rows.append((1, 8, 5, day("01-01"), None, Decimal(3), 1))
    out = planning.purchase_price_changes(spark.createDataFrame(rows, PURCHASES)).orderBy("change_date").collect()
    assert [(r.change_date, r.old_price, r.new_price, r.change_pct, r.units, r.extra_dollars) for r in out] == [
        (day("01-05"), Decimal("2.00"), Decimal("2.50"), 25.0, 15, Decimal("7.50")),
        (day("01-09"), Decimal("2.50"), Decimal("2.00"), -20.0, 2, Decimal("-1.00")),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_near_that_of_the_last_period(spark, folder):
    sales = read_table(spark, sf_dir(folder), "retail_sales")
    age = F.datediff(F.lit(sales.agg(F.max("SalesDate")).first()[0]), "SalesDate")
    before = sales.groupBy("Brand").agg(F.sum(F.when(age.between(28, 55), F.col("SalesQuantity")).otherwise(0)).alias("before"))
    rows = planning.forecast_brand_demand(sales).join(before, "Brand").collect()
    assert len(rows) == sales.select("Brand").distinct().count()
    assert all(r.backtest_units >= 0 and r.forecast_units >= 0 for r in rows)
    error = sum(abs(r.backtest_units - r.actual_units) for r in rows)
    assert error <= 1.1 * sum(abs(r.before - r.actual_units) for r in rows)
    # What the last period sold does not reach the backtest.
    other = sales.withColumn("SalesQuantity", F.when(age < 28, 1000).otherwise(F.col("SalesQuantity")).cast("bigint"))
    changed = {r.Brand: r.backtest_units for r in planning.forecast_brand_demand(other).collect()}
    assert changed == pytest.approx({r.Brand: r.backtest_units for r in rows})


def test_names_in_either_encoding_are_one(spark):
    rows = spark.createDataFrame([("Cav\u00e9",), ("Cave\u0301",), (None,)], "name string")
    assert [r[0] for r in rows.select(composed(F.col("name"))).collect()] == ["Cav\u00e9", "Cav\u00e9", None]
    top = jobs.top_vendors_by_normalized_name(spark, sf_dir("sf0.01")).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len({r.VendorName for r in top}) == len(top)
