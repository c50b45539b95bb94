"""Hand-sized cases with known answers, one per rule that decides the
numbers: cleaning order, division, stripping, fan-out, quantiles,
buckets, rounding and labels, chart statistics, CSV reading and
Student's t."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vendorlens.functions.expressions import dollar_label, lenient_double, round2_half_even, safe_divide, strip_text
from vendorlens.functions.student_t import t_quantile, t_two_sided_p
from vendorlens.operators import inference, profiling
from vendorlens.operators import summary as sm
from vendorlens.operators.quantiles import exact_quantiles, global_rank
from vendorlens.plans import analyses

# A small made-up chain: brand 10 has padded names, 11 never sells, 20 makes a
# loss, 21 has a zero-price line and no volume, 22 is not on the price list,
# 30 is oversold and 31 is never bought; vendor 3 has no invoice.
PURCHASES = [
    (1, "ACME  ", 10, "Gin ", 100, "10.00", 6, "60.00"),
    (1, "ACME  ", 10, "Gin ", 101, "10.00", 4, "40.00"),
    (1, "ACME  ", 11, "Rum", 101, "20.00", 5, "100.00"),
    (2, "BOLT", 20, "Gin", 200, "5.00", 20, "100.00"),
    (2, "BOLT", 21, "Ale", 200, "0.00", 3, "0.00"),
    (2, "BOLT", 21, "Ale", 201, "4.00", 10, "40.00"),
    (2, "BOLT", 22, "Port", 200, "7.00", 1, "7.00"),
    (3, "CORK", 30, "Wine", 300, "8.00", 2, "16.00"),
]
PRICES = [
    (1, 10, "15.00", "750"),
    (1, 11, "30.00", "162.5"),
    (2, 20, "8.00", "1000"),
    (2, 21, "5.00", None),
    (3, 30, "12.00", "750"),
    (3, 31, "9.00", "750"),
]
SALES = [
    (1, 10, 5, "15.00", "75.00", "0.50"),
    (1, 10, 3, "15.00", "45.00", "0.30"),
    (2, 20, 10, "8.00", "80.00", "1.00"),
    (2, 21, 10, "5.00", "50.00", "0.20"),
    (3, 30, 5, "12.00", "60.00", "0.25"),
    (3, 31, 1, "9.00", "9.00", "0.05"),
]
INVOICES = [(1, 100, "1.50"), (1, 101, "2.50"), (2, 200, "3.00")]


def _frames(spark, purchases=PURCHASES, prices=PRICES):
    p = spark.createDataFrame(
        [(a, b, c, d, e, Decimal(f), g, Decimal(h)) for a, b, c, d, e, f, g, h in purchases],
        "VendorNumber bigint, VendorName string, Brand bigint, Description string, PONumber bigint, "
        "PurchasePrice decimal(10,2), Quantity bigint, Dollars decimal(15,2)",
    )
    pp = spark.createDataFrame(
        [(a, b, Decimal(c), d) for a, b, c, d in prices],
        "VendorNumber bigint, Brand bigint, Price decimal(10,2), Volume string",
    )
    s = spark.createDataFrame(
        [(a, b, c, Decimal(d), Decimal(e), Decimal(f)) for a, b, c, d, e, f in SALES],
        "VendorNo bigint, Brand bigint, SalesQuantity bigint, SalesPrice decimal(10,2), "
        "SalesDollars decimal(15,2), ExciseTax decimal(15,2)",
    )
    vi = spark.createDataFrame(
        [(a, b, Decimal(c)) for a, b, c in INVOICES], "VendorNumber bigint, PONumber bigint, Freight decimal(15,2)"
    )
    return p, pp, s, vi


def _summary(spark, **kw):
    return sm.vendor_summary(*_frames(spark, **kw))


def _by_brand(df):
    return {r.Brand: r for r in df.collect()}


def test_summary_fill_first(spark):
    rows = _by_brand(_summary(spark))
    assert sorted(rows) == [10, 11, 20, 21, 30]
    gin = rows[10]
    assert (gin.VendorName, gin.Description) == ("ACME", "Gin")
    assert (gin.TotalPurchaseQuantity, gin.TotalPurchaseDollars) == (10, Decimal("100.00"))
    assert (gin.TotalSalesQuantity, gin.TotalSalesDollars, gin.TotalSalesPrice) == (8, Decimal("120.00"), Decimal("30.00"))
    assert gin.FreightCost == Decimal("4.00") and gin.GrossProfit == Decimal("20.00")
    assert gin.ProfitMargin == pytest.approx(16.666667, abs=1e-6)
    assert (gin.StockTurnover, gin.SalesToPurchaseRatio) == (0.8, 1.2)
    rum = rows[11]
    assert rum.GrossProfit == Decimal("-100.00") and rum.ProfitMargin == -math.inf
    assert (rum.StockTurnover, rum.SalesToPurchaseRatio) == (0.0, 0.0)
    assert rows[20].ProfitMargin == -25.0
    ale = rows[21]
    assert ale.Volume == 0.0 and ale.TotalPurchaseQuantity == 10 and ale.ProfitMargin == 20.0
    cork = rows[30]
    assert cork.FreightCost == Decimal("0.00") and cork.StockTurnover == 2.5
    assert rows[10].Volume == 750.0 and rows[11].Volume == 162.5


def test_summary_derive_first_zeroes_unsold(spark):
    p, pp, s, vi = _frames(spark)
    rows = _by_brand(sm.clean_summary_derive_first(sm.raw_summary(p, pp, s, vi)))
    assert rows[11].GrossProfit == Decimal("0.00") and rows[11].ProfitMargin == 0.0
    assert rows[10].ProfitMargin == pytest.approx(16.666667, abs=1e-6)


def test_refresh_is_idempotent(spark):
    once = sm.recompute_summary(_summary(spark).withColumn("Volume", F.col("Volume").cast("string")))
    twice = sm.recompute_summary(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_analyses_on_the_small_chain(spark):
    p = sm.profitable_rows(_summary(spark))
    assert sorted(r.Brand for r in p.collect()) == [10, 21, 30]
    top = [(r.VendorName, r.TotalSalesDollars) for r in analyses.top_vendors_by_sales(p).orderBy("rank").collect()]
    assert top == [("ACME", Decimal("120.00")), ("CORK", Decimal("60.00")), ("BOLT", Decimal("50.00"))]
    pareto = analyses.vendor_purchase_contribution(p).orderBy("rank").collect()
    assert [r.PurchaseContributionPct for r in pareto] == [64.1, 25.64, 10.26]
    assert [r.CumulativeContributionPct for r in pareto] == pytest.approx([64.1, 89.74, 100.0])
    slow = analyses.low_turnover_vendors(_summary(spark)).collect()
    # Over all summary rows: ACME's unsold Rum counts as turnover 0; BOLT's Ale (exactly 1) is left out.
    assert [(r.VendorName, r.StockTurnover) for r in slow] == [("ACME", 0.4), ("BOLT", 0.5)]
    unsold = {r.VendorName: r.UnsoldInventoryValue for r in analyses.unsold_capital_by_vendor(p).collect()}
    assert unsold == {"ACME": Decimal("20.00"), "BOLT": Decimal("0.00"), "CORK": Decimal("-24.00")}
    assert analyses.total_unsold_capital(p).first().total == Decimal("-4.00")
    donut = analyses.top_vendor_share_with_other(p).orderBy("rank").collect()
    assert donut[-1].VendorName == "Other Vendors" and sum(r.PurchaseContributionPct for r in donut) == pytest.approx(100)


def test_repeated_edges_stop_the_buckets(spark):
    with pytest.raises(Exception, match="edges repeat"):
        analyses.order_size_buckets(sm.profitable_rows(_summary(spark))).collect()


def test_price_list_fan_out(spark):
    doubled = _by_brand(_summary(spark, prices=PRICES + [PRICES[0]]))
    assert doubled[10].TotalPurchaseQuantity == 20 and doubled[10].TotalPurchaseDollars == Decimal("200.00")
    two_prices = PURCHASES + [(1, "ACME  ", 10, "Gin ", 102, "9.00", 1, "9.00")]
    rows = [r for r in _summary(spark, purchases=two_prices).collect() if r.Brand == 10]
    assert len(rows) == 2 and all(r.TotalSalesDollars == Decimal("120.00") for r in rows)


def test_division_rule(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)], "n double, d double")
    got = [r[0] for r in df.select(safe_divide("n", "d")).collect()]
    assert got == [math.inf, -math.inf, None, None, 1.5]


def test_strip_and_lenient_cast(spark):
    # Made-up names wrapped in tabs, newlines and a no-break space.
    df = spark.createDataFrame([("\t ACME\n",), (" BOLT \x1f",), (None,)], "v string")
    assert [r[0] for r in df.select(strip_text("v")).collect()] == ["ACME", "BOLT", None]
    vol = spark.createDataFrame([("750",), (" 1.5 ",), ("Unknown",), ("1d",), (None,)], "v string")
    assert [r[0] for r in vol.select(lenient_double("v")).collect()] == [750.0, 1.5, None, None, None]


def test_rounding_and_labels(spark):
    df = spark.createDataFrame([(0.125,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round2_half_even("x")).collect()] == [0.12, 1.01]
    amounts = spark.createDataFrame([(999.5,), (1125.0,), (999999.0,), (1234567.0,), (-25000000.5,), (12.0,)], "x double")
    labels = [r[0] for r in amounts.select(dollar_label("x")).collect()]
    assert labels == ["999.5", "1.12K", "1000.00K", "1.23M", "-25000000.5", "12.0"]


def test_quantiles_and_modes(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 8.0)], "v double")
    assert exact_quantiles(df, "v", [0.15]).first().value == pytest.approx(1.45)
    modes = spark.createDataFrame([(v, "b" if v > 1 else "a") for v in (3.0, 3.0, 1.0, 1.0, 2.0)], "v double, t string")
    got = {r.column_name: r for r in profiling.column_modes(modes, ["v"], ["t"]).collect()}
    assert (got["v"].mode_number, got["v"].frequency) == (1.0, 2)
    assert (got["t"].mode_text, got["t"].frequency) == ("b", 3)


def test_quantiles_of_groups_with_frequent_values(spark):
    groups = {"a": [float(i % 17) for i in range(500)], "b": [float(i) for i in range(7)] + [-math.inf], "c": [0.0] * 900 + [5.0]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double").repartition(6)
    levels = [0.0, 0.25, 1 / 3, 0.5, 0.9, 1.0]
    got = {(r.k, r.level): r.value for r in exact_quantiles(df, "v", levels, ["k"]).collect()}
    assert len(got) == len(groups) * len(levels)
    for (k, level), value in got.items():
        ordered = sorted(groups[k])
        at = level * (len(ordered) - 1)
        low, high = ordered[int(at)], ordered[min(int(at) + 1, len(ordered) - 1)]
        want = low if at == int(at) or low == high else None if math.isinf(low) else low + (at - int(at)) * (high - low)
        assert value == (want if want is None else pytest.approx(want))


def test_two_million_rows_get_different_ranks(spark):
    ranked = global_rank(spark.range(2_000_000).select(F.pmod(F.hash("id"), F.lit(1000)).alias("v"), "id"), [F.col("v"), F.col("id")])
    assert tuple(ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()) == (2_000_000, 1, 2_000_000)


def test_terciles_keep_equal_values_together(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 2, 2, 3, 4, 5, 6, 7])], "Brand bigint, TotalPurchaseQuantity bigint")
    df = df.withColumns(
        {
            "VendorNumber": F.lit(1).cast("bigint"),
            "VendorName": F.lit("V"),
            "PurchasePrice": F.lit(1).cast("decimal(10,2)"),
            "TotalPurchaseDollars": F.col("TotalPurchaseQuantity").cast("decimal(25,2)"),
        }
    )
    sizes = {r.OrderSize: r.rows for r in analyses.bulk_purchase_effect(df).collect()}
    assert sizes == {"Small": 4, "Medium": 2, "Large": 3}


def test_chart_statistics(spark):
    h = spark.createDataFrame([("c", v) for v in (0.0, 5.0, 10.0)], "column_name string, value double")
    assert [r["count"] for r in profiling.histogram(h, ["column_name"], bins=2).orderBy("bin").collect()] == [1, 2]
    d = spark.createDataFrame([("c", float(v)) for v in range(1, 6)], "column_name string, value double")
    at = spark.createDataFrame([("c", 0, 1.0), ("c", 1, 3.0)], "column_name string, k int, x double")
    dens = {r.k: r.density for r in profiling.density_at(d, at, ["column_name"]).collect()}
    assert dens[0] == pytest.approx(0.134807, abs=1e-6) and dens[1] == pytest.approx(0.195149, abs=1e-6)
    b = spark.createDataFrame([("c", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "column_name string, value double")
    box = profiling.box_stats(b, ["column_name"]).first()
    assert (box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker, box.outliers) == (3, 5, 7, 1, 8, 1)


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.5)], "a double, b double, c double")
    m = {(r.column_x, r.column_y): r.correlation for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9 and m[("a", "b")] is None and m[("b", "b")] is None and m[("a", "a")] == 1.0
    assert m[("a", "c")] == m[("c", "a")] and -1 <= m[("a", "c")] <= 1


def test_student_t(spark):
    df = spark.createDataFrame([(4.0, 0.975, -2.376354, 6.972256)], "d double, p double, t double, w double")
    row = df.select(t_quantile("p", "d").alias("q"), t_two_sided_p("t", "w").alias("p")).first()
    assert row.q == pytest.approx(2.776445, abs=1e-6)
    assert row.p == pytest.approx(0.049284, abs=1e-6)


def test_interval_and_welch_vectors(spark):
    top = [1, 2, 3, 4, 5]
    low = [2, 4, 6, 8, 10, 12]
    rows = [("top", float(v)) for v in top] + [("low", float(v)) for v in low]
    cohorts = spark.createDataFrame(rows, "cohort string, ProfitMargin double")
    stats = inference._cohort_stats(cohorts).collect()
    by = {r.cohort: r for r in stats}
    assert by["top"].mean == 3.0 and by["low"].n == 6
    t = (3.0 - 7.0) / math.sqrt(by["top"].var / 5 + by["low"].var / 6)
    assert t == pytest.approx(-2.376354, abs=1e-6)


def test_global_rank_matches_row_number(spark):
    from pyspark.sql import Window

    rows = [(i % 37, f"d{i:04d}") for i in range(400)]
    df = spark.createDataFrame(rows, "sales int, name string").repartition(7)
    order = [F.asc("sales"), F.asc("name")]
    got = {r.name: r["rank"] for r in global_rank(df, order).collect()}
    want = {r.name: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
