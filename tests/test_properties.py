"""Properties that hold for any input: quantiles agree with a brute-force
sort, histogram counts add up, shares add up to 100, swapping cohorts
negates t, and repartitioning the input changes no result."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, sf_dir
from vendorlens.operators import inference
from vendorlens.operators import summary as sm
from vendorlens.operators.quantiles import exact_quantiles
from vendorlens.plans import analyses, jobs

LEVELS = [0.0, 0.15, 0.25, 1 / 3, 0.5, 2 / 3, 0.75, 0.85, 1.0]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_quantiles_equal_a_sorted_list(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(3)
    want = [float(np.quantile(np.array(values, dtype=float), q)) for q in LEVELS]
    got = {round(r.level, 9): r.value for r in exact_quantiles(df, "v", LEVELS).collect()}
    assert [got[round(q, 9)] for q in LEVELS] == pytest.approx(want, abs=1e-9)


def test_histogram_counts_add_up(spark):
    data = sf_dir("sf0.01")
    hist = jobs.numeric_histograms(spark, data)
    totals = {(r.stage, r.column_name): r.n for r in hist.groupBy("stage", "column_name").agg(F.sum("count").alias("n")).collect()}
    s = jobs.summary_of(spark, data)
    for c in sm.NUMERIC_SUMMARY_COLUMNS:
        finite = s.where(F.col(c).isNotNull() & (F.abs(F.col(c).cast("double")) != math.inf)).count()
        assert totals[("all", c)] == finite


def test_unrounded_shares_add_up_to_100(spark):
    p = jobs.profitable_of(spark, sf_dir("sf0.01"))
    totals = analyses.vendor_totals(p)
    grand = totals.agg(F.sum("TotalPurchaseDollars")).first()[0]
    shares = [float(r[0]) / float(grand) * 100 for r in totals.select("TotalPurchaseDollars").collect()]
    assert sum(shares) == pytest.approx(100.0)
    donut = analyses.top_vendor_share_with_other(p).collect()
    assert sum(r.PurchaseContributionPct for r in donut) == pytest.approx(100.0)


def test_swapping_cohorts_negates_t(spark):
    stats = spark.createDataFrame(
        [(5, 6, 3.0, 7.0, 2.5, 14.0)], "n_top bigint, n_low bigint, mean_top double, mean_low double, _v1 double, _v2 double"
    )
    swapped = stats.select(
        F.col("n_low").alias("n_top"), F.col("n_top").alias("n_low"), F.col("mean_low").alias("mean_top"),
        F.col("mean_top").alias("mean_low"), F.col("_v2").alias("_v1"), F.col("_v1").alias("_v2"),
    )
    one = inference.welch_test(stats).first()
    two = inference.welch_test(swapped).first()
    assert one.t == pytest.approx(-2.376354, abs=1e-6) and one.df == pytest.approx(6.972256, abs=1e-6)
    assert two.t == pytest.approx(-one.t) and two.p == pytest.approx(one.p) and one.reject


@pytest.mark.parametrize("name", ["top_vendors_by_sales", "promotion_candidates", "bulk_purchase_effect"])
def test_repartitioning_changes_nothing(spark, name):
    src = jobs.read_sources(spark, sf_dir("sf0.01"))
    plain = sm.profitable_rows(sm.vendor_summary(src.purchases, src.purchase_prices, src.sales, src.vendor_invoice))
    shuffled = sm.profitable_rows(
        sm.vendor_summary(
            src.purchases.repartition(13), src.purchase_prices.repartition(3), src.sales.repartition(11), src.vendor_invoice
        )
    )
    fn = getattr(analyses, name)
    # Double sums may differ in the last bit with the order of addition.
    assert_same_rows(fn(plain).collect(), fn(shuffled).collect())


def _python_label(x: float) -> str:
    if x >= 1_000_000:
        return f"{x / 1_000_000:.2f}M"
    if x >= 1_000:
        return f"{x / 1_000:.2f}K"
    text = f"{x:.2f}"
    return text[:-1] if text.endswith("0") else text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-5_000_000_000, max_value=5_000_000_000), min_size=1, max_size=40))
def test_labels_match_python_formatting(spark, cents):
    from vendorlens.functions.expressions import dollar_label

    amounts = [c / 100 for c in cents] + [1125.0, 999999.0, 2675.0, 0.125 * 1000, -0.5]
    df = spark.createDataFrame([(a,) for a in amounts], "x double")
    got = [r[0] for r in df.select(dollar_label("x")).collect()]
    assert got == [_python_label(a) for a in amounts]


def _python_divide(n, d):
    if n is None or d is None:
        return None
    if d != 0:
        return n / d
    return math.inf if n > 0 else -math.inf if n < 0 else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-1000, 1000)), st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=40))
def test_division_matches_the_rule(spark, pairs):
    from vendorlens.functions.expressions import safe_divide

    rows = [(None if n is None else float(n), None if d is None else float(d)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n double, d double")
    got = [r[0] for r in df.select(safe_divide("n", "d")).collect()]
    assert got == [_python_divide(n, d) for n, d in rows]
