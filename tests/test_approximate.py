"""Approximate results stay within their stated error: distinct brands
within 5% (exact up to 100), quantiles within a rank error of 1% of n;
and every vendor lands in exactly one segment."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vendorlens.operators import summary as sm
from vendorlens.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_brands_within_five_percent(spark, folder):
    data = sf_dir(folder)
    got = {r.VendorNo: r.brands for r in jobs.approx_distinct_brands_per_vendor(spark, data).collect()}
    sales = jobs.read_table(spark, data, "retail_sales").where(F.col("VendorNo").isNotNull() & F.col("Brand").isNotNull())
    exact = {r.VendorNo: r.n for r in sales.groupBy("VendorNo").agg(F.countDistinct("Brand").alias("n")).collect()}
    assert set(got) == set(exact)
    for vendor, n in exact.items():
        if n <= 100:
            assert got[vendor] == n
        else:
            assert abs(got[vendor] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_approx_cohort_thresholds_rank_error(spark):
    data = sf_dir("sf0.01")
    values = [float(r[0]) for r in jobs.profitable_of(spark, data).select("TotalSalesDollars").collect()]
    for r in jobs.approx_sales_cohort_thresholds(spark, data).collect():
        assert _rank_ok(values, r.level, r.value)


def test_approx_summary_quartiles_rank_error(spark):
    data = sf_dir("odd")
    s = jobs.summary_of(spark, data)
    rows = jobs.approx_summary_quartiles(spark, data).collect()
    assert len(rows) == 16 * 3
    for c in sm.NUMERIC_SUMMARY_COLUMNS:
        vals = [float(r[0]) for r in s.select(F.col(c).cast("double")).collect() if r[0] is not None and math.isfinite(float(r[0]))]
        for r in (x for x in rows if x.column_name == c):
            assert (r.value is None) == (not vals)
            if vals:
                assert _rank_ok(vals, r.level, r.value)


def test_every_vendor_in_one_segment(spark):
    data = sf_dir("sf0.01")
    seg = jobs.vendor_kpi_clusters(spark, data, k=3).collect()
    names = [r.VendorName for r in seg]
    assert len(names) == len(set(names)) and all(0 <= r.segment < 3 for r in seg)
    vendors = jobs.profitable_of(spark, data).where(F.col("VendorName").isNotNull()).select("VendorName").distinct().count()
    assert len(names) == vendors
