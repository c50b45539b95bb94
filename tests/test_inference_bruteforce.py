"""The statistics without an SQL statement, checked by brute force in
plain Python over the collected cohort rows: interval bounds, the t
critical value by a round trip through the tail probability, the Welch
test with the p-value integrated numerically, and the cohort histograms
with their densities."""

from __future__ import annotations

import math
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vendorlens.functions.student_t import t_two_sided_p
from vendorlens.plans import jobs


@pytest.fixture(scope="module")
def margins(spark):
    rows = jobs.sales_cohorts(spark, sf_dir("sf0.01")).collect()
    return {c: [r.ProfitMargin for r in rows if r.cohort == c] for c in ("top", "low")}


def _t_pdf(x: float, df: float) -> float:
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    return math.exp(log_c - (df + 1) / 2 * math.log1p(x * x / df))


def _two_sided_p(t: float, df: float, steps: int = 4000) -> float:
    """2 * integral of the density from |t| to infinity, by Simpson's rule
    after the substitution x = |t| / u (u in (0, 1])."""
    a = abs(t)
    if a == 0:
        return 1.0

    def g(u: float) -> float:
        return 0.0 if u == 0 else _t_pdf(a / u, df) * a / (u * u)

    h = 1.0 / steps
    total = g(0.0) + g(1.0) + sum((4 if i % 2 else 2) * g(i * h) for i in range(1, steps))
    return 2 * total * h / 3


def test_confidence_intervals(spark, margins):
    got = {r.cohort: r for r in jobs.margin_confidence_intervals(spark, sf_dir("sf0.01")).collect()}
    for cohort, values in margins.items():
        row = got[cohort]
        n, m, s = len(values), mean(values), stdev(values)
        assert row.n == n and row.mean == pytest.approx(m) and row.std == pytest.approx(s)
        half = row.t_critical * s / math.sqrt(n)
        assert (row.lower, row.upper) == (pytest.approx(m - half), pytest.approx(m + half))
        back = spark.range(1).select(t_two_sided_p(F.lit(row.t_critical), F.lit(float(n - 1)))).first()[0]
        assert back == pytest.approx(0.05, abs=1e-9)


def test_welch_test(spark, margins):
    row = jobs.margin_welch_test(spark, sf_dir("sf0.01")).first()
    top, low = margins["top"], margins["low"]
    a, b = stdev(top) ** 2 / len(top), stdev(low) ** 2 / len(low)
    t = (mean(top) - mean(low)) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (len(top) - 1) + b * b / (len(low) - 1))
    assert (row.n_top, row.n_low) == (len(top), len(low))
    assert row.t == pytest.approx(t) and row.df == pytest.approx(df)
    p = _two_sided_p(t, df)
    assert row.p == pytest.approx(p, rel=1e-6, abs=1e-12) and row.reject == (p < 0.05)


def test_cohort_histograms(spark, margins):
    got = jobs.cohort_margin_histograms(spark, sf_dir("sf0.01")).collect()
    for cohort, values in margins.items():
        lo, hi = min(values), max(values)
        w = (hi - lo) / 30
        counts = [0] * 30
        for v in values:
            counts[min(29, max(0, math.floor((v - lo) / w)))] += 1
        n, s = len(values), stdev(values)
        h = s * n ** -0.2
        rows = sorted((r for r in got if r.cohort == cohort), key=lambda r: r.bin)
        assert [r["count"] for r in rows] == counts
        for r in rows:
            mid = (r.lower + r.upper) / 2
            dens = sum(math.exp(-0.5 * ((mid - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
            assert r.density == pytest.approx(dens, rel=1e-9, abs=1e-15)
