"""Plan checks: filters reach the Parquet scan, only needed columns are
read, purchase lines are aggregated before the price-list join, per-group
top-k runs as a grouped limit before the shuffle, and no Python function
touches table rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import sf_dir
from vendorlens.plans import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.01")


def test_purchase_filter_and_columns_reach_the_scan(spark, data):
    plan = plan_of(jobs.purchase_summary(spark, data))
    assert "GreaterThan(PurchasePrice,0.00)" in plan
    scan = re.search(r"purchases\.parquet.*?ReadSchema: struct<([^>]*)", plan)
    assert scan and "InventoryId" not in scan.group(1) and "PODate" not in scan.group(1)


def test_lines_are_summed_before_the_price_list_join(spark, data):
    plan = plan_of(jobs.purchase_summary(spark, data))
    pre = re.search(r"HashAggregate\(keys=\[VendorNumber#\d+L, VendorName#\d+, Brand#\d+L, Description#\d+, PurchasePrice#\d+\], functions=\[partial_sum", plan)
    assert pre is not None
    # The pre-aggregate sits below the join with the price list.
    assert plan.index("Join") < pre.start()


def test_vendor_filter_reaches_the_scan(spark, data):
    plan = plan_of(jobs.vendor_sales_by_brand(spark, data))
    assert "EqualTo(VendorNo," in plan


def test_top_values_use_a_grouped_limit_before_the_shuffle(spark, data):
    plan = plan_of(jobs.top_value_counts(spark, data))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_vendors_by_sales",
        "promotion_candidates",
        "correlation_matrix",
        "kernel_density_curves",
        "margin_welch_test",
        "summary_describe",
    ],
)
def test_no_python_functions_in_plans(spark, data, name):
    plan = plan_of(getattr(jobs, name)(spark, data))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
