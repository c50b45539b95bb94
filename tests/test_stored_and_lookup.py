"""Jobs with side effects or free-form output: the vendor drill-down
equals the filtered raw tables, the typed summary table is declared with
the summary's columns, quarantines are stored, and the build replaces
its table."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vendorlens.operators import summary as sm
from vendorlens.plans import jobs


def test_vendor_lookup_equals_the_filtered_tables(spark):
    data = sf_dir("odd")
    rows = jobs.vendor_lookup(spark, data).collect()
    vendor = json.loads(next(r.row for r in rows if r.table_name == "retail_sales"))["VendorNo"]
    expected = {
        "purchases": jobs.read_table(spark, data, "purchases").where(F.col("VendorNumber") == vendor).count(),
        "purchase_prices": jobs.read_table(spark, data, "purchase_prices").where(F.col("VendorNumber") == vendor).count(),
        "vendor_invoice": jobs.read_table(spark, data, "vendor_invoice").where(F.col("VendorNumber") == vendor).count(),
        "retail_sales": jobs.read_table(spark, data, "retail_sales").where(F.col("VendorNo") == vendor).count(),
    }
    got = {name: sum(1 for r in rows if r.table_name == name) for name in expected}
    assert got == expected


def test_typed_summary_table_is_declared(spark):
    jobs.summary_duplicate_keys(spark, sf_dir("sf0.001"))
    declared = {f.name: f.dataType.simpleString() for f in spark.table("vendor_sales_summary").schema.fields}
    assert declared == sm.SUMMARY_TYPES


def test_build_replaces_its_table_and_quarantines_are_stored(spark):
    first = jobs.build_vendor_summary(spark, sf_dir("sf0.001")).count()
    second = jobs.build_vendor_summary(spark, sf_dir("sf0.01")).count()
    assert spark.table("vendor_sales_summary").count() == second != first
    excluded = jobs.purchases_excluded_from_summary(spark, sf_dir("odd"))
    assert spark.table("purchases_excluded_quarantine").count() == excluded.count() > 0
    assert set(r.reason for r in excluded.select("reason").distinct().collect()) <= {"price", "unlisted"}
