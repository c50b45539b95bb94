"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from tests.conftest import sf_dir
from vendorlens.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "top_vendors_by_sales" in names and "build_vendor_summary" in names
    assert "summary_of" not in names and "shared_summary_of" not in names
    assert not any(n.startswith("_") for n in names)


def test_run_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vendor_totals"
    assert main(["run", "vendor_totals", sf_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["VendorName", "TotalPurchaseDollars", "GrossProfit", "TotalSalesDollars"]
    assert written.count() > 0
