"""Keeping the stored summary: the strict build stops on bad Volume
text, and merging batches gives the full rebuild whatever the split."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, sf_dir
from vendorlens.operators import quality
from vendorlens.operators import summary as sm
from vendorlens.operators.trends import vendor_monthly_trend
from vendorlens.plans import incremental
from vendorlens.sources.csv_files import ingest_csv_folder
from vendorlens.sources.storage import remove_old_versions, write_table
from vendorlens.sources.tables import read_sources


def test_strict_build_stops_on_volume_text(spark):
    src = read_sources(spark, sf_dir("sf0.01"))
    lenient = sm.vendor_summary(src.purchases, src.purchase_prices, src.sales, src.vendor_invoice)
    assert lenient.count() > 0
    strict = sm.vendor_summary(src.purchases, src.purchase_prices, src.sales, src.vendor_invoice, strict_volume=True)
    with pytest.raises(Exception, match="Volume is not a number"):
        strict.collect()


def test_three_batches_merge_into_the_full_summary(spark):
    src = read_sources(spark, sf_dir("odd"))
    cuts = [F.lit("2025-04-01").cast("date"), F.lit("2025-09-15").cast("date")]

    def part(df, col, i):
        d = F.col(col)
        # Rows without a date go to the first batch.
        first = F.coalesce(d < cuts[0], F.lit(True))
        second = ~first & (d < cuts[1])
        third = ~first & ~second
        return df.where([first, second, third][i])

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = "upkeep_" + uuid.uuid4().hex[:8]
    for i in (0, 1, 1, 2):  # a batch that runs twice counts once
        stored = incremental.upsert_vendor_summary(
            spark,
            part(src.purchases, "PODate", i),
            src.purchase_prices,
            part(src.sales, "SalesDate", i),
            part(src.vendor_invoice, "InvoiceDate", i),
            root,
            str(i),
            table,
        )
    full = sm.vendor_summary(src.purchases, src.purchase_prices, src.sales, src.vendor_invoice)
    assert_same_rows(stored.collect(), full.collect(), stored.columns)


def test_a_failed_write_keeps_the_old_rows(spark):
    root, name = tempfile.mkdtemp(prefix="run-", dir="/tmp"), "kept_" + uuid.uuid4().hex[:8]
    write_table(spark.range(5), name, root)
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_table(broken, name, root)
    assert spark.table(name).count() == 5
    assert write_table(spark.table(name).where("id > 1"), name, root, key="id").count() == 3
    assert spark.sql(f"SHOW TBLPROPERTIES {name} ('key')").first()["value"] == "id"


def test_a_table_changes_its_type_and_old_versions_go(spark):
    root, name = tempfile.mkdtemp(prefix="run-", dir="/tmp"), "retyped_" + uuid.uuid4().hex[:8]
    write_table(spark.range(5), name, root)
    text = spark.table(name).select(F.col("id").cast("string"), F.lit(1).alias("more"))
    assert write_table(text, name, root).dtypes == [("id", "string"), ("more", "int")]
    write_table(spark.sql("SELECT 2L AS more, 7 AS id"), name, root, mode="append")
    assert remove_old_versions(spark, name) == 1 and remove_old_versions(spark, name) == 0
    assert sorted(map(tuple, spark.table(name).collect())) == [*((str(i), 1) for i in range(5)), ("7", 2)]
    with pytest.raises(ValueError, match="has the columns"):
        write_table(spark.range(1), name, root, mode="append")


def test_resume_after_a_complete_run(spark):
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    manifest, names = "manifest_" + uuid.uuid4().hex[:8], ["t" + uuid.uuid4().hex[:8] for _ in range(2)]
    for name in names:
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write("a,b\n1,x\n2,y\n3,z\n4,w\n")
    ingest_csv_folder(spark, folder, root, manifest=manifest)
    # A second run stops inside the second file.
    ingest_csv_folder(spark, folder, root, manifest=manifest, only=[f"{n}.csv" for n in sorted(names)])
    write_table(spark.table(manifest).where(F.col("table_name") == min(names)), manifest, root)
    write_table(spark.table(max(names)).limit(1), max(names), root)
    done = ingest_csv_folder(spark, folder, root, resume=True, manifest=manifest).collect()
    assert sorted((r.table_name, r.rows_stored) for r in done) == [(n, 4) for n in sorted(names)]


def test_months_without_purchases_count_as_zero(spark):
    bought = spark.sql("SELECT 1L VendorNumber, to_date(d) PODate, CAST(v AS decimal(15,2)) Dollars FROM VALUES ('2025-01-03', 10), ('2025-03-04', 7) t(d, v)")
    sold = spark.sql("SELECT 1L VendorNo, to_date(d) SalesDate, CAST(v AS decimal(15,2)) SalesDollars FROM VALUES ('2025-02-03', 4), ('2025-06-01', 5) t(d, v)")
    rows = vendor_monthly_trend(bought, sold).orderBy("month").collect()
    assert [(r.month.month, r.purchase_change, r.sales_change) for r in rows] == [(1, None, None), (2, -10, 4), (3, 7, -4), (6, 0, 5)]


@pytest.mark.parametrize("few", [0, 500_000])
def test_only_rows_that_share_a_digest_are_compared_in_full(spark, monkeypatch, few):
    monkeypatch.setattr(quality, "FEW_DIGESTS", few)
    # Nulls do not count in the digest, so (1, null) and (null, 1) share one.
    rows = [(1, None), (None, 1), (2, 3), (2, 3), (2, 3), (None, None), (None, None), (4, 5)]
    tables = {"a": spark.createDataFrame(rows, "x long, y long"), "b": spark.createDataFrame([(4, 5)], "x long, y long")}
    found = quality.repeated_rows(tables)
    assert {tuple(r) for r in found["a"].collect()} == {(2, 3, 3), (None, None, 2)}
    assert found["b"].isEmpty()
    assert "LeftSemi" in found["a"]._jdf.queryExecution().optimizedPlan().toString()
