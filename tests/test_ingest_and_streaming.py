"""Loading and streaming on small files built here: CSV dialect and type
inference, folder ingest and restarts, and exactly-once streaming across
a stop and a restart."""

from __future__ import annotations

import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vendorlens.operators import summary as sm
from vendorlens.sources import csv_files
from vendorlens.streaming import summaries as st


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_dialect_and_inference(spark):
    folder = _folder()
    # Made-up rows: a quoted field with doubled quotes and a comma, a
    # missing-value token in a numeric column, and a date that stays text.
    _write(
        f"{folder}/a.csv",
        'Name,Qty,Price,Day\n"a ""b"", c",3,1.50,2025-01-02\nplain,NA,2,2025-01-03\n,7,,2025-01-04\n',
    )
    df = csv_files.read_csv_inferred(spark, f"{folder}/a.csv")
    assert dict(df.dtypes) == {"Name": "string", "Qty": "bigint", "Price": "double", "Day": "string"}
    rows = df.orderBy("Day").collect()
    assert rows[0].Name == 'a "b", c' and rows[1].Qty is None and rows[2].Name is None and rows[2].Price is None


def test_folder_ingest_ignores_other_files_and_rejects_empty_folders(spark):
    folder = _folder()
    _write(f"{folder}/a.csv", "x,y\n1,2\n1,2\n3,4\n")
    _write(f"{folder}/b.csv.bak", "x\n9\n")
    root = _folder()
    manifest = "manifest_" + uuid.uuid4().hex[:8]
    out = csv_files.ingest_csv_folder(spark, folder, root, manifest=manifest)
    assert [(r.table_name, r.rows_loaded) for r in out.collect()] == [("a", 3)]
    with pytest.raises(FileNotFoundError):
        csv_files.ingest_csv_folder(spark, _folder(), root, manifest=manifest)


def test_resumed_ingest_loads_each_file_once(spark):
    folder = _folder()
    _write(f"{folder}/first.csv", "k\n1\n2\n")
    _write(f"{folder}/second.csv", "k\n1\n2\n3\n4\n")
    root = _folder()
    manifest = "manifest_" + uuid.uuid4().hex[:8]
    csv_files.ingest_csv_folder(spark, folder, root, manifest=manifest, only=["first.csv"])
    # A stop inside the second file leaves part of its table behind.
    csv_files.read_csv_inferred(spark, f"{folder}/second.csv").limit(1).write.mode("overwrite").option(
        "path", f"{root}/second"
    ).saveAsTable("second")
    out = csv_files.ingest_csv_folder(spark, folder, root, resume=True, manifest=manifest)
    assert sorted((r.table_name, r.rows_stored) for r in out.collect()) == [("first", 2), ("second", 4)]
    again = csv_files.ingest_csv_folder(spark, folder, root, resume=True, manifest=manifest)
    assert sorted((r.table_name, r.rows_stored) for r in again.collect()) == [("first", 2), ("second", 4)]


def test_csv_landing_ingest_is_exactly_once_across_restarts(spark):
    landing, base = _folder(), _folder()
    schema = "VendorNumber bigint, PONumber bigint, Freight decimal(15,2)"
    _write(f"{landing}/f1.csv", "VendorNumber,PONumber,Freight\n1,10,1.50\n1,10,1.50\n")
    st.csv_landing_ingest(spark, landing, "landed", schema, f"{base}/tables", f"{base}/ckpt", files_per_batch=1)
    _write(f"{landing}/f2.csv", "VendorNumber,PONumber,Freight\n2,20,\n")
    again = st.csv_landing_ingest(spark, landing, "landed", schema, f"{base}/tables", f"{base}/ckpt", files_per_batch=1)
    assert sorted(tuple(r) for r in again.collect()) == [(1, 10, 1.5), (1, 10, 1.5), (2, 20, None)]


def test_streaming_totals_survive_a_restart(spark):
    landing, base = _folder(), _folder()
    schema = "VendorNumber bigint, PONumber bigint, Freight decimal(15,2)"
    first = spark.createDataFrame([(1, 10, 1.5), (2, 20, None)], "VendorNumber bigint, PONumber bigint, Freight double")
    first.withColumn("Freight", F.col("Freight").cast("decimal(15,2)")).write.parquet(f"{landing}/w1")
    table = "freight_" + uuid.uuid4().hex[:8]
    stream = st.read_stream(spark, f"{landing}/*", schema, files_per_batch=1)
    st.maintain_table(st.streaming_freight_totals(stream), table, f"{base}/tables", f"{base}/ckpt", st.FREIGHT_KEYS)
    second = spark.createDataFrame([(1, 11, 2.25), (2, 21, None)], "VendorNumber bigint, PONumber bigint, Freight double")
    second.withColumn("Freight", F.col("Freight").cast("decimal(15,2)")).write.parquet(f"{landing}/w2")
    stream = st.read_stream(spark, f"{landing}/*", schema, files_per_batch=1)
    st.maintain_table(st.streaming_freight_totals(stream), table, f"{base}/tables", f"{base}/ckpt", st.FREIGHT_KEYS)
    got = {r.VendorNumber: r.FreightCost for r in spark.table(table).collect()}
    assert float(got[1]) == 3.75 and got[2] is None
    batch = {r.VendorNumber: r.FreightCost for r in sm.freight_summary(spark.read.parquet(f"{landing}/*")).collect()}
    assert got == batch
    assert os.path.isdir(f"{base}/ckpt/offsets")


def test_small_batches_store_only_the_groups_they_change(spark, monkeypatch):
    monkeypatch.setattr(st, "WHOLE_EVERY", 3)
    landing, base = _folder(), _folder()
    schema = "VendorNumber bigint, PONumber bigint, Freight decimal(15,2)"
    table = "freight_" + uuid.uuid4().hex[:8]
    batches = [[(1, 1), (2, 2), (None, 4)], [(2, 8)], [(None, 16)], [(3, 32)], [(1, 64)]]
    stored = []
    for i, rows in enumerate(batches):
        lines = spark.createDataFrame(rows, "VendorNumber bigint, Freight long")
        lines.select("VendorNumber", F.lit(1).cast("long").alias("PONumber"), F.col("Freight").cast("decimal(15,2)")).coalesce(
            1
        ).write.parquet(f"{landing}/w{i}")
        totals = st.streaming_freight_totals(st.read_stream(spark, f"{landing}/*", schema))
        st.maintain_table(totals, table, f"{base}/tables", f"{base}/ckpt", st.FREIGHT_KEYS)
        stored.append(spark.read.parquet(f"{base}/tables/{table}/batch={i}").count())
        want = {r.VendorNumber: r.FreightCost for r in sm.freight_summary(spark.read.parquet(f"{landing}/*")).collect()}
        assert {r.VendorNumber: r.FreightCost for r in spark.table(table).collect()} == want
    assert stored == [3, 1, 3, 1, 1]
    # A batch that stopped half-way and runs again leaves rows twice.
    last = f"{base}/tables/{table}/batch=4"
    spark.read.parquet(last).write.mode("append").parquet(last)
    assert {r.VendorNumber: r.FreightCost for r in spark.table(table).collect()} == want


def test_landing_files_with_other_columns_stop_the_stream(spark):
    landing, base = _folder(), _folder()
    schema = "VendorNumber bigint, PONumber bigint"
    for i, text in enumerate(["PONumber,VendorNumber\n10,1\n", "VendorNumber,PONumber\n1,ten\n"]):
        _write(f"{landing}/f.csv", text)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            st.csv_landing_ingest(spark, landing, "strict", schema, f"{base}/{i}", f"{base}/ckpt{i}")
        assert not os.path.exists(f"{base}/{i}/strict/_spark_metadata/0")  # nothing was appended


def test_profitable_export_reads_back_the_same(spark):
    from tests.conftest import assert_same_rows, sf_dir
    from vendorlens.plans import jobs

    out = _folder() + "/export"
    rows = jobs.export_profitable_summary(spark, sf_dir("odd"), out).collect()
    ddl = ", ".join(f"`{c}` {t}" for c, t in sm.SUMMARY_TYPES.items())
    back = csv_files.read_csv_declared(spark, out, ddl).collect()
    assert_same_rows(rows, back)


def test_volume_check_reports_rejected_rows(spark):
    from vendorlens.operators import quality

    prices = spark.createDataFrame(
        [(1, 1, "750"), (2, 1, " 1.5 "), (3, 2, "Unknown"), (4, 2, None), (5, 3, "1e3")],
        "Brand bigint, VendorNumber bigint, Volume string",
    )
    rejected, passed = quality.volume_check(prices)
    assert not passed and sorted(r.Brand for r in rejected.collect()) == [3, 5]
    assert quality.volume_check(prices.where("Brand < 3"))[1]


def test_daily_totals_merge_late_rows_into_their_own_day(spark):
    import datetime as dt

    landing, base = _folder(), _folder()
    schema = "SalesDate date, VendorNo bigint, SalesQuantity bigint, SalesDollars decimal(15,2), ExciseTax decimal(15,2)"
    cols = "SalesDate date, VendorNo bigint, SalesQuantity bigint, SalesDollars double, ExciseTax double"

    def land(name, rows):
        df = spark.createDataFrame(rows, cols)
        df.select(
            "SalesDate", "VendorNo", "SalesQuantity",
            F.col("SalesDollars").cast("decimal(15,2)").alias("SalesDollars"),
            F.col("ExciseTax").cast("decimal(15,2)").alias("ExciseTax"),
        ).write.parquet(f"{landing}/{name}")

    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    land("w1", [(d1, 7, 1, 2.0, 0.1), (d2, 7, 2, 4.0, None), (d2, 8, 1, 1.0, None)])
    table = "daily_" + uuid.uuid4().hex[:8]

    def run():
        stream = st.read_stream(spark, f"{landing}/*", schema, files_per_batch=1)
        st.maintain_table(st.streaming_daily_vendor_sales(stream), table, base, f"{base}/ckpt", st.DAILY_KEYS)
        return spark.table(table)

    run()
    # A later day first, then a late line for the first day, after a restart.
    land("w2", [(d3, 7, 5, 10.0, 0.5)])
    land("w3", [(d1, 7, 1, 2.0, None)])
    # A stop while a batch is stored leaves nothing that readers see, and hides no day.
    spark.read.parquet(f"{base}/{table}/batch=0").limit(1).write.parquet(f"{base}/{table}/batch=1/_temporary/0")
    got = {(r.SalesDate, r.VendorNo): (r.lines, r.units, float(r.dollars), r.tax) for r in run().collect()}
    assert got[(d1, 7)] == (2, 2, 4.0, Decimal("0.10"))
    assert got[(d2, 7)][0:3] == (1, 2, 4.0) and got[(d2, 7)][3] is None
    assert got[(d2, 8)][0] == 1 and got[(d3, 7)][1] == 5 and len(got) == 4


def test_batches_neither_load_nor_save_the_groups_they_do_not_touch(spark):
    landing, base = _folder(), _folder()
    schema = "VendorNumber bigint, PONumber bigint, Freight decimal(15,2)"
    table = "freight_" + uuid.uuid4().hex[:8]
    for i, (vendor, freight) in enumerate([(1, 5), (2, 7), (1, 8)]):
        line = spark.createDataFrame([(vendor, i, Decimal(freight))], schema)
        line.write.parquet(f"{landing}/w{i}")
        totals = st.streaming_freight_totals(st.read_stream(spark, f"{landing}/*", schema))
        st.maintain_table(totals, table, f"{base}/tables", f"{base}/ckpt", st.FREIGHT_KEYS)
    assert {r.VendorNumber: r.FreightCost for r in spark.table(table).collect()} == {1: 13, 2: 7}
    assert [r.FreightCost for r in spark.read.parquet(f"{base}/tables/{table}/batch=2").collect()] == [8]
    assert not os.path.exists(f"{base}/ckpt/state")
