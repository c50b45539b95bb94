"""CSV folders: export, typed reading and folder ingest.

Reading follows the conventions of the files this project receives: a
header line, comma separators, double-quote quoting with doubled quotes
inside fields, and the usual spreadsheet spellings of a missing value.
Types are inferred per column from the text in one distributed pass
(whole numbers become bigint, other numbers double, everything else
string; dates stay text), the same rule for every file.

Folder ingest loads every entry whose name ends in ``.csv`` -- a single
file or a folder of part files, as Spark writes them -- into a table named
after it.  A manifest table records each entry once its table is fully
written, so a restarted ingest skips finished entries and rewrites any
table a stop left half written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.sources.storage import write_table

# Field texts read as missing, besides the empty field.
MISSING_TOKENS = ["NA", "N/A", "NULL", "NaN", "nan", "null", "None", "#N/A", "<NA>", "n/a"]

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a CSV folder with a header, replacing the folder.
    ``partition_by`` names columns whose values get folders of their own.

    Leading and trailing spaces in text are kept; NULL is the empty
    field and an empty string is written quoted.
    """
    (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
    )


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """All columns as text, with the missing-value spellings as NULL."""
    raw = _reader(spark, multi_line).csv(path)
    return raw.select(
        *[
            F.when(F.col(f"`{c}`").isin(MISSING_TOKENS) | (F.col(f"`{c}`") == ""), F.lit(None))
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in raw.columns
        ]
    )


def infer_types(text: DataFrame) -> dict[str, str]:
    """Column types from the text: bigint if every present value is a
    whole number that fits, double if every one is a number, else string.
    One aggregate over the data computes the answer for all columns."""
    checks = []
    for i, c in enumerate(text.columns):
        v = F.col(f"`{c}`")
        whole = v.rlike(_WHOLE) & v.try_cast("bigint").isNotNull()
        checks.append(F.count_if(v.isNotNull() & ~whole).alias(f"not_whole_{i}"))
        checks.append(F.count_if(v.isNotNull() & ~v.rlike(_NUMBER)).alias(f"not_number_{i}"))
    if not checks:
        return {}
    row = text.agg(*checks).first()
    types = {}
    for i, c in enumerate(text.columns):
        not_whole, not_number = row[2 * i], row[2 * i + 1]
        types[c] = "bigint" if not_whole == 0 else "double" if not_number == 0 else "string"
    return types


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV file or folder with a header, typed by ``infer_types``."""
    text = read_csv_text(spark, path, multi_line)
    types = infer_types(text)
    return text.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()])


def read_csv_declared(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    """A CSV file or folder with a header and a declared DDL schema."""
    return _reader(spark, multi_line).schema(schema).option("enforceSchema", False).csv(path)


def list_csv_entries(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(name, path) of every direct entry of ``folder`` ending in .csv.

    Only the folder's own entries are listed, through Spark's file system
    layer; an entry may be a single file or a folder of part files.
    """
    root = folder.rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(path)]
    return [(name, f"{root}/{name}") for name in sorted(names) if name.endswith(".csv")]


MANIFEST = "ingest_manifest"


def _manifest_rows(spark: SparkSession, manifest: str, folder: str) -> set[str]:
    if not spark.catalog.tableExists(manifest):
        return set()
    rows = spark.table(manifest).where(F.col("folder") == folder).select("entry").distinct().collect()
    return {r[0] for r in rows}


def ingest_csv_folder(
    spark: SparkSession,
    folder: str,
    root: str,
    resume: bool = False,
    manifest: str = MANIFEST,
    multi_line: bool = False,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Load every ``.csv`` entry of ``folder`` into a table named after it.

    Each table is replaced whole.  A run first strikes the folder's entries
    from the manifest and then lists each one as it is loaded.  With
    ``resume``, the entries listed by the stopped run are skipped and every
    other one is loaded from scratch.
    Returns (table_name, rows_loaded) for the entries loaded by this call,
    or for all entries when resuming (the stored row counts).
    A folder without CSV entries is an error and writes nothing.
    """
    entries = list_csv_entries(spark, folder)
    if only is not None:
        entries = [e for e in entries if e[0] in set(only)]
    if not entries:
        raise FileNotFoundError(f"no .csv files in {folder}")
    done = _manifest_rows(spark, manifest, folder) if resume else set()
    if not resume and spark.catalog.tableExists(manifest):
        mine = (F.col("folder") == folder) & F.col("entry").isin([name for name, _ in entries])
        write_table(spark.table(manifest).where(~mine), manifest, root)
    loaded = []
    for name, path in entries:
        table = name[: -len(".csv")]
        if name in done:
            continue
        stored = write_table(read_csv_inferred(spark, path, multi_line), table, root)
        rows = stored.count()
        record = spark.createDataFrame(
            [(folder, name, table, rows, datetime.now(timezone.utc))],
            "folder string, entry string, table_name string, rows_loaded bigint, loaded_at timestamp",
        )
        write_table(record, manifest, root, mode="append")
        loaded.append((table, rows))
    if resume:
        return stored_row_counts(spark, [n[: -len(".csv")] for n, _ in entries])
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")


def stored_row_counts(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """(table_name, rows_stored) for the named catalog tables."""
    out = None
    for t in tables:
        spark.catalog.refreshTable(t)
        part = spark.table(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows_stored"))
        out = part if out is None else out.unionByName(part)
    return out
