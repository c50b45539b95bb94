"""Helpers shared by the text operators: stored intermediate tables and
column functions that run over Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.session import shared_checkpoint_dir


class Scratch:
    """Intermediate tables of one run, in a new folder below the cluster's
    shared checkpoint folder, so that any executor can read them again after
    another one is lost."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_checkpoint_dir(spark)}/text-{uuid.uuid4().hex}"
        self._made: set[str] = set()
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the stored rows, with a short plan."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        self._made.add(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.stored_at = path
        return stored

    def store_sorted(self, df: DataFrame, key: str) -> DataFrame:
        """Like ``store``, in one sorted file for each partition of a shuffle by
        ``key``.  Joins on ``key`` inside ``sorted_scans`` then read the rows as
        they lie, without a shuffle or a sort.  Needs a catalog entry, which
        ``drop`` removes."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        name = f"text_{uuid.uuid4().hex}"
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(parts, key).write.bucketBy(parts, key).sortBy(key)
        writer.format("parquet").option("path", path).saveAsTable(name)
        self._made.add(path)
        stored = self.spark.table(name)
        stored.stored_at, stored.stored_as = path, name
        return stored

    def together(self, *tables: DataFrame) -> DataFrame:
        """All rows of stored tables with the same columns, in one scan."""
        return self.spark.read.schema(tables[0].schema).parquet(*[t.stored_at for t in tables])

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object stored and that no later step reads."""
        for table in tables:
            path = getattr(table, "stored_at", None)
            if path in self._made:
                if name := getattr(table, "stored_as", None):
                    self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
                self._made.discard(path)


@contextmanager
def sorted_scans(spark: SparkSession):
    """Let Spark rely on the order in which ``store_sorted`` wrote its files."""
    setting = "spark.sql.legacy.bucketedTableScan.outputOrdering"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns named like ``names`` in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(
    df: DataFrame,
    inputs: list[str],
    fields: dict[str, str],
    compute: Callable[..., list[pa.Array]],
) -> DataFrame:
    """Append columns that ``compute`` makes from Arrow arrays of ``inputs``.

    ``fields`` names the new columns with their Spark types.  All other
    columns pass through unchanged; one named like a new column is replaced.
    """
    new = {n.lower() for n in fields}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in new]
    at = [df.columns.index(c) for c in inputs]
    added = T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items()))
    schema = T.StructType([df.schema[i] for i in kept] + list(added))
    names = schema.names

    def run(batches):
        for batch in batches:
            made = compute(*[batch.column(i) for i in at])
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + made, names=names)

    return df.mapInArrow(run, schema)


def texts_as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()
