"""Storing result tables.

The rows of a table are a Parquet folder below a store root, and its name in
the session catalog is a view of that folder.  Replacing a table writes all new
rows to a new folder first and then points the name at it, in one step of the
catalog.  So a job may replace a table that it reads, a table can change its
columns and types, and it never lacks its rows or its name: not after a failed
write, nor while it is replaced.

Folders of earlier versions stay, since running jobs may still read them.
``remove_old_versions`` deletes those that this process has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders that this process has written, by table.
_written: dict[str, set[str]] = {}


def location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(
    df: DataFrame, name: str, root: str, mode: str = "overwrite", key: str | None = None
) -> DataFrame:
    """Write ``df`` as table ``name`` below ``root`` and return the stored rows.

    ``overwrite`` replaces the table once all rows are written, also when
    ``df`` reads it.  ``append`` adds rows of the same columns.  ``key`` names the
    columns that identify a row, recorded in the table's properties.
    """
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(name):
        stored = spark.table(name)
        if sorted(df.columns) != sorted(stored.columns):
            raise ValueError(f"{name} has the columns {stored.columns}, not {df.columns}")
        df.to(stored.schema).write.mode("append").parquet(current_folder(spark, name))
    else:
        folder = f"{location(root, name)}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        _written.setdefault(name, set()).add(folder)
        _point(spark, name, folder, key)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _point(spark: SparkSession, name: str, folder: str, key: str | None) -> None:
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        # A table that something else has created under this name.
        spark.sql(f"DROP TABLE {name}")
    properties = {"folder": folder} | ({"key": key} if key else {})
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS SELECT * FROM parquet.`{folder}`")


def current_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds the table's rows now."""
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('folder')").first()["value"]


def remove_old_versions(spark: SparkSession, name: str) -> int:
    """Delete the folders of earlier versions of a table that this process has
    written, and return their number.  Call it when no job reads them any more.
    Versions that other processes have written are left to them."""
    old = _written.get(name, set()) - {current_folder(spark, name)}
    for folder in old:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _written[name].discard(folder)
    return len(old)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_typed_table(spark: SparkSession, name: str, types: dict[str, str], root: str, key: str) -> None:
    """Declare table ``name`` with the given column types, without rows, unless it exists.

    The ``key`` columns are recorded in the table's properties, not enforced:
    Spark tables hold no constraints, so a query reports repeated keys.
    """
    if not table_exists(spark, name):
        columns = ", ".join(f"`{c}` {t}" for c, t in types.items())
        write_table(spark.createDataFrame([], columns), name, root, key=key)
