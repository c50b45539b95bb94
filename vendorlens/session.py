"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "vendorlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from runtime
    sizes, coalesces small shuffle partitions and splits skewed ones; the
    session time zone is pinned so dates never shift.  On a cluster pass no
    ``master`` and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Stored intermediate results go once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints and durable job state.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  There is no fallback: a machine-local folder would
    not survive the loss of an executor on a cluster.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return found.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs keep the tables they store by default: the
    session's warehouse folder, which a cluster places on shared storage."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def materialize(df):
    """Write a result that several branches of a plan reuse once, to the
    shared checkpoint folder, and read it back with its lineage cut.

    A session without a checkpoint folder is an error: branches that each
    compute the rows anew could disagree on their order and numbering.
    """
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
