"""Spark session setup, cluster configuration and checkpointing helpers."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, each stream gets its own class loader and recompiles all its code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(name: str) -> SparkSession:
    """Return the active session or create one. Jobs do not require any specific settings."""
    builder = SparkSession.builder.appName(name).config(map=SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, object]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Like ``set_defaults``, but only for the duration of the ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for operations that adaptive query execution cannot tune."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = (spark.conf.get("spark.checkpoint.dir", None) or "").rstrip("/")
    if not folder and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or f"{urlparse(folder).path}/" not in checkpoint_dir:
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="reelpulse-"))
    return folder or sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path under the shared folder for one run's outputs and checkpoints."""
    return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` like ``checkpointed``, but as compressed Parquet for large results.

    Upstream shuffle files are cleaned up immediately, so their disk usage does not accumulate
    across the steps of a long job.
    """
    spark = rows.sparkSession
    path = new_run_folder(spark, name)
    with defaults(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
