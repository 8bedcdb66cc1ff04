"""Streaming query helpers. Each job resumes from its own checkpoint directory on restart."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelpulse.functions.times import to_interval_string
from reelpulse.session import (
    SHUFFLE_PARTITIONS_KEY,
    defaults,
    get_fixed_partition_count,
    is_local,
)

Trigger = Mapping[str, object]

# On a cluster, use off-heap RocksDB with changelog checkpoints so state can exceed executor memory.
_CLUSTER_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def processing_time_trigger(period: timedelta) -> Trigger:
    """Return a trigger that runs one micro-batch per period until the query is stopped."""
    return {"processingTime": to_interval_string(period)}


# Run micro-batches back to back, either until stopped or until all available data is processed.
LIVE_TRIGGER = processing_time_trigger(timedelta(0))
BACKLOG_TRIGGER: Trigger = {"availableNow": True}


def start(
    spark: SparkSession,
    job: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a job. The first run permanently sets its state store provider and partition count."""
    state_settings = (
        {SHUFFLE_PARTITIONS_KEY: get_fixed_partition_count(spark)}
        if is_local(spark)
        else _CLUSTER_STATE_STORE_SETTINGS
    )
    # The query copies the session config on start, so the settings can be reverted immediately.
    with defaults(spark, state_settings):
        return job.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def drain(spark: SparkSession, job: DataStreamWriter, checkpoint: str) -> None:
    """Run a job and block until it has processed all available data."""
    start(spark, job, checkpoint, BACKLOG_TRIGGER).awaitTermination()
