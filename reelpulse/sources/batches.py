"""Micro-batch helpers: size limits and the batch IDs that sinks use to detect replays."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

BATCH_LIMIT_KEY = "spark.reelpulse.maxBytesPerTrigger"


class Batch(NamedTuple):
    """A micro-batch identifier. The query ID survives restarts but changes with a new checkpoint."""

    query_id: str
    number: int


def file_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that loads all pending files at once, unless ``BATCH_LIMIT_KEY`` is set."""
    max_bytes = spark.conf.get(BATCH_LIMIT_KEY, None)
    return (
        spark.readStream.option("maxBytesPerTrigger", max_bytes)
        if max_bytes
        else spark.readStream
    )


def require_no_batch_limit(records: DataFrame) -> DataFrame:
    """Return ``records`` unchanged, or raise if it is streaming and ``BATCH_LIMIT_KEY`` is set.

    Use this in jobs that evict state or drop records by event time. Files are not in event-time
    order, so splitting a backlog across micro-batches would make records late.
    """
    if records.isStreaming and records.sparkSession.conf.get(BATCH_LIMIT_KEY, None):
        raise ValueError(
            f"{BATCH_LIMIT_KEY} would change this job's results; run it without"
        )
    return records


def force_batch_per_trigger(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even with no new data. The rows are unchanged."""
    heartbeat = stream.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    return stream.unionByName(
        heartbeat.filter("false").select(), allowMissingColumns=True
    )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, Batch], None], mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its identifier."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(rows, Batch(query_id, batch_id))

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_noop(rows: DataFrame) -> None:
    """Evaluate a batch with the noop sink, since streams only commit state for evaluated batches."""
    rows.write.format("noop").mode("append").save()
