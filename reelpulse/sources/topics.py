"""The topic interface, the only link between streaming jobs, and a file-based implementation.

A *message* is what a job publishes: ``msg_value`` and optionally ``msg_key``, ``msg_ts`` and
``msg_headers``. A *record* is a consumed message, including its partition and offset.
"""

import json
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.sources.batches import Batch, write_noop, file_reader, for_each_batch
from reelpulse.sources.storage import Folder

HEADERS_TYPE = "array<struct<key: string, value: binary>>"
RECORD_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, msg_ts timestamp,"
    f" msg_key binary, msg_value binary, msg_headers {HEADERS_TYPE}"
)

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_SEGMENT = 2**33


class Topic(Protocol):
    """An append-only log of records."""

    def read(self) -> DataFrame:
        """Read all available records as a batch."""

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""

    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        """Append messages. ``batch`` identifies the source micro-batch, if any."""

    def sink(self, messages_df: DataFrame, output_mode: str) -> DataStreamWriter:
        """Return a stream writer that appends the messages emitted in ``output_mode``."""


def headers(**values: Column) -> Column:
    """Build the ``msg_headers`` column from the given values, serialized as strings."""
    entries = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in values.items()
    ]
    return array(*entries).cast(HEADERS_TYPE).alias("msg_headers")


def get_header(name: str) -> Column:
    """Return the named header's value as a string, or null if the header is missing."""
    entry = get(F.filter("msg_headers", lambda header: header.key == name), 0)
    return entry.value.cast("string")


def to_message_columns(messages_df: DataFrame) -> tuple[Column, Column, Column]:
    """Return key, value and headers in storage format, defaulting to a null key and no headers."""
    key = col("msg_key") if "msg_key" in messages_df.columns else lit(None)
    msg_headers = (
        col("msg_headers") if "msg_headers" in messages_df.columns else headers()
    )
    return key.cast("binary"), col("msg_value").cast("binary"), msg_headers


class FolderTopic:
    """A single-writer topic stored as numbered Parquet segments.

    Each segment is committed atomically and records its source micro-batch, so readers get every
    message exactly once, even across writer restarts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def read(self) -> DataFrame:
        """Read all available records as a batch."""
        # List segments explicitly: Spark treats two reads of one folder as the same data, even if
        # files were added in between.
        segment_numbers = range(1, self._folder.last_number(_segment_name) + 1)
        segment_paths = [
            self._folder / _segment_name(number) for number in segment_numbers
        ]
        return self._spark.read.schema(RECORD_SCHEMA).parquet(*segment_paths)

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""
        reader = file_reader(self._spark).schema(RECORD_SCHEMA)
        return reader.parquet(self._folder.path, recursiveFileLookup=True)

    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        """Append messages at new offsets. A missing ``msg_ts`` column defaults to the current time."""
        last_segment = self._folder.last_number(_segment_name)
        if batch and last_segment and self._has_reached(last_segment, batch):
            write_noop(messages_df)
            return
        key, value, msg_headers = to_message_columns(messages_df)
        row_index = monotonically_increasing_id() % _OFFSETS_PER_SEGMENT
        records_df = messages_df.select(
            spark_partition_id().cast("long").alias("msg_partition"),
            (row_index + last_segment * _OFFSETS_PER_SEGMENT).alias("msg_offset"),
            (
                "msg_ts"
                if "msg_ts" in messages_df.columns
                else current_timestamp().alias("msg_ts")
            ),
            key.alias("msg_key"),
            value.alias("msg_value"),
            msg_headers.alias("msg_headers"),
        )
        self._write_segment(last_segment + 1, records_df, batch)

    def sink(self, messages_df: DataFrame, output_mode: str) -> DataStreamWriter:
        """Return a stream writer that appends the messages emitted in ``output_mode``."""
        return for_each_batch(messages_df, self.publish, output_mode)

    def mirror(self, records_df: DataFrame) -> None:
        """Append records from another topic, preserving their partitions, offsets and timestamps."""
        self._write_segment(
            self._folder.last_number(_segment_name) + 1, records_df, None
        )

    def _has_reached(self, number: int, batch: Batch) -> bool:
        """Return whether a segment was written by ``batch`` or a later batch of the same query."""
        batch_metadata = json.loads(
            self._folder.read_text(f"{_segment_name(number)}/_batch")
        )
        query_id, committed_batch_id = batch_metadata or (None, None)
        return query_id == batch.query_id and committed_batch_id >= batch.number

    def _write_segment(
        self, number: int, records_df: DataFrame, batch: Batch | None
    ) -> None:
        staging_name = self._folder.draft_name()
        records_df.write.parquet(self._folder / staging_name)
        self._folder.write_text(f"{staging_name}/_batch", json.dumps(batch))
        self._folder.release(staging_name, _segment_name(number))


def _segment_name(number: int) -> str:
    return f"segment-{number:09d}"
