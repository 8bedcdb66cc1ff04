"""Fixed schemas and readers for the Parquet tables stored as ``<folder>/<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession

from reelpulse.sources.batches import file_reader
from reelpulse.sources.storage import Folder

_RECORD_METADATA_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_ts timestamp"

# In every table, the first two columns uniquely identify a row, apart from exact duplicates.
SCHEMAS = {
    "city_shapes": "city_rank bigint, city string, geojson string",
    "zone_shapes": "zone_id bigint, zone_name string, geojson string",
    "feed_polls": (
        "poll_id bigint, feed_id bigint, polled_at timestamp, http_status int, response_body string"
    ),
    "raw_records": f"{_RECORD_METADATA_SCHEMA}, appended_at timestamp, msg_key binary, msg_value binary",
    "rating_archive": (
        "rating_id bigint, ingest_ts timestamp, city string, movie_id string, rating string,"
        " rated_at string, longitude double, latitude double"
    ),
    "aggregate_records": f"{_RECORD_METADATA_SCHEMA}, msg_key binary, msg_value binary",
    "warehouse_rows": f"{_RECORD_METADATA_SCHEMA}, msg_key string, msg_value string, synced_at timestamp",
    "city_lookups": "lookup_id bigint, asked_at timestamp, city string",
}

# _SPLIT_BYTES is Spark's minimum file split size, but as little as _PARSE_BYTES of compressed JSON
# is enough parsing work to justify a separate task.
_SPLIT_BYTES, _PARSE_BYTES = 4 * 2**20, 48 * 2**10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a batch."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_messages(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of records as a batch, repartitioning it if needed to parallelize parsing."""
    return _repartition_if_small(
        read_table(spark, data_dir, table_name), data_dir, table_name
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from the beginning. New files are picked up in later micro-batches."""
    # A glob pattern allows the path to be either a single file or a folder.
    return (
        file_reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def stream_messages(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table of records, repartitioning it if needed to parallelize parsing."""
    return _repartition_if_small(
        stream_table(spark, data_dir, table_name), data_dir, table_name
    )


def _repartition_if_small(
    records_df: DataFrame, data_dir: str, table_name: str
) -> DataFrame:
    """Repartition a table only if it is so small that its scan would leave most cores idle."""
    spark = records_df.sparkSession
    size_bytes = Folder(spark, data_dir).size(f"{table_name}.parquet")
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _PARSE_BYTES
    )
    if num_partitions <= 2 * math.ceil(size_bytes / _SPLIT_BYTES):
        return records_df
    return records_df.repartition(num_partitions, *records_df.columns[:2])
