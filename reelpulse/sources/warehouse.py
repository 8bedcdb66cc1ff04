"""The warehouse table: raw JSON records from the aggregates topic, partitioned by message date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelpulse.functions.strict_json import SCALAR
from reelpulse.functions.times import utc_date
from reelpulse.operators.messages import decode
from reelpulse.sources.versioned import VersionedTable


def warehouse_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the warehouse table stored at ``path``."""
    return VersionedTable(spark, path, partition_by="msg_date")


def to_storage_layout(df: DataFrame, load_no: int | None = None) -> DataFrame:
    """Convert a DataFrame from the ``warehouse_rows`` schema to the storage schema.

    ``load_no`` identifies the load that ingested the rows and is null for imported rows.
    ``versions`` counts the records a row represents and can exceed 1 after compaction. ``msg_city``
    holds the message's city as a string so that lookups can filter without parsing JSON.
    """
    return decode(df, {"city": SCALAR}).select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        "msg_key",
        "msg_value",
        col("city").alias("msg_city"),
        "synced_at",
        lit(load_no).cast("bigint").alias("load_no"),
        lit(1).cast("bigint").alias("versions"),
        utc_date("msg_ts").alias("msg_date"),
    )
