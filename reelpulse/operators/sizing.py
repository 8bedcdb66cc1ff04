"""The size check applied before every broadcast in this library."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.session import checkpointed

BROADCAST_LIMIT_KEY = "spark.reelpulse.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 2**20


def can_broadcast(spark: SparkSession, size_bytes: float | None) -> bool:
    """Return whether ``size_bytes`` is within the configured broadcast limit."""
    return (size_bytes or 0) <= int(
        spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT_BYTES))
    )


def with_join_hint(df: DataFrame, use_broadcast: bool) -> DataFrame:
    """Hint a broadcast join, or else a sort-merge join, whose skewed partitions Spark can split."""
    return df.hint("broadcast" if use_broadcast else "merge")


def materialize_with_join_hint(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Checkpoint a lookup table and add a join hint based on its measured size."""
    materialized = checkpointed(df)
    size_bytes = materialized.agg(F.sum(row_bytes)).first()[0]
    return with_join_hint(materialized, can_broadcast(df.sparkSession, size_bytes))
