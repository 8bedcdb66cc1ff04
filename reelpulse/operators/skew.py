"""Salted shuffle joins that distribute skewed keys across tasks.

Spark's built-in skew handling is based on size in bytes, so it misses keys with little input but
high join fan-out. It also does not apply to stateful streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelpulse.operators.sizing import can_broadcast
from reelpulse.session import checkpointed, get_fixed_partition_count

# Fraction of rows sampled to detect skewed keys, and the number of salt buckets per task.
SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 16


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, sample: DataFrame
) -> DataFrame:
    """Run an inner or left join, salting skewed keys in ``left`` and replicating them in ``right``.

    ``sample`` holds the join keys of a subset of ``left`` and only affects partitioning. The salt
    is a hash of the row, so it is deterministic across task retries. Duplicate rows get the same
    salt, so they should carry a unique id.
    """
    skewed_keys = broadcast(_find_skewed_keys(sample, right, keys))
    num_buckets = coalesce("_parts", lit(1))
    salted = left.join(skewed_keys, list(keys), "left").select(
        *left.columns, pmod(xxhash64(*left.columns), num_buckets).alias("_part")
    )
    replicated = right.join(skewed_keys, list(keys), "left").select(
        *right.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_part")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_part"], how).drop("_part")


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a :func:`salted_join`, sampling an already materialized ``left`` for skewed keys."""
    return salted_join(left, right, [key], how, left.sample(SAMPLE_FRACTION, seed=0))


def broadcast_or_salted_join(
    left: DataFrame, right: DataFrame, key: str, row_bytes: Column, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``right`` is small enough, otherwise a salted join.

    Both sides are read more than once, so they should be materialized or cheap to compute.
    """
    if can_broadcast(left.sparkSession, right.agg(F.sum(row_bytes)).first()[0]):
        return left.join(broadcast(right), key, how)
    return skew_join(left, right, key, how)


def lookup_join(
    stream: DataFrame,
    table: DataFrame,
    key: str,
    row_bytes: Column,
    num_buckets: int = 32,
) -> DataFrame:
    """Left-join a stream to a snapshot of a table, broadcasting the table if it is small enough.

    Otherwise every key is salted into ``num_buckets``, since skewed keys are not known in advance.
    """
    snapshot = checkpointed(table)
    if can_broadcast(table.sparkSession, snapshot.agg(F.sum(row_bytes)).first()[0]):
        return stream.join(broadcast(snapshot), key, "left")
    salted = stream.withColumn("_part", pmod(F.hash(*stream.columns), lit(num_buckets)))
    replicated = snapshot.withColumn(
        "_part", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_part"], "left").drop("_part")


def _find_skewed_keys(
    sample: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose estimated join output needs more than one salt bucket.

    There are always fewer such keys than the total number of buckets.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * get_fixed_partition_count(
        sample.sparkSession
    )
    matches = sample.groupBy(*keys).count().join(right.select(*keys), list(keys))
    pair_counts = checkpointed(
        matches.groupBy(*keys).agg(F.sum("count").alias("pairs"))
    )
    fraction = col("pairs") / pair_counts.agg(F.sum("pairs")).scalar()
    return pair_counts.select(
        *keys, ceil(fraction * total_buckets).alias("_parts")
    ).filter("_parts > 1")
