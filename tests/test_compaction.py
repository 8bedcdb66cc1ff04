"""Tests that compaction shuffles a superseded record only once. Messages are synthetic."""

import pytest
from pyspark.sql.functions import lit

from reelpulse.plans.upkeep import get_latest_per_key
from tests.support import at, make_df, collect_sorted, count_shuffled_rows

STORED_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, msg_ts timestamp,"
    " msg_key string, msg_value string, versions bigint"
)


@pytest.fixture
def records(spark, tmp_path):
    """Return a factory that writes consecutive versions per key, with AQE coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def write_records(keys: int, versions: int):
        session.range(keys * versions).selectExpr(
            "0L AS msg_partition",
            "id AS msg_offset",
            "timestamp_seconds(0) AS msg_ts",
            f"string(id div {versions}) AS msg_key",
            "string(id) AS msg_value",
            "1L AS versions",
        ).write.parquet(f"{tmp_path}/records")
        return session.read.parquet(f"{tmp_path}/records")

    return write_records


def test_only_one_row_per_key_is_reshuffled(records):
    assert (
        0
        < count_shuffled_rows(get_latest_per_key(records(keys=50, versions=10)))
        <= 500 + 50
    )


def test_hot_key_is_aggregated_across_multiple_tasks(records):
    latest_df = get_latest_per_key(records(keys=1, versions=100_000))
    # Each task that processes part of the key emits one partial aggregate row.
    assert 1 < count_shuffled_rows(latest_df) - 100_000 <= 8
    assert collect_sorted(latest_df.select("msg_offset", "versions")) == [
        (99_999, 100_000)
    ]


def test_version_count_excludes_only_exact_duplicates(spark):
    rows = [
        (0, 1, at(0), "a", "compacted earlier", 3),
        (0, 2**40, at(1), "a", "far off", 1),
        (1, 2, at(1), "a", None, 1),
        (0, 3, at(0), None, "keyless", 1),
        (0, 4, at(0), None, None, 1),
        (0, 5, at(0), "", "one value", 1),
        (0, 5, at(0), "", "other value", 1),
        (None, None, None, "b", None, 1),
        (0, -(2**63), None, "b", "", 1),
    ]
    stored_df = make_df(spark, STORED_SCHEMA, rows * 2)
    assert collect_sorted(get_latest_per_key(stored_df)) == [
        (0, -(2**63), None, "b", "", 2),
        (0, 3, at(0), None, "keyless", 1),
        (0, 4, at(0), None, None, 1),
        (0, 5, at(0), "", "other value", 2),
        (1, 2, at(1), "a", None, 5),
    ]
    assert collect_sorted(get_latest_per_key(stored_df.filter(lit(False)))) == []
