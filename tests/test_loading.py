"""Tests that the warehouse load looks up only potential duplicates. Messages are synthetic."""

from datetime import date
from unittest.mock import patch

from reelpulse.sources.tables import stream_table
from reelpulse.sources.warehouse import warehouse_table
from reelpulse.streaming import loading
from reelpulse.streaming.runner import drain
from tests.support import (
    add_rows,
    at,
    make_df,
    sort_rows,
    collect_sorted,
    count_shuffled_rows,
)

MINUTES_PER_DAY = 24 * 60


def make_warehouse_with_offsets(spark, base_dir, partition_offsets):
    warehouse = warehouse_table(spark, f"{base_dir}/warehouse")
    rows = [(*pair, at(), None, "stored", at()) for pair in partition_offsets]
    loading.import_rows(make_df(spark, "warehouse_rows", rows), warehouse)
    return warehouse


def load(spark, base_dir, warehouse, partition_offsets):
    add_rows(
        base_dir,
        "aggregate_records",
        [(*pair, at(), None, None) for pair in partition_offsets],
    )
    records_df = stream_table(spark, str(base_dir), "aggregate_records")
    drain(spark, loading.load_job(records_df, warehouse), f"{base_dir}/progress")


def test_records_above_partition_high_water_mark_are_not_shuffled(spark, tmp_path):
    warehouse = make_warehouse_with_offsets(spark, tmp_path, [(0, 5), (1, 9005)])
    shuffled_counts = []
    partition_offsets = [(0, n) for n in range(500)] + [
        (1, 9000 + n) for n in range(500)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with patch.object(
        warehouse,
        "append",
        lambda df, batch: shuffled_counts.append(count_shuffled_rows(df)),
    ):
        load(session, tmp_path, warehouse, partition_offsets)
    assert 0 < sum(shuffled_counts) < 50


def test_loads_offset_gaps_new_partitions_and_null_positions(
    spark, tmp_path, either_join
):
    stored_offsets = [(0, 3), (0, 5), (1, 90), (None, 4), (0, None)]
    new_offsets = [
        (0, 1),
        (0, 4),
        (0, 4),
        (0, 6),
        (0, 6),
        (1, 5),
        (2, 3),
        (None, 4),
        (0, None),
    ]
    warehouse = make_warehouse_with_offsets(spark, tmp_path, stored_offsets)
    load(spark, tmp_path, warehouse, [(0, 3), (0, 5), (0, 5), *new_offsets])
    actual_df = warehouse.read().select("msg_partition", "msg_offset", "msg_value")
    expected = [(*pair, "stored") for pair in stored_offsets] + [
        (*pair, None) for pair in new_offsets
    ]
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_retention_report_looks_up_only_excluded_records(spark, tmp_path):
    midnight = -19 * 60
    stored_rows = [(0, n, at(), None, None, at()) for n in [*range(500), 0]]
    add_rows(
        tmp_path,
        "warehouse_rows",
        [*stored_rows, (1, 0, at(-9 * MINUTES_PER_DAY), None, None, at())],
    )
    # The first record is already stored under another date; the next two straddle the cutoff.
    timestamps = [
        at(-5 * MINUTES_PER_DAY),
        at(midnight, micros=-1),
        at(midnight),
        None,
        at(MINUTES_PER_DAY),
    ]
    add_rows(
        tmp_path,
        "aggregate_records",
        [(1, n, ts, None, None) for n, ts in enumerate(timestamps)],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_checkpointed = loading.checkpointed
    shuffled_counts = []

    def checkpoint_spy(df):
        shuffled_counts.append(count_shuffled_rows(df))
        return original_checkpointed(df)

    with patch.object(loading, "checkpointed", checkpoint_spy):
        report_df = loading.warehouse_rolling_retention(
            session, str(tmp_path), date(2025, 5, 12)
        )
    assert collect_sorted(report_df) == [
        (None, None, 0, 0, None),
        (date(2025, 4, 3), True, 1, 0, False),
        (date(2025, 4, 11), True, 0, 0, False),
        (date(2025, 4, 12), False, 500, 501, True),
        (date(2025, 4, 13), False, 0, 1, True),
    ]
    assert 0 < sum(shuffled_counts) < 50
