"""Test that table loads, expiry, compaction and backfills modify only the intended data."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelpulse.plans import reprocessing, serving, upkeep
from reelpulse.sources.tables import stream_table
from reelpulse.sources.versioned import MAX_FOLDERS, VersionedTable
from reelpulse.sources.warehouse import warehouse_table
from reelpulse.streaming import counting, current, movies
from reelpulse.streaming.loading import Retention, import_rows, load_job
from reelpulse.streaming.runner import drain
from tests.deliveries import StreamJobHarness
from tests.support import add_rows, at, count, make_df, rating, collect_sorted

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def warehouse(spark, tmp_path) -> VersionedTable:
    """Create a table with two versions of key ``a`` and two null-key records over three dates."""
    table = warehouse_table(spark, f"{tmp_path}/warehouse")
    messages = [
        (1, -2 * MINUTES_PER_DAY, "a"),
        (2, -MINUTES_PER_DAY, None),
        (5, 0, "a"),
        (5, 0, "a"),
        (6, 0, None),
    ]
    rows = [
        (0, offset, at(minute), key, "stored", at(15))
        for offset, minute, key in messages
    ]
    import_rows(make_df(spark, "warehouse_rows", rows), table)
    return table


def test_load_inserts_missing_records_idempotently(spark, tmp_path, warehouse):
    # The last value is deliberately invalid UTF-8.
    records = [
        (0, 4, at(), None, None),
        (0, 5, at(), b"a", b"other"),
        (1, 5, at(), b"a", b"\xff"),
    ]
    add_rows(tmp_path, "aggregate_records", records)
    for checkpoint_name in ("first", "fresh"):
        job = load_job(
            stream_table(spark, str(tmp_path), "aggregate_records"), warehouse
        )
        drain(spark, job, f"{tmp_path}/{checkpoint_name}")
    today_df = warehouse.read(partitions=[at().date()])
    assert collect_sorted(
        today_df.select("msg_partition", "msg_offset", "msg_value")
    ) == [
        (0, 4, None),
        (0, 5, "stored"),
        (0, 6, "stored"),
        (1, 5, "�"),
    ]


def test_expiry_drops_partitions_idempotently_without_deleting_files(warehouse):
    report_df = upkeep.expire(warehouse, retention_days=3, today=date(2025, 4, 14))
    assert collect_sorted(report_df) == [
        (date(2025, 4, 10), True, 1, 0),
        (date(2025, 4, 11), False, 1, 1),
        (date(2025, 4, 12), False, 2, 2),
    ]
    upkeep.expire(warehouse, retention_days=3, today=date(2025, 4, 14))
    assert warehouse.version() == 2 and warehouse.read(version=1).count() == 4
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "msg_date=2025-04-10"
    ]


def test_compaction_is_idempotent(warehouse):
    for _ in range(2):
        upkeep.compact(warehouse)
        compacted_df = warehouse.read().select("msg_offset", "versions")
        assert collect_sorted(compacted_df) == [(2, 1), (5, 2), (6, 1)]
    assert warehouse.partitions() == ["2025-04-11", "2025-04-12"]


def test_failed_write_leaves_table_unchanged(warehouse):
    original_df = warehouse.read()
    with pytest.raises(Exception, match="half way"):
        warehouse.append(
            original_df.filter("assert_true(msg_offset < 6, 'half way') IS NULL")
        )
    assert collect_sorted(warehouse.read()) == collect_sorted(original_df)


def test_backfill_overwrites_only_selected_date_partitions(spark, tmp_path):
    def make_archive(*minutes: float):
        rows = [
            (rating_id, at(minute), "A", *[None] * 5)
            for rating_id, minute in enumerate(minutes)
        ]
        return make_df(spark, "rating_archive", rows)

    reprocessing.backfill(
        make_archive(-2 * MINUTES_PER_DAY, -MINUTES_PER_DAY, 30), str(tmp_path)
    )
    rates_table = reprocessing.backfill(
        make_archive(0, 4, 5, 300, -2 * MINUTES_PER_DAY, -2 * MINUTES_PER_DAY),
        str(tmp_path),
        dates=(date(2025, 4, 11), date(2025, 4, 12)),
        window=timedelta(minutes=5),
        threshold=1,
    )
    assert collect_sorted(rates_table.read().drop("city", "window_date")) == [
        (at(-2 * MINUTES_PER_DAY), at(1 - 2 * MINUTES_PER_DAY), 1, False),
        (at(0), at(5), 2, True),
        (at(5), at(10), 1, False),
    ]


def test_load_expires_and_purges_partitions_as_date_advances(
    spark, tmp_path, warehouse
):
    add_rows(
        tmp_path,
        "aggregate_records",
        [
            (0, 0, at(-9 * MINUTES_PER_DAY), None, None),
            (0, 7, at(MINUTES_PER_DAY), None, None),
        ],
    )
    for day, retained_days in ((14, ["11", "12", "13"]), (16, ["13"])):
        retention = Retention(
            days=3, today=lambda day=day: date(2025, 4, day), purge=True
        )
        records_df = stream_table(spark, str(tmp_path), "aggregate_records")
        drain(spark, load_job(records_df, warehouse, retention), f"{tmp_path}/progress")
        partition_dirs = {
            file.parent.name for file in tmp_path.glob("warehouse/data/*/*/*.parquet")
        }
        assert sorted(partition_dirs) == [
            f"msg_date=2025-04-{d}" for d in retained_days
        ]
    assert collect_sorted(warehouse.read().select("msg_offset")) == [(7,)]
    assert warehouse.read(version=1).isEmpty()


def test_purge_preserves_files_from_previous_runs(spark, tmp_path, warehouse):
    reopened_table = warehouse_table(spark, f"{tmp_path}/warehouse")
    Retention(days=0, today=lambda: date(2025, 4, 12), purge=True).apply(reopened_table)
    assert reopened_table.partitions() == ["2025-04-12"]
    assert (
        len(reopened_table.unused_folders()) == 2
        and warehouse.read(version=1).count() == 4
    )


@pytest.mark.parametrize(
    "table_at, job, message",
    [
        (
            movies.scores_table,
            movies.movie_scores_job,
            lambda n: rating(movieId=str(n)),
        ),
        (counting.sums_table, counting.payload_time_job, lambda n: rating(f"City {n}")),
        (
            current.serving_table,
            current.newest_minute_job,
            lambda n: count(f"City {n}", 0, 1),
        ),
    ],
)
def test_single_record_upsert_writes_one_row(spark, tmp_path, table_at, job, message):
    table = table_at(spark, f"{tmp_path}/table")
    harness = StreamJobHarness(spark, tmp_path)
    harness.job = lambda df: job(df, table)
    harness.deliver(*((at(), message(n)) for n in range(2000)))
    harness.deliver((at(1), message(7)))
    rows_before_replay = collect_sorted(table.read())
    harness.redo_last_delivery()
    files = tmp_path.glob("table/**/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 2001
    assert (
        len(rows_before_replay) == 2000
        and collect_sorted(table.read()) == rows_before_replay
    )


def test_small_upserts_are_compacted_without_rewriting_large_file(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        combine=lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for num_rows in [100_000] + [1] * MAX_FOLDERS:
        table.upsert(
            spark.range(0, num_rows, numPartitions=1).withColumn(
                "n", lit(1).cast("bigint")
            )
        )
    row_counts = [pq.read_metadata(file).num_rows for file in table.read().inputFiles()]
    assert sorted(row_counts) == [1, 100_000]
    assert collect_sorted(table.read().filter("id < 2")) == [
        (0, 1 + MAX_FOLDERS),
        (1, 1),
    ]


def test_lookup_scans_only_required_partitions(spark, tmp_path, capsys):
    messages = [(day, "Active") for day in range(6)] + [(0, "Idle"), (1, "Idle")]
    df = make_df(
        spark,
        "warehouse_rows",
        [
            (0, offset, at(day * MINUTES_PER_DAY), None, count(city, 0, day), at())
            for offset, (day, city) in enumerate(messages)
        ],
    )
    table = warehouse_table(spark, str(tmp_path))
    import_rows(df, table)
    active_df = serving.look_up_latest_count(table, "Active")
    active_df.explain("formatted")
    assert "EqualTo(msg_city,Active)" in capsys.readouterr().out
    assert {Path(file).parent.name for file in active_df.inputFiles()} == {
        "msg_date=2025-04-17"
    }
    for city, expected_counts in (("Active", [5]), ("Idle", [1]), ("Absent", [])):
        for result_df in (
            serving.look_up_latest_count(table, city),
            serving.get_latest_for_city(df, city),
        ):
            assert [
                row.ratings_per_minute for row in result_df.collect()
            ] == expected_counts
