"""Tests for streaming jobs on the raw topic, restarting the query for each micro-batch."""

import json
import random
from collections import Counter

import pytest

from reelpulse.operators.messages import get_latest_messages
from reelpulse.sources.topics import FolderTopic
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming import activity, counting, movies, validation
from tests.deliveries import StreamJobHarness
from tests.support import at, count, rating, collect_sorted


@pytest.fixture
def raw(spark, tmp_path) -> StreamJobHarness:
    return StreamJobHarness(spark, tmp_path)


def test_publishes_count_updates_until_window_closes(spark, tmp_path, raw):
    aggregates = FolderTopic(spark, f"{tmp_path}/aggregates")
    raw.job = lambda records: counting.count_job(records, aggregates)
    raw.deliver(*((ts, rating()) for ts in (at(0), at(1, micros=-1), at(1), None)))
    raw.deliver((at(0, 30), rating()), (at(11), "not JSON"))
    raw.redo_last_delivery()
    raw.deliver((at(0, 59), rating()), (at(1, 1), rating()))
    published_df = aggregates.read().selectExpr("string(msg_key)", "string(msg_value)")
    assert collect_sorted(published_df) == [
        ("2025-04-12 19:11:00", count(None, 11, 1).replace('"city":null,', "")),
        ("Aldmoor|2025-04-12 19:00:00", count("Aldmoor", 0, 2)),
        ("Aldmoor|2025-04-12 19:00:00", count("Aldmoor", 0, 3)),
        ("Aldmoor|2025-04-12 19:01:00", count("Aldmoor", 1, 1)),
        ("Aldmoor|2025-04-12 19:01:00", count("Aldmoor", 1, 2)),
    ]
    assert raw.state_rows == 2


def test_sliding_windows_close_independently(spark, tmp_path, raw):
    smoothed = FolderTopic(spark, f"{tmp_path}/smoothed")
    raw.job = lambda records: counting.sliding_count_job(records, smoothed)
    raw.deliver((at(4), rating()), (at(16), rating("Other")))
    raw.deliver((at(4), rating()))
    payloads = [
        json.loads(value)
        for _, value in collect_sorted(get_latest_messages(smoothed.read()))
    ]
    assert [
        payload["ratings"] for payload in payloads if payload["city"] == "Aldmoor"
    ] == [1, 1, 2, 2, 2]


def test_closed_windows_are_written_once_with_final_count(spark, tmp_path, raw):
    path = f"{tmp_path}/rates"
    raw.job = lambda records: counting.closed_windows_job(records, path)
    raw.deliver((at(0), rating()), (at(1), rating()), (at(11), rating()))
    assert collect_sorted(spark.read.parquet(path)) == [("Aldmoor", at(0), at(1), 1)]
    raw.deliver((at(0), rating()), (at(1), rating()), (at(12), rating()))
    assert collect_sorted(spark.read.parquet(path).drop("city")) == [
        (at(0), at(1), 1),
        (at(1), at(2), 2),
    ]


def test_deduplicates_retries_across_batches(spark, tmp_path, raw):
    rates = counting.sums_table(spark, f"{tmp_path}/rates")
    dedup_state = VersionedTable(spark, f"{tmp_path}/open")
    raw.job = lambda records: counting.distinct_count_job(records, rates, dedup_state)
    raw.deliver(
        (at(0), rating()), (at(0), rating()), (at(0), None), (at(-30), rating())
    )
    raw.deliver(
        (at(0), rating()), (at(0, 1), rating()), (at(0), None), (at(-30), rating())
    )
    raw.redo_last_delivery()
    assert collect_sorted(
        rates.read().select("city", "window_start", "messages", "records")
    ) == [
        (None, at(0), 1, 2),
        ("Aldmoor", at(-30), 1, 1),
        ("Aldmoor", at(0), 2, 4),
    ]
    assert dedup_state.read().count() == 3 and not dedup_state.unused_folders()


def test_very_late_rating_updates_its_event_time_window(spark, tmp_path, raw):
    rates = counting.sums_table(spark, f"{tmp_path}/rates")
    raw.job = lambda records: counting.payload_time_job(records, rates)
    raw.deliver((at(1), rating()), (at(5000), rating(datetime="soon")), (None, "{}"))
    raw.deliver((at(9000), rating()), (None, rating()))
    raw.redo_last_delivery()
    assert collect_sorted(rates.read().drop("city", "window_date")) == [
        (at(0), 3, 0),
        (at(5000), 1, 1),
    ]


def test_late_rating_merges_sessions_across_midnight(spark, tmp_path, raw):
    sessions = activity.sessions_table(spark, f"{tmp_path}/sessions")
    raw.job = lambda records: activity.sessions_job(records, sessions)
    raw.deliver(*((at(minute), rating()) for minute in (-3000, 294, 304)))
    raw.deliver(
        (at(299), rating()), (at(309, micros=1), rating()), (at(299), rating("Unknown"))
    )
    raw.redo_last_delivery()
    raw.deliver((at(400), "not JSON"))
    assert collect_sorted(sessions.read().drop("city", "last_date")) == [
        (at(-3000), at(-3000), 1),
        (at(294), at(304), 3),
        (at(309, micros=1), at(309, micros=1), 1),
    ]


def test_movie_scores_accumulate_across_batches(spark, tmp_path, raw):
    scores = movies.scores_table(spark, f"{tmp_path}/scores")
    raw.job = lambda records: movies.movie_scores_job(records, scores)
    raw.deliver((at(5), rating()), (None, rating(movieId="8", rating=4.0)))
    raw.deliver((at(1), rating(rating="0.5")), (at(9), rating(movieId=7)))
    raw.redo_last_delivery()
    assert collect_sorted(scores.read()) == [
        ("7", 2, 2, 4.5, at(5)),
        ("8", 1, 0, None, None),
    ]


def test_heavy_hitters_sketch_stays_within_size_and_error_bounds(spark, tmp_path, raw):
    sketch = VersionedTable(spark, f"{tmp_path}/summary")
    exact_counts = Counter()
    rng = random.Random(2)
    raw.job = lambda records: movies.heavy_movies_job(records, sketch, counters=20)
    for top_movie in ("1", "2", "3"):
        batch = (
            [top_movie] * 120
            + ["4"] * 40
            + [str(rng.randrange(5, 60)) for _ in range(200)]
        )
        exact_counts.update(batch)
        raw.deliver(*((at(), rating(movieId=movie)) for movie in batch))
    raw.redo_last_delivery()
    assert len(sketch.read().first().counts) <= 20
    actual = collect_sorted(movies.heavy_movies(sketch.read(), one_in=10))
    assert [movie for movie, _, _ in actual] == ["1", "2", "3", "4"]
    for movie, estimate, total in actual:
        assert (
            total == exact_counts.total()
            and 0 <= estimate - exact_counts[movie] <= total / 20
        )


def test_alert_top_movies_are_reranked_as_records_arrive(spark, tmp_path, raw):
    explanations = movies.explanations_table(spark, f"{tmp_path}/explanations")
    open_windows = VersionedTable(spark, f"{tmp_path}/open")
    raw.job = lambda records: movies.alert_movies_job(
        records, explanations, open_windows, 4, 2
    )
    raw.deliver(*((at(0), rating(movieId=movie)) for movie in ("1", "1", "2", "n/a")))
    assert explanations.read().isEmpty()
    raw.deliver((at(0), rating(movieId="3")))
    raw.deliver(*[(at(0), rating(movieId="3"))] * 2, (at(11), rating()))
    raw.deliver(*[(at(0), rating(movieId="2"))] * 9)
    assert collect_sorted(explanations.read().drop("city", "window_date")) == [
        (at(0), 1, "3", 3, 7),
        (at(0), 2, "1", 2, 7),
    ]
    assert open_windows.read().count() == 1


def test_writes_exactly_once_after_crash_between_archive_and_quarantine(
    spark, tmp_path, raw
):
    archive = VersionedTable(spark, f"{tmp_path}/archive", partition_by="ingest_date")
    (tmp_path / "unwritable").touch()
    quarantine = VersionedTable(spark, f"{tmp_path}/unwritable/quarantine")
    raw.job = lambda records: validation.validation_job(records, archive, quarantine)
    with pytest.raises(Exception, match="unwritable"):
        # The second value is deliberately invalid UTF-8.
        raw.deliver((at(), rating()), (at(), b"\xff{"), (at(), rating(latitude=91)))
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    raw.deliver()
    stored_df = archive.read().select("movie_id", "rating", "rated_at", "ingest_date")
    assert collect_sorted(stored_df) == [("7", 4.0, at(), at().date())]
    assert collect_sorted(quarantine.read().select("verdict", "msg_value")) == [
        ("bad_point", rating(latitude=91).encode()),
        ("unreadable", b"\xff{"),
    ]
