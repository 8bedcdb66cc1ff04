"""Tests for streaming jobs on the aggregates topic, restarting the query for each micro-batch."""

import json
from collections import defaultdict

import pytest

from reelpulse.defaults import ALLOWED_LATENESS
from reelpulse.sources.topics import FolderTopic
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming import activity, alerting, current, rehearsals
from tests.deliveries import StreamJobHarness
from tests.support import at, count, make_df, collect_sorted, run_statement


@pytest.fixture
def counts(spark, tmp_path) -> StreamJobHarness:
    return StreamJobHarness(spark, tmp_path)


@pytest.fixture
def alerts(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, f"{tmp_path}/alerts")


@pytest.fixture
def alerted(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, f"{tmp_path}/alerted")


def _read_published_fields(topic: FolderTopic, *fields: str) -> list[tuple]:
    payloads = [
        json.loads(value)
        for (value,) in collect_sorted(topic.read().select("msg_value"))
    ]
    return sorted(tuple(payload[name] for name in fields) for payload in payloads)


def qualifying_times(data_dir: str) -> dict[tuple, list]:
    """Return the timestamps of updates that qualify for an alert, by city and window start."""
    updates = run_statement(data_dir, "count_updates")
    timestamps = defaultdict(list)
    columns = ["origin", "qualifies", "city", "window_start", "msg_ts"]
    for origin, qualifies, *window_key, msg_ts in collect_sorted(
        updates.select(columns)
    ):
        if origin == "topic" and qualifies:
            timestamps[tuple(window_key)].append(msg_ts)
    return timestamps


def test_window_alerts_once_until_state_expires(counts, alerts, alerted):
    counts.job = lambda records: alerting.alert_job(records, alerts, alerted)
    counts.deliver(
        (at(0, 30), count("A", 0, 30)),
        (at(0, 10), count("A", 0, 20)),
        (at(0, 20), count("A", 0, 21)),
        (at(0, 20), count("Unknown", 0, 99)),
        (at(0, 20), count("B", 0, "21")),
    )
    counts.redo_last_delivery()
    counts.deliver((at(10), count("A", 0, 31)), (at(60), count("B", 59, 22)))
    assert _read_published_fields(alerts, "city", "ratings_per_minute") == [
        ("A", 21),
        ("B", 22),
    ]
    assert alerted.read().count() == 1
    counts.deliver((at(61), count("A", 0, 40)), (at(61), count("B", 59, 23)))
    assert _read_published_fields(alerts, "city", "ratings_per_minute") == [
        ("A", 21),
        ("A", 40),
        ("B", 22),
    ]


def test_alerts_use_per_city_thresholds(spark, counts, alerts, alerted, either_join):
    thresholds_df = make_df(
        spark, "city string, threshold bigint", [("Calm", 3), ("Busy", 90)]
    )
    counts.job = lambda records: alerting.baseline_alert_job(
        records, thresholds_df, alerts, alerted
    )
    counts.deliver(
        *(
            (at(0, n), count(city, 0, n))
            for city in ("Calm", "Busy", "New")
            for n in (3, 4, 21, 90)
        )
    )
    actual = _read_published_fields(alerts, "city", "threshold", "ratings_per_minute")
    assert actual == [("Calm", 3, 4), ("New", 20, 21)]


def test_alert_cooldown_persists_across_restarts(
    spark, tmp_path, counts, alerts, alerted
):
    cooldowns = alerting.cooldowns_table(spark, f"{tmp_path}/waits")
    counts.job = lambda records: alerting.cooldown_job(
        records, alerts, alerted, cooldowns
    )
    counts.deliver((at(0), count("A", 0, 21)), (at(1), count("A", 1, 22)))
    counts.deliver(
        (at(2), count("A", 1, 23)),
        (at(9), count("A", 9, 24)),
        (at(9), count("B", 9, 25)),
    )
    counts.redo_last_delivery()
    counts.deliver((at(10), count("A", 10, 26)), (at(10), count("A", 8, 27)))
    actual = _read_published_fields(alerts, "city", "ratings_per_minute", "held_before")
    assert actual == [("A", 21, 0), ("A", 27, 2), ("B", 25, 0)]


def test_expired_window_alerts_again_after_cooldown(
    spark, tmp_path, counts, alerts, alerted
):
    cooldowns = alerting.cooldowns_table(spark, f"{tmp_path}/waits")
    counts.job = lambda records: alerting.cooldown_job(
        records, alerts, alerted, cooldowns
    )
    counts.deliver((at(0), count("A", 0, 21)), (at(10, micros=1), count("B", 9, 22)))
    counts.deliver((at(11), count("A", 0, 23)))
    actual = _read_published_fields(alerts, "city", "ratings_per_minute")
    assert actual == [("A", 21), ("A", 23), ("B", 22)]


def test_reports_ongoing_and_ended_silences(spark, tmp_path, counts, alerts):
    last_seen = VersionedTable(spark, f"{tmp_path}/last-heard")
    counts.job = lambda records: activity.silence_job(records, alerts, last_seen)
    counts.deliver((at(0), count("A", 0, 1)), (at(60), count("B", 0, 1)))
    assert alerts.read().isEmpty()
    counts.deliver((at(61), "not JSON"))
    counts.redo_last_delivery()
    counts.deliver((at(120), count("B", 0, 1)))
    assert _read_published_fields(alerts, "city") == [("A",)]
    counts.deliver((at(200), count("A", 0, 1)))
    silences = collect_sorted(activity.get_reported_silences(alerts.read()))
    assert silences == [("A", at(0), at(200)), ("B", at(120), None)]


def test_current_rates_upsert_ignores_stale_updates(spark, tmp_path, counts):
    rates = current.current_table(spark, f"{tmp_path}/rates")
    history = [
        (1, n, at(5), None, count(city, 0, 5), at(15)) for n, city in enumerate("AB")
    ]
    current.seed_current_rates(make_df(spark, "warehouse_rows", history), rates)
    counts.job = lambda records: current.current_rates_job(records, rates)
    counts.deliver(
        (at(6), count("A", 0, 2)), (at(4), count("B", 0, 9)), (at(7), count("C", 0, 1))
    )
    counts.deliver((at(5), count("A", 0, 7)), (at(8), count("C", 0, 3)))
    counts.redo_last_delivery()
    actual = collect_sorted(
        rates.read().select("city", "ratings_per_minute", "outcome")
    )
    assert actual == [("A", 2, "updated"), ("B", 5, "kept"), ("C", 3, "inserted")]


def test_older_window_does_not_overwrite_serving_row(spark, tmp_path, counts):
    serving = current.serving_table(spark, f"{tmp_path}/serving")
    counts.job = lambda records: current.newest_minute_job(records, serving)
    counts.deliver((at(5), count("A", 5, 9)), (at(5), count("B", 5, 9)))
    counts.deliver((at(90), count("A", 4, 50)), (at(6), count("B", 5, 2)))
    actual = collect_sorted(
        serving.read().select("city", "window_start", "ratings_per_minute")
    )
    assert actual == [("A", at(5), 9), ("B", at(5), 2)]


def test_restart_loses_no_alerts_and_deduplicates_recent_ones(spark, data_dir):
    timestamps = qualifying_times(data_dir)
    stop_ts = rehearsals.STOP_AT
    actual = collect_sorted(rehearsals.alerts_resume_after_stop(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(timestamps)
    for city, window_start, first_run, alert_count in actual:
        first_ts = min(timestamps[city, window_start])
        last_ts = max(timestamps[city, window_start])
        assert first_run == (1 if first_ts < stop_ts else 2)
        assert alert_count == 1 or (
            alert_count == 2
            and first_ts < stop_ts - ALLOWED_LATENESS
            and last_ts >= stop_ts
        )
