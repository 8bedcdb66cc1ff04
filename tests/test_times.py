"""Test that time arithmetic uses UTC in any session time zone and parsing rejects invalid times."""

from datetime import UTC, date, datetime

from reelpulse.functions import times
from tests.support import at, make_df, collect_sorted


def _parse_cases(spark, parser, cases: dict) -> dict:
    df = make_df(spark, "text string", [(text,) for text in cases])
    return dict(collect_sorted(df.select("text", parser("text"))))


def test_date_parts_before_epoch(spark):
    timestamps_df = make_df(
        spark, "t timestamp", [(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),)]
    )
    parts_df = timestamps_df.select(
        times.floor_time("t", times.MINUTE),
        times.utc_date("t"),
        times.utc_hour("t"),
        times.utc_weekday("t"),
        times.format_utc_timestamp("t"),
    )
    minute = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    assert collect_sorted(parts_df) == [
        (minute, date(1969, 12, 31), 23, 3, "1969-12-31 23:59:59")
    ]


def test_parse_instant_requires_time_zone_and_valid_date(spark):
    cases = {
        "2025-04-12T19:00:00.000Z": at(),
        "2025-04-12T21:00:00+02:00": at(),
        "2025-04-12T13:30:00.000001-0530": at(micros=1),
        "2025-04-12T19:00Z": at(),
        "2025-04-12T19:00:00": None,
        "2025-04-12 19:00:00Z": None,
        "2025-04-12T19:00:00.000Z\n": None,
        "2025-04-12T19:00:00.00 Z": None,
        "2025-02-30T19:00:00.000Z": None,
        "2025-04-12T24:00:00.000Z": None,
        "2025": None,
        None: None,
    }
    assert _parse_cases(spark, times.parse_instant, cases) == cases


def test_parse_clock_text_requires_exact_format(spark):
    cases = {
        "2025-04-12 19:00:00": at(),
        "2025-09-28 03:00:00": datetime(2025, 9, 28, 3, tzinfo=UTC),
        "2025-4-12 19:00:00": None,
        "2025-04-12T19:00:00": None,
        "2025-04-12 19:00:60": None,
        "2025-02-29 19:00:00": None,
        " 2025-04-12 19:00:00": None,
    }
    assert _parse_cases(spark, times.parse_clock_text, cases) == cases
