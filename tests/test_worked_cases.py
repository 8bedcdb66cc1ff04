"""Test jobs against hand-computed results covering thresholds, ties, day boundaries and duplicates.

Times are offsets from 19:00 on a Saturday, so minute 300 is midnight. All data is synthetic.
"""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from reelpulse.cli import discover_jobs
from reelpulse.sources.tables import SCHEMAS
from tests.support import (
    add_rows,
    at,
    box,
    count,
    sort_rows,
    polygon,
    rating,
    collect_sorted,
)

MINUTES_PER_DAY = 1440
SATURDAY = date(2025, 4, 12)
SUNDAY = date(2025, 4, 13)
SQUARES = [
    (1, "West", polygon(box(0, 0, 2, 2))),
    (2, "East", polygon(box(2, 0, 4, 2))),
    (3, "Middle", polygon(box(1, 1, 3, 3))),
]


def make_ratings(
    num_rows: int, event_time=at(), city="A", movie="1", score="4.0", point=(1.0, 1.0)
) -> list[tuple]:
    return [(event_time, city, movie, score, None, *point)] * num_rows


def archive(*rating_groups: list[tuple]) -> dict:
    """Build rating_archive rows with sequential IDs from zero, duplicating the first row."""
    rows = [(rating_id, *row) for rating_id, row in enumerate(sum(rating_groups, []))]
    return {"rating_archive": rows + rows[:1]}


def warehouse(*updates: tuple[datetime, object, int, int]) -> dict:
    """Build warehouse_rows from (send time, city, window minute, count) tuples.

    Each row is loaded ten minutes after it is sent, and the first row is duplicated.
    """
    rows = [
        (0, offset, sent_at, None, count(*message), sent_at + timedelta(minutes=10))
        for offset, (sent_at, *message) in enumerate(updates)
    ]
    return {"warehouse_rows": rows + rows[:1]}


def raw(*records: tuple[datetime | None, datetime, str]) -> dict:
    """Build raw_records rows from (event time, arrival time, value) tuples."""
    rows = [
        (0, offset, *timestamps, None, value.encode())
        for offset, (*timestamps, value) in enumerate(records)
    ]
    return {"raw_records": rows}


CASES = {
    "alerts_first_crossing": (
        archive(
            make_ratings(20),
            make_ratings(21, at(0, 5), "B"),
            make_ratings(11, at(300, micros=-1), "C"),
            make_ratings(10, at(300), "C"),
        ),
        [("B", at(0), 40, at(0, 5), 21)],
    ),
    "alert_threshold_sweep": (
        archive(
            make_ratings(20, at(299)),
            make_ratings(21, at(300)),
            make_ratings(5, at(301)),
            make_ratings(6, at(302)),
        ),
        [("A", 5, 3, 2, 0.75), ("A", 10, 2, 2, 0.5), ("A", 20, 1, 1, 0.25)]
        + [("A", threshold, 0, 0, 0.0) for threshold in (50, 100, 500)],
    ),
    "alert_delay_and_shortfall": (
        warehouse(
            (at(0, 10), "A", 0, 20),
            (at(0, 20, 1999), "A", 0, 21),
            (at(0, 20, 1999), "A", 0, 30),
            (at(5), "A", 0, 19),
            (at(1), "B", 0, 20),
            (at(1), "Unknown", 0, 99),
        ),
        [("A", at(0), at(0, 20, 1999), 21, 20_001, 19, -2)],
    ),
    "alert_episodes": (
        warehouse(
            *(
                (at(400), "A", *minute_count)
                for minute_count in ((299, 25), (300, 25), (301, 20), (302, 21))
            )
        ),
        [
            ("A", at(299), at(301), 2, 25, at(299)),
            ("A", at(302), at(303), 1, 21, at(302)),
        ],
    ),
    "topic_offset_gaps": (
        {
            "raw_records": [
                (*key, None, at(), None, None)
                for key in ((0, 8), (0, 5), (0, 6), (1, 1))
            ],
            "aggregate_records": [(0, offset, at(), None, None) for offset in (0, 10)],
            "warehouse_rows": [
                (0, offset, at(), None, None, at()) for offset in (3, 3, 4)
            ],
        },
        [("aggregate_records", 0, 1, 9, 9), ("raw_records", 0, 7, 7, 1)],
    ),
    "feed_outages": (
        {
            "feed_polls": [
                (1, 1, at(0), 200, "[]"),
                *[(3, 1, at(1), 400, "[]")] * 2,
                (2, 1, at(1), 399, "{}"),
                (4, 1, at(500), 399, "[]"),
                (5, 1, at(501), None, None),
            ]
        },
        [(1, 2, at(1), at(1), 2, at(500)), (1, 5, at(501), at(501), 1, None)],
    ),
    "feed_echoes": (
        {
            "feed_polls": [
                *[(1, 1, at(0), 200, "[{}, 5]")] * 2,
                (2, 1, at(1), 200, "[]"),
                (3, 1, at(2), 200, "[{}, 5]"),
                (4, 2, at(3), 200, "[{}, 5]"),
                (5, 1, at(4), 200, "[{}]"),
            ]
        },
        [(1, 3, at(2), 1, 1)],
    ),
    "window_revision_audit": (
        warehouse(
            (at(1), "A", 0, 5),
            (at(1), "A", 0, 3),
            (at(60), "A", 0, 4),
            (at(60, micros=1), "B", 0, 1),
        ),
        [
            ("A", at(0), 3, 4, 5, 1, at(1), at(60), False),
            ("B", at(0), 1, 1, 1, 0, at(60, micros=1), at(60, micros=1), True),
        ],
    ),
    "served_staleness_audit": (
        warehouse(
            *(
                (at(sent_minute), "A", window_minute, 1)
                for sent_minute, window_minute in (
                    (5, 5),
                    (6, 4),
                    (7, 3),
                    (7, 5),
                    (8, 1),
                )
            )
        ),
        [("A", at(6), at(7), at(4), at(5)), ("A", at(8), None, at(1), at(5))],
    ),
    "warehouse_topic_reconcile": (
        {
            "warehouse_rows": [
                (0, offset, at(), None, "é", at()) for offset in (1, 2, 2, 4)
            ],
            "aggregate_records": [
                (0, offset, at(), None, value.encode())
                for offset, value in enumerate("éeee", 2)
            ],
        },
        [
            (0, status, 1, offset, offset)
            for offset, status in enumerate(
                ["warehouse_only", "matched", "skipped", "differs", "pending"], 1
            )
        ],
    ),
    "warehouse_load_lag": (
        {
            "warehouse_rows": [
                *[(0, 1, at(299), None, None, at(329))] * 2,
                (0, 2, at(299), None, None, at(329, micros=2000)),
                (0, 3, at(300), None, None, at(301)),
            ]
        },
        [
            (SATURDAY, 0, 2, 1, 1_800_001.0, 1_800_002),
            (SUNDAY, 0, 1, 0, 60_000.0, 60_000),
        ],
    ),
    "lateness_allowance_sweep": (
        raw(
            (at(11), at(11), ""),
            (at(0), at(11), ""),
            (at(0, 59), at(12), ""),
            (None, at(13), ""),
        ),
        [(minutes, 1, 2, 1) for minutes in (0, 1, 2, 5, 10)]
        + [(minutes, 0, 3, 0) for minutes in (30, 60, 360)],
    ),
    "rate_update_log": (
        raw(
            (at(11), at(11), rating("A")),
            (at(1), at(11, 9), rating("A")),
            (at(0, 59), at(11, 10), rating("A")),
            (at(1), at(11, 10), rating("A")),
        ),
        [
            (at(11, 10), "A", at(1), 1, 1),
            (at(11, 10), "A", at(11), 1, 1),
            (at(11, 20), "A", at(1), 1, 2),
        ],
    ),
    "rating_heatmap": (
        archive(
            make_ratings(1, city="Unknown", score="4,5", point=(-0.01, 90.0)),
            make_ratings(1, score="3.0", point=(-0.01, 90.0)),
            make_ratings(1, point=(180.1, 0.0)),
            make_ratings(1, point=(math.nan, 0.0)),
        ),
        [
            (cells_per_degree, -1, 90 * cells_per_degree, 2, 1, 3.0)
            for cells_per_degree in (1, 8, 64)
        ],
    ),
    "unknown_hotspots": (
        archive(
            make_ratings(2, city="Unknown", point=(0.0, 0.0)),
            make_ratings(2, city="Unknown", point=(1 / 32, 1 / 32)),
            make_ratings(1, city="Unknown", point=(2 / 32, 1 / 32)),
            make_ratings(2, city="Unknown", point=(3 / 32, 1 / 32)),
        ),
        [(0, 0, 2, 4, 1 / 64, 1 / 64), (3, 1, 1, 2, 3 / 32, 1 / 32)],
    ),
    "trending_movies": (
        archive(
            make_ratings(2, movie="2"),
            *(make_ratings(3, movie=movie) for movie in ("9", "10", "5")),
            make_ratings(2, at(-7 * MINUTES_PER_DAY), movie="5"),
            make_ratings(2, at(-8 * MINUTES_PER_DAY), movie="5"),
        ),
        [
            (SATURDAY, 1, "10", 3, 0, 3.0),
            (SATURDAY, 2, "9", 3, 0, 3.0),
            (SATURDAY, 3, "5", 3, 2, 21 / 9),
        ],
    ),
    "rate_rollups": (
        warehouse(
            (at(301), "A", 299, 9),
            (at(301), "A", 299, 4),
            (at(301), "A", 300, 5),
            (at(301), "B", 300, 2),
        ),
        [("hour", at(240), city, 4, 1, 4) for city in ("A", None)]
        + [("day", at(300 - MINUTES_PER_DAY), city, 4, 1, 4) for city in ("A", None)]
        + [
            (grain, at(300), *totals)
            for grain in ("hour", "day")
            for totals in (("A", 5, 1, 5), ("B", 2, 1, 2), (None, 7, 2, 5))
        ],
    ),
    "rate_spikes": (
        archive(
            make_ratings(4, city="Few"),
            make_ratings(6),
            make_ratings(5, at(60)),
            make_ratings(30, city="Soon"),
            make_ratings(5, at(60), "Soon"),
            make_ratings(30, city="Later"),
            make_ratings(5, at(61), "Later"),
        ),
        [
            ("A", at(0), 6, 0.0, 0.0),
            ("A", at(60), 5, 0.1, math.sqrt(0.59)),
            ("Later", at(0), 30, 0.0, 0.0),
            ("Later", at(61), 5, 0.0, 0.0),
            ("Soon", at(0), 30, 0.0, 0.0),
        ],
    ),
    "top_cities_per_hour": (
        archive(
            *(make_ratings(1, at(299), city) for city in "aBCDEF"),
            make_ratings(3, at(300), "a"),
            make_ratings(1, at(300), "G"),
        ),
        [(at(240), rank, city, 1, 1 / 6, None) for rank, city in enumerate("BCDEF", 1)]
        + [(at(300), 1, "a", 3, 0.75, 6), (at(300), 2, "G", 1, 0.25, None)],
    ),
    "city_weekly_profile": (
        archive(
            make_ratings(4, at(299)), make_ratings(2, at(240)), make_ratings(3, at(300))
        ),
        [
            (
                "A",
                weekday,
                hour,
                *{(6, 23): (6, 0.1, 4), (7, 0): (3, 0.05, 3)}.get(
                    (weekday, hour), (0, 0.0, 0)
                ),
            )
            for weekday in (6, 7)
            for hour in range(24)
        ],
    ),
    "city_overlap_conflicts": (
        archive(
            make_ratings(2, point=(2.0, 1.0)),
            make_ratings(1, point=(2.5, 1.5)),
            make_ratings(1, point=(0.5, 0.5)),
        )
        | {"city_shapes": SQUARES},
        [("East", "Middle", 1), ("West", "East", 2), ("West", "Middle", 2)],
    ),
    "zone_daily_rates": (
        archive(
            make_ratings(2, at(299)),
            make_ratings(2, at(7)),
            make_ratings(1, at(300)),
            make_ratings(1, None),
        )
        | {"zone_shapes": SQUARES},
        [
            (zone_id, *daily_stats)
            for zone_id in (1, 3)
            for daily_stats in ((SATURDAY, 4, 2, at(7)), (SUNDAY, 1, 1, at(300)))
        ],
    ),
    "boundary_change_corrections": (
        archive(
            make_ratings(20, city="West"),
            make_ratings(1, city="East"),
            make_ratings(20, city="East", point=(4.0, 0.0)),
            make_ratings(21, at(1), None, point=(9.0, 9.0)),
            make_ratings(5, at(2), "West"),
        )
        | {"city_shapes": SQUARES},
        [
            (None, at(1), 21, 0, "none"),
            ("East", at(0), 21, 20, "withdrawn"),
            ("Unknown", at(1), 0, 21, "none"),
            ("West", at(0), 20, 21, "raised"),
        ],
    ),
    "city_lookups_as_of": (
        warehouse(
            (at(0), "A", 1, 5),
            (at(0), "A", 0, 6),
            (at(1), "A", 0, 21.0),
            (at(0), 7, 0, "8"),
        )
        | {
            "city_lookups": [
                (1, at(10, micros=-1), "A"),
                *[(2, at(10), "A")] * 2,
                (3, at(11), "A"),
                (4, at(11), "7"),
                (5, at(11), "a"),
                (6, at(11), None),
            ]
        },
        [(lookup_id, 404, None, None, None) for lookup_id in (1, 5, 6)]
        + [
            (2, 200, at(0), "2025-04-12T19:01:00.000Z", 5),
            (3, 200, at(1), "2025-04-12T19:00:00.000Z", None),
            (4, 200, at(0), "2025-04-12T19:00:00.000Z", 8),
        ],
    ),
    "city_lookup_misses": (
        warehouse((at(0), "Velomund", 0, 1), (at(1), "Velomunt", 0, 1))
        | {
            "city_lookups": [
                (lookup_id, at(5), city)
                for lookup_id, city in enumerate(
                    [
                        "Velomund",
                        "Velomun",
                        " velomunt",
                        "Velömund",
                        "Vvelomund",
                        "Velom",
                        "x" * 50_000,
                    ]
                )
            ]
        },
        [(" velomunt", "misspelt", "Velomunt", 1), ("Velomund", "too_early", None, 1)]
        + [
            (city, "misspelt", "Velomund", 1)
            for city in ("Velomun", "Velömund", "Vvelomund")
        ]
        + [(city, "no_such_city", None, 1) for city in ("Velom", "x" * 50_000)],
    ),
    "raw_tag_audit": (
        raw(
            *((at(), at(), rating(tag)) for tag in ("West", " west", "", None, "East")),
            (at(), at(), rating("East", longitude=0.5, latitude=3.5)),
            (at(), at(), rating("West") + ",null]} junk"),
        )
        | {"city_shapes": SQUARES},
        [
            ("Unknown", "swapped", 1),
            ("West", "missing", 2),
            ("West", "misspelt", 1),
            ("West", "right", 1),
            ("West", "wrong", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently and yield their futures, keyed by job name."""
    data_dir = tmp_path_factory.mktemp("worked")
    jobs = discover_jobs()

    def run_case(name: str) -> list[tuple]:
        for table in SCHEMAS:
            add_rows(data_dir / name, table, CASES[name][0].get(table, []))
        return collect_sorted(jobs[name](spark.newSession(), str(data_dir / name)))

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_case, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_expected_rows(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(CASES[name][1])
    ]
    assert results[name].result() == expected
