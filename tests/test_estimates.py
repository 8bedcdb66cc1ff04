"""Tests that approximate jobs stay within their error bounds of the exact results."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from reelpulse.plans.lateness import ingest_lag_percentiles_approx
from reelpulse.plans.movies import distinct_movies_approx, estimate_distinct_movies
from reelpulse.plans.rates import compute_rate_percentiles, rate_percentiles_approx
from reelpulse.streaming.movies import heavy_movies_approx_stream
from tests.support import (
    at,
    make_df,
    has_movie,
    known_ratings,
    collect_sorted,
    run_statement,
)


def _assert_percentiles(
    estimates: list, values: list, quantiles: tuple, rank_error: float
) -> None:
    assert estimates == sorted(estimates) and set(estimates) <= set(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert sum(value <= estimate for value in values) >= (
            quantile - rank_error
        ) * len(values)
        assert sum(value < estimate for value in values) <= (
            quantile + rank_error
        ) * len(values)


def _parse_rated_at(text: str | None) -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed.replace(tzinfo=UTC) if str(parsed) == text else None


def test_rate_percentiles(spark, data_dir):
    counts = defaultdict(list)
    for update in run_statement(data_dir, "count_updates").to_pylist():
        if update["origin"] == "warehouse" and update["is_last"]:
            counts[update["city"]].append(update["ratings_per_minute"])
    actual = collect_sorted(rate_percentiles_approx(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (city, len(counts[city])) for city in counts
    )
    for city, _, *estimates in actual:
        _assert_percentiles(estimates, counts[city], (0.5, 0.9, 0.99), 0.005)


def test_rate_percentiles_when_city_exceeds_sketch_capacity(spark):
    counts = random.Random(1).choices(range(10**6), k=60_000)
    windows_df = make_df(
        spark, "city string, ratings_per_minute bigint", [("A", n) for n in counts]
    )
    [(_, _, *estimates)] = collect_sorted(compute_rate_percentiles(windows_df))
    _assert_percentiles(estimates, counts, (0.5, 0.9, 0.99), 0.005)


def test_lag_percentiles(spark, data_dir):
    lags = defaultdict(list)
    archive = run_statement(data_dir, "archived_ratings")
    for ingest_ts, raw_rated_at in collect_sorted(
        archive.select(["ingest_ts", "rated_at"])
    ):
        if ingest_ts and (rated_at := _parse_rated_at(raw_rated_at)):
            lags[ingest_ts.date()].append(
                (ingest_ts - rated_at) // timedelta(milliseconds=1)
            )
    actual = collect_sorted(ingest_lag_percentiles_approx(spark, data_dir))
    assert [row[0] for row in actual] == sorted(lags)
    for day, rating_count, negative_lag_count, *estimates in actual:
        assert (rating_count, negative_lag_count) == (
            len(lags[day]),
            sum(lag < 0 for lag in lags[day]),
        )
        _assert_percentiles(estimates, lags[day], (0.5, 0.95, 0.99), 0.001)


def test_distinct_movies(spark, data_dir):
    movies = defaultdict(set)
    for row in filter(has_movie, known_ratings(data_dir)):
        movies[row["city"], row["ingest_ts"].date()].add(row["movie_id"])
    actual = collect_sorted(distinct_movies_approx(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(movies)
    for city, day, *estimates in actual:
        weekly_movies = set().union(
            *(movies.get((city, day - timedelta(offset)), ()) for offset in range(7))
        )
        for estimate, exact in zip(
            estimates, (len(movies[city, day]), len(weekly_movies)), strict=True
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_movies_when_city_exceeds_sketch_capacity(spark):
    rows = [
        (at(day * 24 * 60), "A", str(movie))
        for day in (0, 6, 7)
        for movie in range(day * 2000, day * 2000 + 20_000)
    ]
    archive_df = make_df(
        spark, "ingest_ts timestamp, city string, movie_id string", rows
    )
    actual = collect_sorted(estimate_distinct_movies(archive_df))
    for (_, _, daily, weekly), exact_weekly in zip(
        actual, (20_000, 32_000, 22_000), strict=True
    ):
        assert abs(daily / 20_000 - 1) < 0.05 and abs(weekly / exact_weekly - 1) < 0.05


def test_heavy_hitter_movies(spark, data_dir):
    exact_counts = Counter(
        run_statement(data_dir, "raw_messages")["movie_id"].drop_null().to_pylist()
    )
    total = exact_counts.total()
    actual = collect_sorted(heavy_movies_approx_stream(spark, data_dir))
    assert {
        movie for movie in exact_counts if exact_counts[movie] >= 0.005 * total
    } <= {row[0] for row in actual}
    for movie, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[movie] >= 0.004 * total
        assert abs(estimate - exact_counts[movie]) <= 0.001 * total
