"""Tests for the ML models: optimality where it can be verified, and held-out week accuracy."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, monotonically_increasing_id

from reelpulse.operators import ridge
from reelpulse.plans import maps, movies, recommendations, rhythms
from reelpulse.sources.tables import read_table
from tests.support import (
    make_df,
    has_movie,
    known_ratings,
    collect_sorted,
    run_statement,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def _train_test_split(ratings: list[dict]) -> tuple[list[dict], list[dict], datetime]:
    """Hold out the last seven calendar days. Return the training rows, test rows and cutoff."""
    max_ts = max(row["ingest_ts"] for row in ratings)
    cutoff = datetime.combine(max_ts.date() - timedelta(6), time(), UTC)
    train_rows = [row for row in ratings if row["ingest_ts"] < cutoff]
    return train_rows, [row for row in ratings if row["ingest_ts"] >= cutoff], cutoff


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def _cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def test_untagged_rating_centroids_are_a_local_optimum(spark, data_dir):
    archive = run_statement(data_dir, "archived_ratings").to_pandas()
    untagged = archive.query(
        "city == 'Unknown' and abs(longitude) <= 180 and abs(latitude) <= 90"
    )
    points = untagged[["longitude", "latitude"]].to_numpy()
    actual = collect_sorted(maps.unknown_centres(spark, data_dir))
    centroids = [row[1:3] for row in actual]
    assert [row[0] for row in actual] == list(range(1, 21)) and centroids == sorted(
        centroids
    )
    distances = _squared_distances(points, np.array(centroids))
    labels = distances.argmin(axis=1)
    assert [row[3] for row in actual] == np.bincount(labels).tolist()
    updated_cost = ((points - _cluster_means(points, labels)[labels]) ** 2).sum()
    assert updated_cost >= 0.99 * distances.min(axis=1).sum()


def test_fewer_distinct_points_than_clusters(spark):
    points = [(1.0, 2.0)] * 50 + [(1.0, 2.001), (-0.0, 0.0), (0.0, 0.0)]
    actual_df = maps.cluster_regions(
        make_df(spark, "longitude double, latitude double", points)
    )
    assert collect_sorted(actual_df) == [
        (1, 0.0, 0.0, 2),
        (2, 1.0, 2.0, 50),
        (3, 1.0, 2.001, 1),
    ]


def test_hourly_profile_clusters_are_a_local_optimum(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in known_ratings(data_dir):
        hourly_counts[row["city"]][row["ingest_ts"].hour] += 1
    eligible = {
        city: counts
        for city, counts in sorted(hourly_counts.items())
        if counts.sum() >= 20
    }
    actual = collect_sorted(rhythms.city_rhythm_clusters(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (c, counts.sum(), counts.argmax()) for c, counts in eligible.items()
    ]
    labels = np.array([row[3] - 1 for row in actual])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    profiles = np.array([counts / counts.sum() for counts in eligible.values()])
    distances = _squared_distances(profiles, _cluster_means(profiles, labels))
    assert (
        distances.min(axis=1).sum()
        >= 0.99 * distances[np.arange(len(labels)), labels].sum()
    )


def test_ridge_loss_gradient_is_zero_at_fitted_effects(spark, data_dir):
    archive = run_statement(data_dir, "archived_ratings").to_pylist()
    ratings = [
        r for r in archive if r["city"] is not None and has_movie(r) and r["score"]
    ]
    mean = np.mean([row["score"] for row in ratings])
    actual = collect_sorted(movies.rating_effects_model(spark, data_dir))
    effects = {
        (kind, subject): adjusted - mean for kind, subject, _, adjusted in actual
    }
    residuals = defaultdict(list)
    for row in ratings:
        effect_keys = ("movie", row["movie_id"]), ("city", row["city"])
        for effect_key in effect_keys:
            residuals[effect_key].append(
                row["score"] - mean - sum(map(effects.get, effect_keys))
            )
    assert [row[:3] for row in actual] == sorted(
        (*key, len(residuals[key])) for key in residuals
    )
    assert max(abs(sum(residuals[key]) - 10 * effects[key]) for key in effects) < 1e-8


def test_solver_matches_normal_equations_or_raises_if_not_converged(spark):
    rows = [
        ("1", "A", 30, 25.0),
        ("1", "B", 2, -3.0),
        ("2", "B", 9, -20.0),
        ("2", "", 1, -2.0),
    ]
    movie_city_df = make_df(
        spark, "movie_id string, city string, ratings bigint, excess double", rows
    )
    design = np.array(
        [[name in row[:2] for name in ("", "A", "B", "1", "2")] for row in rows], float
    )
    weights, residual_sums = np.array([row[2:] for row in rows]).T
    expected = np.linalg.solve(
        design.T * weights @ design + 10 * np.eye(5), design.T @ residual_sums
    )
    actual = collect_sorted(ridge.fit_city_effects(movie_city_df, 10.0))
    assert [row[:2] for row in actual] == [("", 1), ("A", 30), ("B", 11)]
    assert [row[2] for row in actual] == pytest.approx(expected[:3], abs=1e-10)
    with pytest.raises(ArithmeticError, match="not settled"):
        ridge.fit_city_effects(movie_city_df, 10.0, max_steps=1)


def test_forecast_covers_every_trained_city_and_hour(spark, odd_dir):
    train_rows, test_rows, cutoff = _train_test_split(known_ratings(odd_dir))
    observed = Counter(
        (r["city"], (r["ingest_ts"] - cutoff) // timedelta(hours=1)) for r in test_rows
    )
    predictions = collect_sorted(rhythms.rate_forecast(spark, odd_dir))
    assert [row[:3] for row in predictions] == [
        (city, cutoff + timedelta(hours=hour), observed[city, hour])
        for city in sorted({row["city"] for row in train_rows})
        for hour in range(168)
    ]
    assert all(0 <= row[3] < np.inf for row in predictions)


def test_forecast_has_no_leakage_from_held_out_week(spark, odd_dir):
    cutoff = _train_test_split(known_ratings(odd_dir))[2]
    archive_df = read_table(spark, odd_dir, "rating_archive")
    filtered_df = archive_df.where(
        (col("ingest_ts") < cutoff) | (col("city") == "Velomund")
    )
    expected, actual = (
        collect_sorted(rhythms.forecast_hourly_counts(df))
        for df in (archive_df, filtered_df)
    )
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    train_rows, _, cutoff = _train_test_split(known_ratings(large_dir))
    train_hours = (
        24 * (cutoff.date() - min(row["ingest_ts"] for row in train_rows).date()).days
    )
    city_counts = Counter(row["city"] for row in train_rows)
    predictions = collect_sorted(rhythms.rate_forecast(spark, large_dir))
    sse = sum((actual - forecast) ** 2 for _, _, actual, forecast in predictions)
    assert sse < sum(
        (actual - city_counts[city] / train_hours) ** 2
        for city, _, actual, _ in predictions
    )


def test_forecast_beats_baseline_by_ten_percent_on_a_million_ratings(spark):
    # Synthetic traffic: cities with highly skewed volumes, each with its own daily peak, plus
    # bursts at random hours that account for a quarter of the ratings.
    rng = np.random.default_rng(5)
    hours = np.arange(5 * 168)
    train_hours = 4 * 168
    city_scale = 1 / np.arange(1, 61)[:, None]
    seasonality = 1 + 0.6 * np.cos(
        2 * np.pi * (hours - rng.integers(24, size=city_scale.shape)) / 24
    )
    bursts = 16 * (rng.random(seasonality.shape) < 1 / 48) * city_scale.mean()
    counts = rng.poisson(260 * (city_scale * seasonality + bursts))
    assert counts[:, :train_hours].sum() > 1_000_000
    hourly_rows = [
        (f"{city:02d}", hour, int(n)) for (city, hour), n in np.ndenumerate(counts) if n
    ]
    archive_df = (
        make_df(spark, "city string, hour bigint, n int", hourly_rows)
        .repartition(8)
        .selectExpr(
            "city",
            "timestamp_seconds(hour * 3600) AS ingest_ts",
            "explode(sequence(1, n))",
        )
        .withColumn("rating_id", monotonically_increasing_id())
    )
    predictions = np.array(
        [row[2:] for row in collect_sorted(rhythms.forecast_hourly_counts(archive_df))]
    )
    baseline_error = (
        counts[:, train_hours:] - counts[:, :train_hours].mean(axis=1, keepdims=True)
    ) ** 2
    assert predictions[:, 0].tolist() == counts[:, train_hours:].ravel().tolist()
    assert (
        np.sum((predictions[:, 0] - predictions[:, 1]) ** 2)
        <= 0.9 * baseline_error.sum()
    )


def _build_warning_examples(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    ratings = known_ratings(data_dir)
    counts = Counter(
        (r["city"], r["ingest_ts"].replace(second=0, microsecond=0)) for r in ratings
    )
    examples = sorted(
        (city, minute, counts[city, minute + timedelta(minutes=1)] > 20)
        for (city, minute), count in counts.items()
        if count <= 20
    )
    cutoff = _train_test_split(ratings)[2]
    return [row for row in examples if row[1] < cutoff], [
        row for row in examples if row[1] >= cutoff
    ]


def test_early_warning_scores_every_non_alerting_held_out_minute(spark, odd_dir):
    predictions = collect_sorted(rhythms.alert_early_warning(spark, odd_dir))
    assert [row[:3] for row in predictions] == _build_warning_examples(odd_dir)[1]
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_early_warning_predicts_alerts(spark, large_dir):
    train_rows, test_rows = _build_warning_examples(large_dir)
    predictions = collect_sorted(rhythms.alert_early_warning(spark, large_dir))
    assert [row[:3] for row in predictions] == test_rows
    labels = np.array([row[2] for row in predictions])
    probs = np.array([row[3] for row in predictions])
    negative_probs = probs[~labels]
    roc_auc = np.mean([(prob > negative_probs).mean() for prob in probs[labels]])
    assert roc_auc >= 0.9
    base_rate = np.mean([row[2] for row in train_rows])
    assert np.mean((probs - labels) ** 2) < np.mean((base_rate - labels) ** 2)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "large_dir"])
def test_recommends_unseen_movies_with_hit_rate_comparable_to_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train_rows, test_rows, _ = _train_test_split(
        list(filter(has_movie, known_ratings(data_dir)))
    )
    popularity = Counter(row["movie_id"] for row in train_rows)
    rated = defaultdict(set)
    for row in train_rows:
        rated[row["city"]].add(row["movie_id"])
    ranked_movies = sorted(popularity, key=lambda movie: (-popularity[movie], movie))
    baseline = [
        (city, rank, movie)
        for city in sorted(rated)
        for rank, movie in enumerate(
            [m for m in ranked_movies if m not in rated[city]][:10], 1
        )
    ]
    actual = collect_sorted(recommendations.city_movie_recommendations(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in baseline]
    recommended = {(city, movie) for city, _, movie in actual}
    assert len(recommended) == len(actual)
    assert all(
        movie in popularity and movie not in rated[city] for city, movie in recommended
    )
    test_pairs = {(row["city"], row["movie_id"]) for row in test_rows}
    assert len(recommended & test_pairs) >= 0.8 * sum(
        (city, movie) in test_pairs for city, _, movie in baseline
    )
