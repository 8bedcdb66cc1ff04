"""Test spatial joins against brute force on shapes with overlaps, self-intersections and holes."""

import json
import math
import random
from itertools import pairwise

import pytest

from reelpulse.operators.coverage import ShapeIndex
from reelpulse.operators.nearest import with_nearest_shape
from reelpulse.operators.scanlines import tag_approximately
from reelpulse.operators.shapes import cities
from reelpulse.operators.sizing import BROADCAST_LIMIT_KEY
from reelpulse.plans import boundaries, reprocessing
from reelpulse.sources.boundaries import BoundaryStore
from reelpulse.sources.folders import read_shape_files
from reelpulse.sources.tables import read_table
from reelpulse.sources.topics import FolderTopic
from reelpulse.sources.versioned import VersionedTable
from tests.plain_geometry import boundary_distance, covers, first_covering_rank
from tests.support import (
    assert_results_equal,
    at,
    box,
    count,
    make_df,
    multipolygon,
    polygon,
    collect_sorted,
    run_statement,
)

POINT_SCHEMA = "id int, longitude double, latitude double"
INVALID_POINTS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (1.0, math.inf),
    (1e300, -1e300),
]


@pytest.fixture(scope="module")
def shapes() -> dict[int, list]:
    """Generate shapes of widely varying sizes, with grid-aligned vertices for exact arithmetic."""
    rng = random.Random(11)

    def make_ring(x: float, y: float, step: float) -> list:
        vertices = [
            [x + step * rng.randrange(-8, 9), y + step * rng.randrange(-8, 9)]
            for _ in range(rng.choice([3, 4, 7, 30]))
        ]
        return [*vertices, vertices[0]]

    def make_rings(step: float) -> list:
        centre = rng.randrange(-6, 7), rng.randrange(-6, 7)
        return [make_ring(*centre, step) for _ in range(rng.choice([1, 1, 2, 3]))]

    steps = [rng.choice([2**-9, 2**-5, 0.25, 0.25, 1]) for _ in range(40)]
    return {
        n: [make_rings(step) for _ in range(rng.choice([1, 1, 3]))]
        for n, step in enumerate(steps)
    }


@pytest.fixture(scope="module")
def points(shapes) -> list[tuple]:
    """Generate vertices, midpoints between vertices, random points and invalid points."""
    rng = random.Random(12)
    rings = [
        ring for polygons in shapes.values() for rings in polygons for ring in rings
    ]
    pairs = [
        pair
        for ring in rings
        for pair in (ring[:2], rng.sample(ring, 2), [ring[1]] * 2)
    ]
    coords = [((x1 + x2) / 2, (y1 + y2) / 2) for (x1, y1), (x2, y2) in pairs]
    coords += [
        (rng.randrange(-60, 60) / 4, rng.randrange(-60, 60) / 4) for _ in range(300)
    ]
    coords += [(rng.uniform(-15, 15), rng.uniform(-15, 15)) for _ in range(300)]
    return [
        (point_id, *coord) for point_id, coord in enumerate(coords + INVALID_POINTS)
    ]


def _make_cities(spark, shapes):
    rows = [
        (rank, str(rank), multipolygon(*polygons)) for rank, polygons in shapes.items()
    ]
    return cities(make_df(spark, "city_shapes", rows))


@pytest.mark.parametrize("fineness", [1.0, 0.25])
def test_point_in_polygon_matches_brute_force(
    spark, shapes, points, either_join, fineness
):
    index = ShapeIndex(_make_cities(spark, shapes), fineness)
    points_df = make_df(spark, POINT_SCHEMA, points)
    assert index.is_broadcast == (either_join == "broadcast")
    expected_all = [
        (n, rank) for n, x, y in points for rank in shapes if covers(shapes[rank], x, y)
    ]
    duplicated_df = points_df.union(points_df)
    assert (
        collect_sorted(
            index.all_covers(duplicated_df, distinct=True).select("id", "rank")
        )
        == expected_all
    )
    expected_first = [(n, first_covering_rank(shapes, x, y)) for n, x, y in points]
    assert (
        collect_sorted(index.with_first_cover(points_df).select("id", "rank"))
        == expected_first
    )


def test_nearest_shape_matches_brute_force(spark, shapes, points, either_join):
    points = points[::3] + points[-len(INVALID_POINTS) :]
    points_df = make_df(spark, POINT_SCHEMA, set(points))
    result_df = with_nearest_shape(
        points_df, _make_cities(spark, shapes), reach=0.7
    ).select("id", "distance", "rank")
    actual = {point_id: nearest for point_id, *nearest in collect_sorted(result_df)}
    for point_id, x, y in points:
        if (x, y) in INVALID_POINTS:
            assert actual[point_id] == [None, None]
            continue
        distances = {
            rank: 0 if covers(polygons, x, y) else boundary_distance(polygons, x, y)
            for rank, polygons in shapes.items()
        }
        min_distance = min(distances.values())
        rank = min(
            rank for rank in distances if distances[rank] <= min_distance * (1 + 1e-12)
        )
        assert actual[point_id] == (
            [pytest.approx(min_distance), rank] if min_distance <= 0.7 else [None, None]
        )


def test_approximate_tag_matches_exact_tag_of_nearby_point(
    spark, shapes, points, either_join
):
    points_df = make_df(spark, POINT_SCHEMA, points)
    tolerance = 2**-6
    tagged_df = tag_approximately(
        points_df, _make_cities(spark, shapes), tolerance
    ).select("id", "city")
    for (_, x, y), (_, city) in zip(points, collect_sorted(tagged_df), strict=True):
        rank = None if city == "Unknown" else int(city)
        if rank != first_covering_rank(shapes, x, y):
            scanline_y = (2 * math.floor(y / (2 * tolerance)) + 1) * tolerance
            assert rank in [
                first_covering_rank(shapes, x + dx, scanline_y)
                for dx in (0, -1e-9, 1e-9)
            ]


def test_approximate_feed_tags_differ_only_near_boundaries(spark, data_dir):
    valid_cities = [
        row
        for row in collect_sorted(run_statement(data_dir, "well_formed_shapes"))
        if row[0] == "city"
    ]
    geometries = {label: polygons for _, _, label, polygons in valid_cities}
    exact = collect_sorted(run_statement(data_dir, "tagged_ratings"))
    approximate = collect_sorted(boundaries.city_tag_approx(spark, data_dir))
    for (*key, city), (*exact_key, _, exact_city, x, y) in zip(
        approximate, exact, strict=True
    ):
        assert key == exact_key
        if city != exact_city:
            candidates = {city, exact_city} - {"Unknown"}
            assert (
                min(boundary_distance(geometries[name], x, y) for name in candidates)
                <= 0.0005
            )


def test_identical_shapes_produce_single_match(spark, either_join):
    identical_shapes = _make_cities(
        spark, {rank: [[box(0, 0, 1, 1)]] for rank in range(5, 500)}
    )
    points_df = make_df(
        spark, POINT_SCHEMA, [(1, 0.5, 0.5), (2, 1.0, 1.0), (3, 1.1, 1.0)]
    )
    tagged_df = ShapeIndex(identical_shapes).tag(points_df).select("id", "city")
    assert collect_sorted(tagged_df) == [(1, "5"), (2, "5"), (3, "Unknown")]


def test_boundaries_load_from_one_file_per_city(spark, tmp_path):
    files = {
        "St. Ö|'x +%": polygon(box(0, 0, 2, 1)),
        "Cut off": '{"type"',
        "Unlisted": "{}",
    }
    for city, text in files.items():
        (tmp_path / f"{city}.geojson").write_text(
            text.replace(",", ",\n"), encoding="utf-8"
        )
    shapes_df = read_shape_files(
        spark, str(tmp_path), ["Cut off", "St. Ö|'x +%", "No file"]
    )
    store = BoundaryStore(spark, f"{tmp_path}/_store")
    assert collect_sorted(boundaries.load_cities(shapes_df, store)) == [
        (1, "Cut off", False, *[None] * 7),
        (2, "St. Ö|'x +%", True, 1, 0, 4, 0.0, 0.0, 2.0, 1.0),
        (3, "No file", False, *[None] * 7),
    ]
    assert collect_sorted(store.unusable()) == [(1, "Cut off"), (3, "No file")]
    assert collect_sorted(store.shapes().dropna().drop("city")) == [
        (2, [[box(0, 0, 2, 1)]])
    ]
    assert (
        store.index().tag(make_df(spark, POINT_SCHEMA, [(1, 2.0, 1.0)])).first().city
        == "St. Ö|'x +%"
    )


def test_retag_changes_only_city_and_is_idempotent(
    spark, odd_dir, tmp_path, either_join
):
    archive_df, shapes_df = (
        read_table(spark, odd_dir, n) for n in ("rating_archive", "city_shapes")
    )
    target_table = VersionedTable(spark, str(tmp_path))
    assert_results_equal(
        reprocessing.retag(archive_df, shapes_df, target_table),
        run_statement(odd_dir, "archive_retag"),
    )
    other_cols = archive_df.drop("city").columns
    before_df = archive_df.select(other_cols).distinct()
    after_df = target_table.read().select(other_cols)
    assert (
        before_df.exceptAll(after_df).union(after_df.exceptAll(before_df)).count() == 0
    )
    assert reprocessing.retag(target_table.read(), shapes_df, target_table).isEmpty()


def test_approximate_tags_match_for_broadcast_and_shuffle_joins(spark, sample_dir):
    shuffle_session = spark.newSession()
    shuffle_session.conf.set(BROADCAST_LIMIT_KEY, "0")
    broadcast_rows, shuffle_rows = (
        collect_sorted(boundaries.city_tag_approx(s, sample_dir))
        for s in (spark, shuffle_session)
    )
    assert shuffle_rows == broadcast_rows


def _is_within_tolerance(ring: list, start_idx: int, end_idx: int) -> bool:
    """Return whether all vertices between two endpoints are within tolerance of their segment."""
    start, end = (complex(*ring[i][:2]) for i in (start_idx, end_idx))
    for vertex in ring[start_idx + 1 : end_idx]:
        offset = complex(*vertex[:2]) - start
        fraction = min(1, max(0, (offset / (end - start)).real)) if end != start else 0
        if abs(offset - fraction * (end - start)) > 0.0005:
            return False
    return True


def test_simplified_shapes_are_within_tolerance_without_redundant_vertices(
    spark, data_dir
):
    originals = collect_sorted(run_statement(data_dir, "well_formed_shapes"))
    actual = collect_sorted(boundaries.shapes_simplify(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in originals]
    for (*_, geojson, count_before, count_after), (*_, polygons) in zip(
        actual, originals, strict=True
    ):
        shape = json.loads(geojson)
        simplified = (
            [shape["coordinates"]]
            if shape["type"] == "Polygon"
            else shape["coordinates"]
        )
        assert list(map(len, simplified)) == list(map(len, polygons))
        rings = sum(polygons, [])
        simplified_rings = sum(simplified, [])
        assert (count_before, count_after) == (
            sum(map(len, rings)),
            sum(map(len, simplified_rings)),
        )
        for ring, simplified_ring in zip(rings, simplified_rings, strict=True):
            indices = [0]
            for vertex in simplified_ring[1:-1]:
                indices.append(ring.index(vertex, indices[-1] + 1))
            indices.append(len(ring) - 1)
            assert len(simplified_ring) >= 4 and simplified_ring == [
                ring[i] for i in indices
            ]
            assert all(
                _is_within_tolerance(ring, *endpoints)
                for endpoints in pairwise(indices)
            )
            redundant = [
                _is_within_tolerance(ring, *endpoints)
                for endpoints in zip(indices, indices[2:], strict=False)
            ]
            assert len(simplified_ring) == 4 or not any(redundant)


def test_corrections_publish_counts_and_changed_alerts(spark, tmp_path):
    schema = (
        "city string, window_start timestamp, new_count bigint, alert_change string"
    )
    corrections_df = make_df(
        spark, schema, [("A", at(), 0, "withdrawn"), ("B", at(), 22, "kept")]
    )
    counts, alerts = (
        FolderTopic(spark, f"{tmp_path}/{name}") for name in ("counts", "alerts")
    )
    reprocessing.publish_corrections(corrections_df, counts, alerts)
    assert collect_sorted(
        counts.read().selectExpr("string(msg_key)", "string(msg_value)")
    ) == [
        ("A|2025-04-12 19:00:00", count("A", 0, 0)),
        ("B|2025-04-12 19:00:00", count("B", 0, 22)),
    ]
    [(value,)] = collect_sorted(alerts.read().select("msg_value"))
    assert json.loads(value) == json.loads(count("A", 0, 0)) | {
        "alert_change": "withdrawn"
    }
