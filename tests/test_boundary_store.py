"""Tests that tagging jobs share one index of the stored boundaries. Feed bodies are synthetic."""

import math
from unittest.mock import patch

from reelpulse.operators.coverage import PieceIndex
from reelpulse.sources.boundaries import BoundaryStore
from reelpulse.streaming.tagging import boundary_store_shared_tagging
from tests.support import add_rows, at, box, make_df, polygon, collect_sorted

SQUARE = polygon(box(0, 0, 2, 2))


def test_feed_and_archive_tagging_share_one_index(spark, tmp_path):
    shapes = [
        (1, "Aldmoor", SQUARE),
        (2, "Bad", None),
        (3, "Idle", polygon(box(5, 5, 7, 7))),
    ]
    add_rows(tmp_path, "city_shapes", shapes)
    poll = (1, 1, at(), 200, '[{"longitude": 2, "latitude": 1}, {}, 7]')
    empty_polls = [(2, 1, at(), 200, "[]"), (3, 1, at(), None, None)]
    add_rows(tmp_path, "feed_polls", [poll, poll, *empty_polls])
    points = [(1, 2.0, 1.0), (1, 2.0, 1.0), (2, None, 1.0), (3, math.nan, 1.0)]
    add_rows(
        tmp_path,
        "rating_archive",
        [(n, *[None] * 5, lon, lat) for n, lon, lat in points],
    )
    with patch(
        "reelpulse.sources.boundaries.PieceIndex", wraps=PieceIndex
    ) as index_spy:
        counts = collect_sorted(boundary_store_shared_tagging(spark, str(tmp_path)))
    assert counts == [("Aldmoor", 1, 1), ("Idle", 0, 0), ("Unknown", 1, 2)]
    assert index_spy.call_count == 1


def test_index_refreshes_when_another_writer_replaces_boundaries(spark, tmp_path):
    store = BoundaryStore(spark, str(tmp_path))
    store.load(make_df(spark, "city_shapes", []))
    old_index = store.index()
    BoundaryStore(spark, str(tmp_path)).load(
        make_df(spark, "city_shapes", [(1, "Aldmoor", SQUARE)])
    )
    point_df = make_df(spark, "longitude double, latitude double", [(1.0, 1.0)])
    assert store.index().tag(point_df).first().city == "Aldmoor"
    assert old_index.tag(point_df).first().city == "Unknown"
