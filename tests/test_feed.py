"""Tests for ingesting ratings into the raw topic. Malformed response bodies are synthetic."""

import json
import math

import pytest

from reelpulse.plans.reprocessing import archive_republish
from reelpulse.sources.boundaries import BoundaryStore
from reelpulse.sources.folders import stream_response_files, stream_response_logs
from reelpulse.sources.tables import stream_table
from reelpulse.sources.topics import FolderTopic
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.runner import drain
from reelpulse.streaming.tagging import (
    TagLog,
    ingest_new_responses,
    tag_and_publish_stream,
    tag_job,
)
from tests.support import (
    add_rows,
    at,
    box,
    make_df,
    polygon,
    query,
    collect_sorted,
    run_statement,
)


def test_published_ratings_match_polled_elements_enriched_with_city(spark, data_dir):
    bodies = dict(
        collect_sorted(query(data_dir, "SELECT poll_id, response_body FROM feed_polls"))
    )
    actual = collect_sorted(tag_and_publish_stream(spark, data_dir))
    expected = collect_sorted(run_statement(data_dir, "tagged_ratings"))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for poll_id, element_no, _, city, value in actual:
        assert json.loads(value) == json.loads(bodies[poll_id])[element_no] | {
            "city": city
        }


def test_each_poll_is_published_and_counted_once_regardless_of_age(
    spark, tmp_path, either_join, caplog
):
    shapes_df = make_df(
        spark,
        "city_shapes",
        [(1, "Aldmoor", polygon(box(0, 0, 2, 2))), (2, "Bad", "{")],
    )
    BoundaryStore(spark, f"{tmp_path}/boundaries").load(shapes_df)
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    log = TagLog.at(spark, f"{tmp_path}/log")
    month_ago = at(-30 * 1440)
    next_year = at(365 * 1440)
    first_poll = (1, 1, month_ago, 200, '[{"longitude": 2, "latitude": 0.5}, 7]')
    later_polls = [
        (3, 1, month_ago, 200, "[{}]"),
        (4, 1, at(2), 500, "[{}]"),
        (5, 1, at(0), 200, "[{}]"),
    ]
    for polls in (
        [first_poll, (2, 2, next_year, 200, "[]")],
        [first_poll, *later_polls, *later_polls],
    ):
        add_rows(tmp_path, "feed_polls", polls)
        boundaries = BoundaryStore(spark, f"{tmp_path}/boundaries")
        job = tag_job(
            stream_table(spark, str(tmp_path), "feed_polls"), boundaries, raw_topic, log
        )
        drain(spark, job, f"{tmp_path}/progress")
    assert collect_sorted(
        raw_topic.read().select("msg_ts", "msg_key", "msg_value")
    ) == [
        (month_ago, None, b'{"city":"Unknown"}'),
        (month_ago, None, b'{"longitude":2,"latitude":0.5,"city":"Aldmoor"}'),
        (at(0), None, b'{"city":"Unknown"}'),
    ]
    assert collect_sorted(log.report()) == [
        (1, month_ago, "ok", 2, 2, 1, 1, 1),
        (1, at(0), "http_error", 1, 0, 0, 0, 1),
        (1, at(0), "ok", 1, 1, 0, 1, 1),
        (2, next_year, "ok", 1, 0, 0, 0, 1),
    ]
    assert "['Bad']" in caplog.text


def test_crash_before_logging_polls_creates_no_duplicates(spark, tmp_path):
    boundaries = BoundaryStore(spark, f"{tmp_path}/boundaries")
    boundaries.load(make_df(spark, "city_shapes", []))
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    log = TagLog.at(spark, f"{tmp_path}/log")
    add_rows(tmp_path, "feed_polls", [(1, 1, at(0), 200, "[{}]")])
    polls_df = stream_table(spark, str(tmp_path), "feed_polls")
    (tmp_path / "unwritable").touch()
    unwritable_log = TagLog(
        VersionedTable(spark, f"{tmp_path}/unwritable/polls"), log.health
    )
    with pytest.raises(Exception, match="unwritable"):
        drain(
            spark,
            tag_job(polls_df, boundaries, raw_topic, unwritable_log),
            f"{tmp_path}/progress",
        )
    drain(spark, tag_job(polls_df, boundaries, raw_topic, log), f"{tmp_path}/progress")
    assert (
        raw_topic.read().count()
        == log.polls.read().count()
        == log.report().first().polls
        == 1
    )


def test_each_landing_file_is_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    bodies = {
        1: '[null,\n{"movieId": 5, "longitude": "1", "latitude": 2}]',
        2: "[{}, {",
        3: "[{}]",
    }
    for poll_ids in ([1, 2], [3]):
        for poll_id in poll_ids:
            (landing_dir / f"{poll_id}.json").write_text(bodies[poll_id])
        ratings_df = ingest_new_responses(
            stream_response_files(spark, str(landing_dir)), str(tmp_path)
        )
    assert collect_sorted(ratings_df) == [
        (1, 1, "5", None, None, None, 2.0),
        (3, 0, *[None] * 5),
    ]


def test_malformed_response_log_line_does_not_block_ingestion(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    line = json.dumps({"poll_id": 4, "response_body": '[{"rating": "3.0"}]'})
    (tmp_path / "landing" / "polls.log").write_text(f"{line[:20]}\n{line}\n")
    ratings_df = ingest_new_responses(
        stream_response_logs(spark, f"{tmp_path}/landing"), str(tmp_path)
    )
    assert collect_sorted(ratings_df.select("poll_id", "rating")) == [(4, "3.0")]


def test_republished_messages_round_trip_archived_values(spark, data_dir):
    archive = collect_sorted(
        run_statement(data_dir, "archived_ratings").drop_columns("score")
    )
    field_names = ("city", "movieId", "rating", "datetime", "longitude", "latitude")
    for archived, published in zip(
        archive, collect_sorted(archive_republish(spark, data_dir)), strict=True
    ):
        fields = {
            name: value
            for name, value in zip(field_names, archived[2:], strict=True)
            if isinstance(value, str) or (value is not None and math.isfinite(value))
        }
        assert (*published[:2], json.loads(published[2])) == (
            *archived[:2],
            {"city": "Unknown"} | fields,
        )
