"""Test scalability, data skew handling and cluster-specific behavior."""

import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from reelpulse import session
from reelpulse.cli import discover_jobs
from reelpulse.operators import coverage, ordered
from reelpulse.operators.components import with_component
from reelpulse.operators.counts import count_ratings_per_minute
from reelpulse.operators.coverage import ShapeIndex
from reelpulse.operators.messages import count_updates
from reelpulse.operators.shapes import cities
from reelpulse.operators.similarity import generate_candidate_pairs
from reelpulse.operators.sizing import BROADCAST_LIMIT_KEY
from reelpulse.operators.skew import salted_join
from reelpulse.plans.boundaries import audit_city_tags
from reelpulse.plans.serving import latest_rates_all_cities
from reelpulse.sources.batches import BATCH_LIMIT_KEY
from reelpulse.sources.tables import read_table
from reelpulse.sources.topics import FolderTopic
from reelpulse.streaming import runner
from reelpulse.streaming.alerting import get_first_updates
from reelpulse.streaming.counting import count_job
from tests.deliveries import StreamJobHarness
from tests.support import at, box, make_df, polygon, rating, collect_sorted


@pytest.fixture
def unmerged(spark):
    """Return a session with AQE partition coalescing disabled to simulate large shuffles."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return new_session


def _explain_plan(rows: DataFrame, capsys) -> str:
    rows.explain("formatted")
    return capsys.readouterr().out


def _largest_task_share(rows: DataFrame) -> float:
    sizes = [
        size for _, size in collect_sorted(rows.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_with_tied_timestamps_is_sorted_across_partitions(unmerged):
    df = unmerged.range(20_000).selectExpr("'hot' AS key", "0 AS moment", "id")
    ranked_df = ordered.with_running_aggregates(
        df, ["key"], ["moment", "id"], n=ordered.before(F.sum, lit(1))
    )
    ranked_df = session.checkpointed(ranked_df)
    assert ranked_df.where("zeroifnull(n) = id").count() == 20_000
    assert _largest_task_share(ranked_df) < 0.3


def test_running_aggregates_with_many_shuffle_partitions(spark):
    new_session = spark.newSession()
    new_session.conf.set(session.SHUFFLE_PARTITIONS_KEY, "20000")
    df = new_session.range(100_000).selectExpr("id % 3 AS key", "id")
    ranked_df = ordered.with_running_aggregates(
        df, ["key"], ["id"], n=ordered.before(F.sum, lit(1))
    )
    assert ranked_df.where("zeroifnull(n) = id div 3").count() == 100_000


def test_salted_join_spreads_hot_key_across_partitions(unmerged):
    skewed_df = unmerged.range(20_000).selectExpr("id", "if(id < 15000, 0, id) AS key")
    lookup_df = unmerged.range(19_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], "left", sample=skewed_df.sample(0.01, seed=0)
    )
    joined_df = session.checkpointed(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert _largest_task_share(joined_df) < 0.3


def test_giant_component_is_labelled_across_partitions(unmerged):
    unmerged.conf.set(BROADCAST_LIMIT_KEY, "0")
    edges_df = unmerged.range(1, 15_000).selectExpr("0L AS a", "id AS b")
    labelled_df = session.checkpointed(
        with_component(unmerged.range(20_000), "id", edges_df)
    )
    sizes_df = (
        labelled_df.groupBy("component")
        .agg(count("*").alias("nodes"))
        .groupBy("nodes")
        .count()
    )
    assert collect_sorted(sizes_df) == [(1, 5000), (15_000, 1)]
    assert _largest_task_share(labelled_df) < 0.3


def test_few_cross_partition_edges_are_merged_in_one_step(unmerged, capsys):
    unmerged.conf.set(session.SHUFFLE_PARTITIONS_KEY, "16")
    edges_df = unmerged.range(2000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    labelled_df = with_component(edges_df.select("a"), "a", edges_df)
    assert labelled_df.select("component").distinct().count() == 1
    assert (
        len(re.findall(r"\) BroadcastHashJoin", _explain_plan(labelled_df, capsys)))
        == 2
    )


def test_tagging_does_not_shuffle_ratings(spark, odd_dir, capsys):
    index = ShapeIndex(cities(read_table(spark, odd_dir, "city_shapes")))
    plan = _explain_plan(
        index.tag(read_table(spark, odd_dir, "rating_archive"), "tag"), capsys
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python", plan)


def test_archive_counts_prune_columns_and_push_down_filters(spark, odd_dir, capsys):
    plan = _explain_plan(
        count_ratings_per_minute(read_table(spark, odd_dir, "rating_archive")), capsys
    )
    assert (
        "ReadSchema: struct<rating_id:bigint,ingest_ts:timestamp,city:string>" in plan
    )
    assert "Not(EqualTo(city,Unknown))" in plan


def test_filters_do_not_reparse_messages(spark, odd_dir, capsys):
    updates_df = count_updates(read_table(spark, odd_dir, "warehouse_rows"))
    filtered_df = updates_df.where("city <> 'Unknown' AND ratings_per_minute > 20")
    assert _explain_plan(filtered_df, capsys).count("from_json") == _explain_plan(
        updates_df, capsys
    ).count("from_json")


def test_checkpoints_and_run_folders_use_configured_checkpoint_dir(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    session.checkpointed(new_session.range(1))
    assert list(tmp_path.glob("*/rdd-*"))
    assert session.new_run_folder(new_session, "job").startswith(f"{tmp_path}/job-")


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(session, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(new_session)


def test_cluster_uses_rocksdb_state_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    harness = StreamJobHarness(spark, tmp_path)
    aggregates = FolderTopic(spark, f"{tmp_path}/aggregates")
    harness.job, original_conf = lambda df: count_job(df, aggregates), spark.conf.getAll
    harness.deliver((at(), rating()))
    harness.deliver((at(), rating()))
    assert collect_sorted(
        count_updates(aggregates.read()).select("ratings_per_minute")
    ) == [(1,), (2,)]
    assert list(tmp_path.glob("progress/state/*/*/*.changelog"))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name",
    [
        "alert_top_movies_stream",
        "city_rates_stream",
        "city_silence_stream",
        "rates_without_retries_stream",
        "threshold_alerts_stream",
    ],
)
def test_jobs_that_drop_late_data_reject_batch_limit(spark, odd_dir, name):
    limited_session = spark.newSession()
    limited_session.conf.set(BATCH_LIMIT_KEY, "1")
    with pytest.raises(ValueError, match=BATCH_LIMIT_KEY):
        discover_jobs()[name](limited_session, odd_dir)


def test_first_updates_use_partial_aggregation_without_python_udfs(
    spark, odd_dir, capsys
):
    updates_df = count_updates(read_table(spark, odd_dir, "aggregate_records"))
    plan = _explain_plan(get_first_updates(updates_df), capsys)
    assert "partial_min" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_records_with_same_coordinates_are_tagged_across_partitions(
    unmerged, monkeypatch
):
    unmerged.conf.set(BROADCAST_LIMIT_KEY, "0")
    join_results = []

    def spy_salted_join(*args) -> DataFrame:
        join_results.append(session.checkpointed(salted_join(*args)))
        return join_results[-1]

    monkeypatch.setattr(coverage, "salted_join", spy_salted_join)
    records_df = unmerged.range(15_000).select(
        lit(0).alias("msg_partition"),
        col("id").alias("msg_offset"),
        lit(rating()).alias("msg_value"),
    )
    shapes_df = make_df(
        unmerged, "city_shapes", [(1, "Aldmoor", polygon(box(0, 0, 2, 2)))]
    )
    assert collect_sorted(audit_city_tags(records_df, shapes_df)) == [
        ("Aldmoor", "right", 15_000)
    ]
    assert max(map(_largest_task_share, join_results)) < 0.3


def test_skewed_window_generates_each_pair_once_across_partitions(unmerged):
    members_df = unmerged.range(600).selectExpr(
        "0 AS window_start",
        "id AS a",
        "9 AS size_a",
        "9 AS left_a",
        "id < 100 AS settled",
    )
    pairs_df = session.checkpointed(generate_candidate_pairs(members_df))
    assert pairs_df.count() == math.comb(600, 2) - math.comb(100, 2)
    assert _largest_task_share(pairs_df) < 0.3


def test_overview_triggers_few_spark_jobs(spark, sample_dir):
    sc = spark.sparkContext
    sc.setJobGroup("overview", "counting the jobs of the overview")
    try:
        row_numbers = [
            row.sort_no for row in latest_rates_all_cities(spark, sample_dir).collect()
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("overview")) <= 9


def test_row_numbers_span_partitions(unmerged):
    df, row_count = ordered.add_row_numbers(
        unmerged.range(5000).selectExpr("-id AS key"), ["key"], "n"
    )
    assert row_count == df.where("n = 5000 + key").count() == 5000
    assert _largest_task_share(df) < 0.3
