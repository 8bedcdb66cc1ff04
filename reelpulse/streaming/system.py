"""Orchestration of the end-to-end streaming pipeline.

    polls -> tag -> raw -> count -> aggregates -> alert -> alerts
                                              '-> load  -> warehouse

Stages communicate only through topics and have separate checkpoints, so each can be restarted
independently.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelpulse.functions.times import parse_instant
from reelpulse.operators.counts import get_latest_counts
from reelpulse.operators.messages import WINDOW_KEY, count_updates
from reelpulse.session import new_run_folder
from reelpulse.sources.boundaries import BoundaryStore
from reelpulse.sources.kafka import Broker, open_topic
from reelpulse.sources.tables import read_table, stream_messages, stream_table
from reelpulse.sources.topics import Topic
from reelpulse.sources.versioned import VersionedTable
from reelpulse.sources.warehouse import warehouse_table
from reelpulse.streaming.alerting import alert_job
from reelpulse.streaming.counting import count_job
from reelpulse.streaming.loading import LOAD_SCHEDULE, Retention, load_job
from reelpulse.streaming.runner import BACKLOG_TRIGGER, LIVE_TRIGGER, drain, start
from reelpulse.streaming.tagging import TagLog, tag_job

TOPICS = ("raw", "aggregates", "alerts")
STAGES = ("tag", "count", "alert", "load")
# Stages in dependency order: each group reads the output of the previous group.
_STAGE_GROUPS = (("tag",), ("count",), ("alert", "load"))


@dataclass(frozen=True)
class Outputs:
    """The sinks and internal tables used by the pipeline stages."""

    raw: Topic
    aggregates: Topic
    alerts: Topic
    warehouse: VersionedTable
    boundaries: BoundaryStore
    tag_log: TagLog
    alerted: VersionedTable

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, broker: Broker | None = None
    ) -> "Outputs":
        """Open the tables and topics under ``folder``, using ``broker`` for the topics if given."""
        topics = [open_topic(spark, name, folder, broker) for name in TOPICS]
        return cls(
            *topics,
            warehouse_table(spark, f"{folder}/warehouse"),
            BoundaryStore(spark, f"{folder}/boundaries"),
            TagLog.at(spark, f"{folder}/tag-log"),
            VersionedTable(spark, f"{folder}/alerted"),
        )


def run_system(
    spark: SparkSession,
    outputs: Outputs,
    checkpoint_dir: str,
    polls: DataFrame | None = None,
    stages: Collection[str] = STAGES,
    live: bool = False,
    retention: Retention = Retention(),
) -> list[StreamingQuery]:
    """Start or resume the given stages, checkpointing under ``checkpoint_dir``.

    Only the tag stage requires the ``polls`` stream and loaded boundaries. If ``live``, the queries
    keep running after this returns. Otherwise the stages process their backlogs in dependency
    order, with independent stages running concurrently.
    """
    if "tag" in stages and (polls is None or not outputs.boundaries.is_loaded()):
        raise ValueError("the tag stage needs polls and loaded boundaries")
    job_factories: dict[str, Callable[[], DataStreamWriter]] = {
        "tag": lambda: tag_job(polls, outputs.boundaries, outputs.raw, outputs.tag_log),
        "count": lambda: count_job(outputs.raw.stream(), outputs.aggregates),
        "alert": lambda: alert_job(
            outputs.aggregates.stream(), outputs.alerts, outputs.alerted
        ),
        "load": lambda: load_job(
            outputs.aggregates.stream(), outputs.warehouse, retention
        ),
    }
    selected = {name: job_factories[name] for name in stages}
    queries = []
    try:
        for stage_group in _STAGE_GROUPS:
            for name in selected.keys() & stage_group:
                trigger = (
                    (LOAD_SCHEDULE if name == "load" else LIVE_TRIGGER)
                    if live
                    else BACKLOG_TRIGGER
                )
                queries.append(
                    start(spark, selected[name](), f"{checkpoint_dir}/{name}", trigger)
                )
            if not live:
                for query in queries:
                    query.awaitTermination()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def summarize_served_rates(outputs: Outputs) -> DataFrame:
    """Return the latest window and rate, total ratings and alert count per warehouse city."""
    counts_by_city = get_latest_counts(outputs.warehouse.read()).groupBy("city")
    rates = counts_by_city.agg(
        F.max("window_start").alias("window_start"),
        max_by("ratings_per_minute", "window_start").alias("ratings_per_minute"),
        F.sum("ratings_per_minute").alias("total_ratings"),
    )
    alerts_by_city = count_updates(outputs.alerts.read()).groupBy("city")
    alert_counts = alerts_by_city.agg(count_distinct("window_start").alias("alerts"))
    return rates.join(alert_counts, "city", "left").fillna({"alerts": 0})


def raw_to_alerts_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recorded raw topic through the count and alert jobs and return the alerts."""
    folder = new_run_folder(spark, "chain")
    outputs = Outputs.at(spark, folder)
    records = stream_messages(spark, data_dir, "raw_records")
    drain(spark, count_job(records, outputs.aggregates), f"{folder}/progress/count")
    run_system(spark, outputs, f"{folder}/progress", stages=["alert"])
    return count_updates(outputs.alerts.read(), "end_text").select(
        *WINDOW_KEY, parse_instant("end_text").alias("window_end"), "ratings_per_minute"
    )


def feed_to_served_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the recorded polls and return the per-city rate summary."""
    folder = new_run_folder(spark, "system")
    outputs = Outputs.at(spark, folder)
    outputs.boundaries.load(read_table(spark, data_dir, "city_shapes"))
    run_system(
        spark,
        outputs,
        f"{folder}/progress",
        stream_table(spark, data_dir, "feed_polls"),
    )
    return summarize_served_rates(outputs)
