"""Streaming jobs that generate alerts from the aggregates topic.

Each window alerts once, on the first count above its threshold; later counts are ignored. The
deduplication state has a TTL, so an update that arrives after it expires alerts again. The TTL
uses the event time of qualifying updates, so state does not expire while no city is above its
threshold.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, octet_length, struct
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.defaults import ALERT_THRESHOLD, ALLOWED_LATENESS
from reelpulse.functions.ratings import is_alert
from reelpulse.functions.strict_json import INTEGER
from reelpulse.functions.times import MINUTE, to_micros, shift_time
from reelpulse.operators.counts import get_latest_counts
from reelpulse.operators.messages import (
    SEND_ORDER,
    WINDOW_KEY,
    count_updates,
    decode,
    serialize_message,
    window_key,
)
from reelpulse.operators.ordered import get_latest_by_key
from reelpulse.operators.skew import lookup_join
from reelpulse.session import new_run_folder
from reelpulse.sources.batches import (
    Batch,
    cached,
    for_each_batch,
    require_no_batch_limit,
)
from reelpulse.sources.tables import read_messages, stream_messages
from reelpulse.sources.topics import FolderTopic, Topic
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.runner import drain

_WINDOW_TEXT_COLUMNS = ("start_text", "end_text")


def get_first_updates(updates: DataFrame) -> DataFrame:
    """Return each window's first update in send order, with its latest timestamp as ``last_ts``."""
    first_update = F.min(
        struct(*SEND_ORDER, *updates.drop(*WINDOW_KEY, *SEND_ORDER).columns)
    )
    windows = updates.groupBy(*WINDOW_KEY).agg(
        first_update.alias("first"), F.max("msg_ts").alias("last_ts")
    )
    return windows.select(*WINDOW_KEY, "first.*", "last_ts")


def for_new_alerts(
    qualifying_updates: DataFrame,
    alert_state: VersionedTable,
    state_ttl: timedelta,
    publish: Callable[[DataFrame, Batch], None],
) -> DataStreamWriter:
    """Pass each window's first qualifying update to ``publish``, skipping recently alerted windows.

    ``alert_state`` retains windows that alerted at most ``state_ttl`` before the latest update.
    It is written last, so a retried micro-batch publishes the same alerts.
    """

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        if alert_state.holds(batch):
            return
        with cached(get_first_updates(updates)) as windows:
            new_alerts, alerted_windows = windows, windows.select(*WINDOW_KEY, "msg_ts")
            if alert_state.version():
                new_alerts = windows.join(
                    alert_state.read(), list(WINDOW_KEY), "left_anti"
                )
                alerted_windows = alert_state.read().union(
                    new_alerts.select(*alerted_windows.columns)
                )
            publish(new_alerts, batch)
            max_event_time = windows.agg(F.max("last_ts")).scalar()
            is_expired = coalesce(
                shift_time("msg_ts", state_ttl) < max_event_time, lit(False)
            )
            alert_state.overwrite(alerted_windows.filter(~is_expired), batch)
        alert_state.purge()

    return for_each_batch(require_no_batch_limit(qualifying_updates), process_batch)


def alert_job(
    records: DataFrame,
    alerts: Topic,
    alert_state: VersionedTable,
    threshold: int = ALERT_THRESHOLD,
    state_ttl: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Publish each window's first count above the threshold, in the format of a count message."""

    def publish(new_alerts: DataFrame, batch: Batch) -> None:
        alerts.publish(new_alerts.select(window_key(), _alert_value()), batch)

    qualifying_updates = count_updates(records, *_WINDOW_TEXT_COLUMNS).filter(
        is_alert(threshold)
    )
    return for_new_alerts(qualifying_updates, alert_state, state_ttl, publish)


def compute_city_thresholds(
    history: DataFrame, percentile: int = 95, min_windows: int = 20
) -> DataFrame:
    """Compute the exact percentile of final counts per city with at least ``min_windows`` windows.

    Uses a histogram so that only a city's distinct counts are sorted, rather than all its windows.
    """
    histogram = get_latest_counts(history).groupBy("city", "ratings_per_minute").count()
    by_city = Window.partitionBy("city")
    sum_columns = {
        "windows": F.sum("count").over(by_city),
        "up_to": F.sum("count").over(by_city.orderBy("ratings_per_minute")),
    }
    window_count = col("windows")
    return (
        histogram.withColumns(sum_columns)
        .filter(
            (window_count >= min_windows)
            & (col("up_to") * 100 >= window_count * percentile)
        )
        .groupBy("city")
        .agg(F.min("ratings_per_minute").alias("threshold"))
    )


def baseline_alert_job(
    records: DataFrame,
    thresholds: DataFrame,
    alerts: Topic,
    alert_state: VersionedTable,
    default: int = ALERT_THRESHOLD,
    state_ttl: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Alert on per-city thresholds fixed at job setup, falling back to ``default``."""

    def publish(new_alerts: DataFrame, batch: Batch) -> None:
        alerts.publish(
            new_alerts.select(window_key(), _alert_value("threshold"), "msg_ts"), batch
        )

    row_bytes = 48 + octet_length("city")
    joined = lookup_join(
        count_updates(records, *_WINDOW_TEXT_COLUMNS), thresholds, "city", row_bytes
    )
    qualifying_updates = joined.fillna({"threshold": default}).filter(
        is_alert(col("threshold"))
    )
    return for_new_alerts(qualifying_updates, alert_state, state_ttl, publish)


def cooldowns_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the :func:`cooldown_job` state table: cooldown end and suppressed count per city."""
    return VersionedTable(spark, path, combine=_get_latest_cooldowns)


def cooldown_job(
    records: DataFrame,
    alerts: Topic,
    alert_state: VersionedTable,
    waits: VersionedTable,
    wait: timedelta = 10 * MINUTE,
    threshold: int = ALERT_THRESHOLD,
    state_ttl: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Publish each city's alerts at least ``wait`` apart, suppressing those in between.

    ``held_before`` counts the alerts suppressed since the previous one. A window whose state has
    expired becomes a candidate again and may be published twice. Spark sorts each city's
    candidates (one per window), which are then processed in a single streaming pass.
    """

    def publish(new_alerts: DataFrame, batch: Batch) -> None:
        if waits.holds(batch):
            return
        null_columns = dict.fromkeys(
            ("ready_at", "held", "held_before"), lit(None).cast("bigint")
        )
        rows = new_alerts.withColumns(null_columns)
        if waits.version():
            rows = rows.unionByName(waits.read(), allowMissingColumns=True)
        sorted_rows = rows.repartition("city").sortWithinPartitions(
            "city", "msg_ts", "window_start"
        )
        with_cooldown = sorted_rows.mapInArrow(
            partial(_apply_cooldown, wait=to_micros(wait)), rows.schema
        )
        with cached(with_cooldown.filter(isnotnull("window_start"))) as candidates:
            to_publish = candidates.filter(isnotnull("held_before"))
            alerts.publish(
                to_publish.select(window_key(), _alert_value("held_before"), "msg_ts"),
                batch,
            )
            waits.upsert(
                _get_latest_cooldowns(candidates.select("city", "ready_at", "held")),
                batch,
            )

    qualifying_updates = count_updates(records, *_WINDOW_TEXT_COLUMNS).filter(
        is_alert(threshold) & isnotnull("msg_ts")
    )
    return for_new_alerts(qualifying_updates, alert_state, state_ttl, publish)


def threshold_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job on the recorded aggregates topic and return the published alerts."""
    folder = new_run_folder(spark, "alerts")
    alerts, alert_state = _create_outputs(spark, folder)
    records = stream_messages(spark, data_dir, "aggregate_records")
    drain(spark, alert_job(records, alerts, alert_state), f"{folder}/progress")
    message_columns = ("msg_key", "msg_value")
    return count_updates(alerts.read(), *message_columns).select(
        *WINDOW_KEY,
        "ratings_per_minute",
        *(col(name).cast("string") for name in message_columns),
    )


def alerts_by_city_baseline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised with per-city thresholds computed from warehouse history."""
    folder = new_run_folder(spark, "baseline-alerts")
    alerts, alert_state = _create_outputs(spark, folder)
    records = stream_messages(spark, data_dir, "aggregate_records")
    thresholds = compute_city_thresholds(
        read_messages(spark, data_dir, "warehouse_rows")
    )
    drain(
        spark,
        baseline_alert_job(records, thresholds, alerts, alert_state),
        f"{folder}/progress",
    )
    return _read_published_alerts(alerts, "threshold").select(
        *WINDOW_KEY, "threshold", "ratings_per_minute", "alerted_at"
    )


def alerts_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published with a ten-minute cooldown per city."""
    folder = new_run_folder(spark, "cooled-alerts")
    alerts, alert_state = _create_outputs(spark, folder)
    records = stream_messages(spark, data_dir, "aggregate_records")
    cooldowns = cooldowns_table(spark, f"{folder}/waits")
    drain(
        spark,
        cooldown_job(records, alerts, alert_state, cooldowns),
        f"{folder}/progress",
    )
    return _read_published_alerts(alerts, "held_before").select(
        *WINDOW_KEY, "alerted_at", "held_before"
    )


def _create_outputs(spark: SparkSession, folder: str) -> tuple[Topic, VersionedTable]:
    return FolderTopic(spark, f"{folder}/alerts"), VersionedTable(
        spark, f"{folder}/alerted"
    )


def _alert_value(*extra_fields: str) -> Column:
    start = col("start_text").alias("window_start")
    end = col("end_text").alias("window_end")
    return serialize_message(start, end, "city", "ratings_per_minute", *extra_fields)


def _read_published_alerts(alerts: Topic, extra_field: str) -> DataFrame:
    updates = count_updates(alerts.read(), "msg_value").withColumnRenamed(
        "msg_ts", "alerted_at"
    )
    return decode(updates, {extra_field: INTEGER})


def _get_latest_cooldowns(waits: DataFrame) -> DataFrame:
    return get_latest_by_key(waits, ["city"], ["ready_at", "held"])


def _apply_cooldown(
    batches: Iterator[pa.RecordBatch], wait: int
) -> Iterator[pa.RecordBatch]:
    """Populate the last three columns: ``ready_at``, ``held`` and ``held_before``.

    A city's stored state row has a null ``msg_ts``, so it sorts before the city's candidates.
    """
    current_city = ready_at = suppressed = None
    for batch in batches:
        columns = (
            batch["city"],
            batch["msg_ts"].cast(pa.int64()),
            batch["ready_at"],
            batch["held"],
        )
        results = []
        for city, msg_ts, *state in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            if city != current_city:
                current_city, (ready_at, suppressed) = city, (
                    state if msg_ts is None else (msg_ts, 0)
                )
            suppressed_before = None
            if msg_ts is not None and msg_ts >= ready_at:
                ready_at, suppressed, suppressed_before = msg_ts + wait, 0, suppressed
            elif msg_ts is not None:
                suppressed += 1
            results.append((ready_at, suppressed, suppressed_before))
        result_columns = [
            pa.array(values, pa.int64()) for values in zip(*results, strict=True)
        ]
        yield pa.record_batch(batch.columns[:-3] + result_columns, batch.column_names)
