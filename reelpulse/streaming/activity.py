"""Per-city sessionization and inactivity (silence) detection.

Both jobs pre-aggregate each micro-batch into one span per city and time bucket. Buckets are as wide
as the allowed gap, so no span can contain a longer gap, and downstream work scales with the time
range rather than the record count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    make_interval,
    session_window,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.functions.ratings import is_known_city
from reelpulse.functions.strict_json import NAME, TEXT
from reelpulse.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    parse_instant,
    shift_time,
    slot,
    utc_date,
)
from reelpulse.operators.messages import (
    decode,
    serialize_message,
    mark_updates,
    window_key,
)
from reelpulse.operators.ordered import get_latest_by_key
from reelpulse.session import new_run_folder
from reelpulse.sources.batches import (
    Batch,
    cached,
    for_each_batch,
    require_no_batch_limit,
)
from reelpulse.sources.tables import stream_messages
from reelpulse.sources.topics import FolderTopic, Topic
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.runner import drain

_SILENCE_FIELDS = {"city": TEXT, "silent_since": TEXT, "resumed_at": TEXT}


def sessions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table for :func:`sessions_job`, partitioned by session end date."""
    return VersionedTable(spark, path, partition_by="last_date")


def sessions_job(
    records_df: DataFrame, output_table: VersionedTable, gap: timedelta = 5 * MINUTE
) -> DataStreamWriter:
    """Maintain a table of sessions per known city, grouping ratings at most ``gap`` apart.

    The table includes open sessions. A record can extend a session or merge two, however late it
    arrives. Only partitions from the micro-batch's earliest timestamp minus ``gap`` onward are
    rewritten.
    """

    def update_sessions(batch_df: DataFrame, batch: Batch) -> None:
        spans_df = _compute_activity_spans(batch_df, gap)
        affected_partitions = []
        if output_table.version():
            start_date = batch_df.agg(
                utc_date(shift_time(F.min("msg_ts"), -gap))
            ).first()[0]
            affected_partitions = [
                day
                for day in output_table.partitions()
                if start_date and day >= start_date.isoformat()
            ]
            spans_df = spans_df.unionByName(
                output_table.read(partitions=affected_partitions).drop("last_date")
            )
        output_table.replace_partitions(
            _joined(spans_df, gap), affected_partitions, batch
        )

    ratings_df = decode(records_df, {"city": NAME}).filter(
        isnotnull("msg_ts") & is_known_city()
    )
    return for_each_batch(ratings_df.select("city", "msg_ts"), update_sessions)


def silence_job(
    records_df: DataFrame,
    output_topic: Topic,
    state_table: VersionedTable,
    timeout: timedelta = HOUR,
) -> DataStreamWriter:
    """Emit an event when a known city has no update for over ``timeout``, and when it resumes.

    Event time advances with the latest record of any kind, so ongoing silences are reported too.
    ``state_table`` persists one row per city between micro-batches.
    """

    def detect_silences(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.holds(batch):
            return
        spans_df = _compute_activity_spans(batch_df, timeout).withColumn(
            "reported", lit(False)
        )
        if state_table.version():
            spans_df = spans_df.unionByName(
                state_table.read(), allowMissingColumns=True
            )
        with cached(spans_df):
            max_event_micros = lit(
                spans_df.agg(unix_micros(F.max("last_ts"))).first()[0]
            )
            is_timed_out = max_event_micros - unix_micros("last_ts") > to_micros(
                timeout
            )
            latest_df = get_latest_by_key(
                spans_df.select("city", "last_ts", "reported"), ["city"], ["last_ts"]
            )
            unreported_df = latest_df.filter(is_timed_out & ~col("reported"))
            new_silences_df = unreported_df.select("city", "last_ts", lit(None))
            events_df = (
                _find_ended_silences(spans_df, timeout)
                .union(new_silences_df)
                .filter(isnotnull("city"))
            )
            value = serialize_message(*_SILENCE_FIELDS, fraction_digits=6)
            output_topic.publish(
                events_df.select(window_key("silent_since"), value), batch
            )
            state_table.overwrite(latest_df.withColumn("reported", is_timed_out), batch)

    # Records other than known-city updates get a null city, so they only advance event time.
    city = when(col("is_update") & is_known_city(), col("city")).alias("city")
    return for_each_batch(
        mark_updates(require_no_batch_limit(records_df)).select(city, "msg_ts"),
        detect_silences,
    )


def get_reported_silences(records_df: DataFrame) -> DataFrame:
    """Return one row per silence from :func:`silence_job`, with null ``resumed_at`` if ongoing."""
    return (
        decode(records_df, _SILENCE_FIELDS)
        .groupBy("city", parse_instant("silent_since").alias("silent_since"))
        .agg(F.max(parse_instant("resumed_at")).alias("resumed_at"))
    )


def city_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the recorded raw topic by city, using a five-minute inactivity gap."""
    run_dir = new_run_folder(spark, "sessions")
    output_table = sessions_table(spark, f"{run_dir}/sessions")
    records_df = stream_messages(spark, data_dir, "raw_records")
    drain(spark, sessions_job(records_df, output_table), f"{run_dir}/progress")
    return output_table.read().drop("last_date")


def city_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-city silences longer than one hour in the recorded aggregates topic."""
    run_dir = new_run_folder(spark, "silences")
    output_topic = FolderTopic(spark, f"{run_dir}/silences")
    state_table = VersionedTable(spark, f"{run_dir}/last-heard")
    records_df = stream_messages(spark, data_dir, "aggregate_records")
    drain(
        spark, silence_job(records_df, output_topic, state_table), f"{run_dir}/progress"
    )
    return get_reported_silences(output_topic.read())


def _compute_activity_spans(records_df: DataFrame, gap: timedelta) -> DataFrame:
    spans_df = records_df.groupBy("city", slot("msg_ts", gap).alias("stretch")).agg(
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
        count("*").alias("ratings"),
    )
    return spans_df.drop("stretch")


def _joined(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge spans into sessions. Each span extends the session window to its end plus ``gap``."""
    duration_micros = unix_micros("last_ts") - unix_micros("first_ts") + to_micros(gap)
    duration = make_interval(secs=duration_micros.cast("decimal(18, 0)") / 1_000_000)
    sessions_df = spans_df.groupBy("city", session_window("first_ts", duration)).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("ratings").alias("ratings"),
    )
    return sessions_df.drop("session_window").withColumn(
        "last_date", utc_date("last_ts")
    )


def _find_ended_silences(spans_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Find gaps between spans that exceed ``timeout``.

    Spans loaded from the state table have a null ``first_ts``, so they sort first.
    """
    city_window = Window.partitionBy("city").orderBy("first_ts")
    preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    gaps_df = spans_df.withColumn(
        "silent_since", F.max("last_ts").over(preceding_window)
    )
    return gaps_df.filter(col("first_ts") > shift_time("silent_since", timeout)).select(
        "city", "silent_since", col("first_ts").alias("resumed_at")
    )
