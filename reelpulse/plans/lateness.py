"""Analysis of late-arriving ratings and the effect of the count job's allowed lateness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from reelpulse.defaults import ALLOWED_LATENESS
from reelpulse.functions.columns import prevent_inlining
from reelpulse.functions.times import (
    MINUTE,
    floor_time,
    to_micros,
    millis_between,
    parse_clock_text,
    shift_time,
    utc_date,
)
from reelpulse.operators.counts import deduplicate_ratings
from reelpulse.operators.messages import WINDOW_KEY, with_city
from reelpulse.operators.ordered import before, with_running_aggregates
from reelpulse.sources.tables import read_messages, read_table

ALLOWED_LATENESS_MINUTES = (0, 1, 2, 5, 10, 30, 60, 360)


def sweep_allowed_lateness(
    records: DataFrame, lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count dropped records, kept records and affected windows for each allowed lateness value."""
    arrivals = _compute_arrival_lateness(
        records.withColumnRenamed("appended_at", "arrival")
    )
    dropped_exprs = [
        when(col("overdue") >= to_micros(n * MINUTE), col("records"))
        for n in lateness_minutes
    ]
    minute_counts = arrivals.groupBy("window_start").agg(
        F.sum("records").alias("records"),
        array(*map(F.sum, dropped_exprs)).alias("dropped"),
    )
    outcomes = []
    for index, allowed_minutes in enumerate(lateness_minutes):
        dropped_count = zeroifnull(F.sum(col("dropped")[index]))
        outcomes.append(
            struct(
                lit(allowed_minutes).alias("allowance_minutes"),
                dropped_count.alias("dropped"),
                (zeroifnull(F.sum("records")) - dropped_count).alias("kept"),
                count(col("dropped")[index]).alias("minutes_hit"),
            )
        )
    return minute_counts.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )


def simulate_count_updates(
    records: DataFrame,
    trigger_interval: timedelta = timedelta(seconds=10),
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Simulate the running counts the count job publishes per micro-batch at this trigger interval."""
    batched = with_city(records).withColumn(
        "arrival",
        shift_time(floor_time("appended_at", trigger_interval), trigger_interval),
    )
    is_within_watermark = isnull("overdue") | (
        col("overdue") < to_micros(allowed_lateness)
    )
    accepted_counts = _compute_arrival_lateness(batched, "city").filter(
        is_within_watermark
    )
    # A window has one row per micro-batch in which it was still open.
    running_window = Window.partitionBy(*WINDOW_KEY).orderBy("arrival")
    return accepted_counts.select(
        col("arrival").alias("batch_end"),
        *WINDOW_KEY,
        col("records").alias("added"),
        F.sum("records").over(running_window).alias("ratings_per_minute"),
    )


def compute_lag_percentiles(
    archive: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Compute approximate daily percentiles of the lag from ``rated_at`` to ``ingest_ts``."""
    with_lag = archive.withColumn(
        "lag",
        prevent_inlining(millis_between(parse_clock_text("rated_at"), "ingest_ts")),
    ).filter(isnotnull("lag"))
    percentiles = percentile_approx("lag", [0.5, 0.95, 0.99], int(1 / rank_error))
    return (
        deduplicate_ratings(with_lag, utc_date("ingest_ts").alias("ingest_date"), "lag")
        .groupBy("ingest_date")
        .agg(
            count("*").alias("ratings"),
            count_if(col("lag") < 0).alias("ahead"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw records the count job would drop at each allowed lateness value."""
    return sweep_allowed_lateness(read_table(spark, data_dir, "raw_records"))


def rate_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count job's expected updates for the raw topic."""
    return simulate_count_updates(read_messages(spark, data_dir, "raw_records"))


def ingest_lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report percentiles of the time archived ratings took to reach the raw topic."""
    return compute_lag_percentiles(read_table(spark, data_dir, "rating_archive"))


def _compute_arrival_lateness(records: DataFrame, *keys: str) -> DataFrame:
    """Count ``records`` per ``arrival``, minute window and keys, and compute each group's lateness.

    ``overdue`` is the maximum event time of earlier arrivals minus the window end, in microseconds.
    Groups that arrive together are ordered oldest window first, so they never make each other late.
    """
    window_start = floor_time("msg_ts", MINUTE).alias("window_start")
    arrival_counts = (
        records.filter(isnotnull("msg_ts"))
        .groupBy("arrival", window_start, *keys)
        .agg(count("*").alias("records"), F.max("msg_ts").alias("newest"))
    )
    with_max_event_time = with_running_aggregates(
        arrival_counts, [], ["arrival", "window_start"], mark=before(F.max, "newest")
    )
    window_end_micros = unix_micros("window_start") + to_micros(MINUTE)
    return with_max_event_time.withColumn(
        "overdue", unix_micros("mark") - window_end_micros
    )
