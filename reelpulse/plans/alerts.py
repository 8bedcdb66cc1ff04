"""Historical alert analysis: triggering ratings, alert duration and co-occurrence."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    try_subtract,
    unix_micros,
    when,
)

from reelpulse.defaults import ALERT_THRESHOLD
from reelpulse.functions.ratings import is_alert
from reelpulse.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    to_micros,
    millis_between,
    shift_time,
    utc_date,
)
from reelpulse.operators.components import with_component
from reelpulse.operators.counts import (
    filter_city_ratings,
    deduplicate_ratings,
    count_ratings_per_minute,
)
from reelpulse.operators.messages import SEND_ORDER, WINDOW_KEY, count_updates
from reelpulse.operators.ordered import (
    before,
    with_bounded_windows,
    with_running_aggregates,
    top,
)
from reelpulse.operators.similarity import find_similarity_edges
from reelpulse.session import checkpointed
from reelpulse.sources.tables import read_messages, read_table

THRESHOLDS = (5, 10, 20, 50, 100, 500)


def find_first_crossings(
    archive: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the rating that first pushed each city's per-minute count above the threshold."""
    ratings = deduplicate_ratings(
        filter_city_ratings(archive), "city", "ingest_ts"
    ).withColumn("window_start", floor_time("ingest_ts", MINUTE))
    earliest_ratings = top(
        ratings, WINDOW_KEY, ["ingest_ts", "rating_id"], threshold + 1
    )
    totals = ratings.groupBy(*WINDOW_KEY).agg(count("*").alias("final_count"))
    return (
        earliest_ratings.filter(col("place") > threshold)
        .join(totals.filter(col("final_count") > threshold), list(WINDOW_KEY))
        .select(
            *WINDOW_KEY,
            "rating_id",
            col("ingest_ts").alias("crossed_at"),
            "final_count",
        )
    )


def sweep_thresholds(
    minute_counts: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the minutes and dates that would have alerted, per city and threshold."""
    exceeds_threshold = col("ratings_per_minute") > col("threshold")
    daily_counts = (
        minute_counts.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("city", "threshold", utc_date("window_start"))
        .agg(count_if(exceeds_threshold).alias("above"), count("*").alias("minutes"))
    )
    return daily_counts.groupBy("city", "threshold").agg(
        F.sum("above").alias("alerts"),
        count_if(col("above") > 0).alias("alert_days"),
        (F.sum("above") / F.sum("minutes")).alias("alert_share"),
    )


def compute_alert_delays(
    updates: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute each alert's delay from its window start and the count change after it fired."""
    update_struct = struct(*SEND_ORDER, "ratings_per_minute")
    windows = updates.groupBy(*WINDOW_KEY).agg(
        F.min(when(is_alert(threshold), update_struct)).alias("alert"),
        F.max(update_struct).ratings_per_minute.alias("final_count"),
    )
    return windows.filter(isnotnull("alert")).select(
        *WINDOW_KEY,
        col("alert.msg_ts").alias("alerted_at"),
        col("alert.ratings_per_minute").alias("alert_count"),
        millis_between("window_start", "alert.msg_ts").alias("delay_ms"),
        "final_count",
        try_subtract("final_count", "alert.ratings_per_minute").alias("shortfall"),
    )


def alert_minutes(updates: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Return the ``peak`` count of each known city's windows with an update above the threshold."""
    alerts_by_window = updates.filter(is_alert(threshold)).groupBy(*WINDOW_KEY)
    return alerts_by_window.agg(F.max("ratings_per_minute").alias("peak"))


def group_alert_episodes(alerts: DataFrame) -> DataFrame:
    """Sessionize each city's consecutive :func:`alert_minutes` into episodes."""
    with_steps = with_bounded_windows(
        alerts.withColumn("at", unix_micros("window_start")),
        keys=["city"],
        position="at",
        reach=(to_micros(MINUTE), 0),
        columns=lambda window: {"step": col("at") - lag("at").over(window)},
        block_length=to_micros(DAY),
    )
    new_episode_start = when(
        ~col("step").eqNullSafe(to_micros(MINUTE)), col("window_start")
    )
    with_starts = with_running_aggregates(
        with_steps, ["city"], ["at"], opened=before(F.max, new_episode_start)
    )
    return with_starts.groupBy(
        "city", coalesce(new_episode_start, "opened").alias("episode_start")
    ).agg(
        shift_time(F.max("window_start"), MINUTE).alias("episode_end"),
        count("*").alias("alert_minutes"),
        F.max("peak").alias("peak_count"),
        max_by("window_start", struct("peak", -col("at"))).alias("peak_start"),
    )


def group_co_alerting_cities(
    alerts: DataFrame, min_shared: int = 2, min_ratio: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Group cities into connected components, with edges between those with similar alert minutes."""
    alerts = checkpointed(alerts.select(*WINDOW_KEY))
    city_counts = alerts.groupBy("city").agg(count("*").alias("alert_minutes"))
    city_components = with_component(
        city_counts, "city", find_similarity_edges(alerts, min_shared, min_ratio)
    )
    component_stats = city_components.groupBy("component").agg(
        F.min("city").alias("group_city"), count("*").alias("group_size")
    )
    return city_components.join(component_stats, "component").drop("component")


def alerts_first_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts in the archive with their triggering ratings."""
    return find_first_crossings(read_table(spark, data_dir, "rating_archive"))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert frequency in the archive under alternative thresholds."""
    return sweep_thresholds(
        count_ratings_per_minute(read_table(spark, data_dir, "rating_archive"))
    )


def alert_delay_and_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse alert's delay and its shortfall against the window's final count."""
    return compute_alert_delays(
        count_updates(read_messages(spark, data_dir, "warehouse_rows"))
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alert episodes in the warehouse with their duration and peak."""
    return group_alert_episodes(
        alert_minutes(count_updates(read_messages(spark, data_dir, "warehouse_rows")))
    )


def co_alerting_city_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of cities whose alerts co-occur and can be handled together."""
    updates = count_updates(read_messages(spark, data_dir, "warehouse_rows"))
    return group_co_alerting_cities(alert_minutes(updates))
