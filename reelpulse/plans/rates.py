"""Reports on rating volume per city."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    struct,
    try_element_at,
    try_sum,
    when,
    zeroifnull,
)

from reelpulse.functions.columns import floor_div
from reelpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    shift_time,
    slot,
    utc_date,
    utc_hour,
    utc_weekday,
)
from reelpulse.operators.counts import (
    filter_city_ratings,
    count_ratings,
    get_latest_counts,
    count_ratings_per_minute,
)
from reelpulse.operators.ordered import with_bounded_windows, top
from reelpulse.session import checkpointed
from reelpulse.sources.tables import read_messages, read_table

_GRAINS = {"hour": HOUR, "day": DAY}


def roll_up_counts(minute_counts: DataFrame) -> DataFrame:
    """Roll up final minute counts by hour and day, per city and overall (null city)."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("window_start", duration).alias("period_start"),
        )
        for grain, duration in _GRAINS.items()
    ]
    period_cols = ["grain", "period_start"]
    return (
        minute_counts.select("*", inline(array(*periods)))
        .groupingSets([[*period_cols, "city"], period_cols], *period_cols, "city")
        .agg(
            try_sum("ratings_per_minute").alias("ratings"),
            F.count("*").alias("windows"),
            F.max("ratings_per_minute").alias("peak_per_minute"),
        )
    )


def compute_rate_percentiles(
    minute_counts: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each city's final minute counts."""
    percentiles = percentile_approx(
        "ratings_per_minute", [0.5, 0.9, 0.99], int(1 / rank_error)
    )
    return minute_counts.groupBy("city").agg(
        F.count("*").alias("windows"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def detect_spikes(
    minute_counts: DataFrame,
    baseline_minutes: int = 60,
    z_threshold: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Return the minutes whose z-score against the city's rolling baseline exceeds ``z_threshold``.

    The baseline covers the preceding ``baseline_minutes``, and minutes without ratings count as 0.
    The comparison uses integer arithmetic to avoid rounding errors.
    """
    count = col("ratings_per_minute")

    def build_baseline_sums(window: WindowSpec) -> dict:
        baseline = window.rangeBetween(-baseline_minutes, -1)
        decimal_count = count.cast("decimal(12, 0)")
        return {
            "total": F.sum(count).over(baseline),
            "squares": F.sum(decimal_count * decimal_count).over(baseline),
        }

    numbered = minute_counts.withColumn("minute_no", slot("window_start", MINUTE))
    with_baseline = with_bounded_windows(
        numbered, ["city"], "minute_no", (baseline_minutes, 0), build_baseline_sums
    )
    total = zeroifnull("total").cast("decimal(16, 0)")
    # The deviation from the mean is scaled by baseline_minutes, and the variance by its square.
    scaled_deviation = (count * baseline_minutes - total).cast("decimal(16, 0)")
    scaled_variance = zeroifnull("squares") * baseline_minutes - total * total
    is_spike = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
    )
    return with_baseline.filter((count >= min_count) & is_spike).select(
        "city",
        "window_start",
        "ratings_per_minute",
        (total.cast("double") / baseline_minutes).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_minutes).alias("baseline_sd"),
    )


def rank_busiest_cities(archive: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's top cities with their share of its ratings and their previous-hour rank.

    The previous rank is computed by counting higher-ranked cities, which avoids a full sort of
    each hour.
    """
    hour = floor_time("ingest_ts", HOUR).alias("hour_start")
    hourly_counts = checkpointed(
        count_ratings(filter_city_ratings(archive), hour, "city")
    )
    totals = hourly_counts.groupBy("hour_start").agg(F.sum("ratings").alias("total"))
    previous_counts = hourly_counts.select(
        shift_time("hour_start", HOUR), "city", "ratings"
    )
    top_cities = (
        top(hourly_counts, ["hour_start"], [desc("ratings"), "city"], top_n)
        .join(totals, "hour_start")
        .join(
            previous_counts.toDF("hour_start", "city", "had"),
            ["hour_start", "city"],
            "left",
        )
    )
    city_pairs = top_cities.join(
        previous_counts.toDF("hour_start", "rival", "rival_had"), "hour_start", "left"
    )
    ranked_at_or_above = struct(-col("rival_had"), "rival") <= struct(
        -col("had"), "city"
    )
    share = (col("ratings") / col("total")).alias("share")
    return city_pairs.groupBy("hour_start", "place", "city", "ratings", share).agg(
        F.sum(when(isnotnull("had") & ranked_at_or_above, 1))
        .cast("int")
        .alias("previous_place")
    )


def build_weekly_profile(minute_counts: DataFrame) -> DataFrame:
    """Aggregate each city's ratings for every hour of the week within the data's date range."""
    day = utc_date("window_start")
    weekday = col("weekday")
    date_range = minute_counts.agg(
        struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    first_occurrence = date_add(
        date_range.first, pmod(weekday - 1 - F.weekday(date_range.first), 7)
    )
    num_dates = floor_div(datediff(date_range.last, first_occurrence), 7) + 1
    hourly_stats = minute_counts.groupBy(
        "city",
        (utc_weekday("window_start") * 24 + utc_hour("window_start")).alias("slot"),
    ).agg(
        F.sum("ratings_per_minute").alias("ratings"),
        F.max("ratings_per_minute").alias("peak"),
    )
    entries = collect_list(struct("slot", struct("ratings", "peak")))
    profiles = hourly_stats.groupBy("city").agg(map_from_entries(entries).alias("week"))
    slot_stats = try_element_at("week", weekday * 24 + col("hour_of_day"))
    return (
        profiles.withColumn("weekday", explode(sequence(lit(1), lit(7))))
        .withColumn("dates", num_dates)
        .filter(col("dates") > 0)
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .select(
            "city",
            "weekday",
            "hour_of_day",
            zeroifnull(slot_stats.ratings).alias("ratings"),
            (zeroifnull(slot_stats.ratings) / (60 * col("dates"))).alias(
                "mean_per_minute"
            ),
            zeroifnull(slot_stats.peak).alias("peak_per_minute"),
        )
    )


def rate_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily totals from the warehouse, excluding superseded counts."""
    return roll_up_counts(
        get_latest_counts(read_messages(spark, data_dir, "warehouse_rows"))
    )


def rate_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of each city's minute counts to help set alert thresholds."""
    return compute_rate_percentiles(
        get_latest_counts(read_messages(spark, data_dir, "warehouse_rows"))
    )


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in archived minute counts relative to each city's preceding hour."""
    return detect_spikes(
        count_ratings_per_minute(read_table(spark, data_dir, "rating_archive"))
    )


def top_cities_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by rating count for each hour in the archive."""
    return rank_busiest_cities(read_table(spark, data_dir, "rating_archive"))


def city_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's weekly activity profile, including hours without ratings."""
    return build_weekly_profile(
        count_ratings_per_minute(read_table(spark, data_dir, "rating_archive"))
    )
