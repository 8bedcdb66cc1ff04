"""Models of city rating activity: daily pattern clusters, hourly forecasts and alert prediction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    exp,
    explode,
    least,
    lit,
    log1p,
    nth_value,
    pmod,
    rint,
    sequence,
    transform,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
    zip_with,
)

from reelpulse.defaults import ALERT_THRESHOLD
from reelpulse.functions.columns import floor_div
from reelpulse.functions.times import (
    HOUR,
    MINUTE,
    shift_time,
    slot,
    slot_start,
    utc_hour,
)
from reelpulse.operators.counts import (
    filter_city_ratings,
    count_ratings,
    deduplicate_ratings,
)
from reelpulse.operators.holdout import HOLDOUT_DAYS, Holdout, hold_out_last_week
from reelpulse.operators.kmeans import init_centres, nearest_centre, refine_centres
from reelpulse.operators.ordered import with_bounded_windows
from reelpulse.session import checkpointed
from reelpulse.sources.tables import read_table

# Prior strengths: the rating count at which a city's pattern and the global one have equal weight.
_HOUR_PRIOR = 40.0
_WEEKDAY_PRIOR = 2000.0
_BURST_PRIOR = 5000.0


def cluster_hourly_profiles(
    archive: DataFrame, k: int = 4, min_ratings: int = 20
) -> DataFrame:
    """Cluster cities by the distribution of their ratings over the 24 hours of the day.

    Clusters are numbered in the order of their first city by name.
    """
    hourly_counts = count_ratings(
        filter_city_ratings(archive), "city", utc_hour("ingest_ts").alias("hour")
    )
    cities = hourly_counts.groupBy("city").agg(
        F.sum("ratings").alias("ratings"),
        _sum_by_index(col("hour"), 24, col("ratings")).alias("day"),
    )
    profiles = checkpointed(
        cities.where(col("ratings") >= min_ratings).withColumns(
            {
                "peak_hour": (array_position("day", array_max("day")) - 1).cast("int"),
                "features": transform("day", lambda count: count / col("ratings")),
                "weight": lit(1.0),
            }
        )
    )
    centres = refine_centres(profiles, init_centres(profiles, k), k, tolerance=1e-12)
    assigned = profiles.withColumn(
        "centre", nearest_centre(col("features"), centres).centre
    )
    first_cities = assigned.groupBy("centre").agg(F.min("city").alias("city")).collect()
    sorted_centre_ids = [
        row.centre for row in sorted(first_cities, key=lambda row: row.city)
    ]
    cluster_no = array_position(
        lit(sorted_centre_ids).cast("array<int>"), col("centre")
    ).cast("int")
    return assigned.select(
        "city", "ratings", "peak_hour", cluster_no.alias("cluster_no")
    )


def forecast_hourly_counts(archive: DataFrame) -> DataFrame:
    """Return each city's hourly ``forecast`` and ``actual`` counts for the holdout week.

    The forecast is a city's weekly volume times its weekday and hour-of-day shares. The shares are
    fitted on clipped counts so that a single burst is not mistaken for seasonality, and are shrunk
    towards the global pattern for cities with few ratings. The volume removed by clipping is
    redistributed over all hours. Burstiness varies by city, so a large city's adjustment follows
    its own removed volume.
    """
    ratings = filter_city_ratings(archive)
    holdout = hold_out_last_week(ratings)
    hourly_counts = checkpointed(
        count_ratings(ratings, "city", slot("ingest_ts", HOUR).alias("hour_no"))
    )
    is_training = holdout.is_training(slot_start("hour_no", HOUR))
    holdout_hours = sequence(
        lit(holdout.trial_day * 24), lit((holdout.trial_day + HOLDOUT_DAYS) * 24 - 1)
    )
    forecast = col("per_weekday")[_day_of_week()] * col("hour_shares")[_hour_of_day()]
    return (
        _fit_seasonal_profiles(hourly_counts.where(is_training), holdout)
        .withColumn("hour_no", explode(holdout_hours))
        .select("city", "hour_no", forecast.alias("forecast"))
        .join(hourly_counts.where(~is_training), ["city", "hour_no"], "left")
        .select(
            "city",
            slot_start("hour_no", HOUR).alias("hour_start"),
            zeroifnull("ratings").alias("actual"),
            "forecast",
        )
    )


def predict_next_minute_alerts(
    archive: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Predict the next-minute alert probability for holdout minutes at or below the threshold.

    Uses logistic regression on the counts for the minute, its final seconds and preceding minutes.
    """
    ratings = filter_city_ratings(archive)
    holdout = hold_out_last_week(ratings)
    examples = checkpointed(_build_warning_examples(ratings, threshold))
    label_in_training_period = holdout.is_training(shift_time("window_start", MINUTE))
    probability = _fit_alert_probability(examples.where(label_in_training_period))
    return examples.where(~holdout.is_training("window_start")).select(
        "city", "window_start", "alerts_next", probability.alias("probability")
    )


def city_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's cities by their hour-of-day rating activity."""
    return cluster_hourly_profiles(read_table(spark, data_dir, "rating_archive"))


def rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the archive's last week from the preceding weeks."""
    return forecast_hourly_counts(read_table(spark, data_dir, "rating_archive"))


def alert_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-minute alerts for the archive's last week, training on the preceding weeks."""
    return predict_next_minute_alerts(read_table(spark, data_dir, "rating_archive"))


def _hour_of_day() -> Column:
    return pmod("hour_no", lit(24)).cast("int")


def _day_of_week() -> Column:
    """Return the day of the week of ``hour_no``, where 0 is the weekday of the Unix epoch."""
    return pmod(floor_div(col("hour_no"), 24), lit(7)).cast("int")


def _sum_by_index(index: Column, length: int, value: Column) -> Column:
    """Aggregate ``value`` into an array of sums, one for each ``index`` below ``length``."""
    return array(*(F.sum(when(index == i, value).otherwise(0)) for i in range(length)))


def _fit_seasonal_profiles(hourly_counts: DataFrame, holdout: Holdout) -> DataFrame:
    """Fit each city's expected daily ratings (``per_weekday``) and intraday ``hour_shares``."""
    training_days = range(holdout.first_day, holdout.trial_day)
    # Clip each count at about twice the 80th percentile for its city and hour of day.
    by_count_desc = Window.partitionBy("city", _hour_of_day()).orderBy(desc("ratings"))
    unbounded_window = by_count_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    p80 = zeroifnull(
        nth_value("ratings", len(training_days) // 5 + 1).over(unbounded_window)
    )
    seasonal_counts = checkpointed(
        hourly_counts.withColumn("calm", least("ratings", 2 * p80 + 2))
        .groupBy("city", _hour_of_day().alias("hour"), _day_of_week().alias("weekday"))
        .agg(F.sum("ratings").alias("ratings"), F.sum("calm").alias("calm"))
    )
    global_counts = (
        seasonal_counts.groupBy("weekday", "hour")
        .sum("ratings", "calm")
        .toArrow()
        .to_pandas()
    )
    global_counts.columns = ["weekday", "hour", "ratings", "calm"]
    clipped_total = max(int(global_counts.calm.sum()), 1)

    def smooth_shares(dimension: str, length: int, prior: float) -> Column:
        global_shares = (
            global_counts.groupby(dimension)
            .calm.sum()
            .reindex(range(length), fill_value=0)
            / clipped_total
        )
        return zip_with(
            f"by_{dimension}",
            lit(global_shares.to_numpy()),
            lambda count, global_share: (count + prior * global_share)
            / (col("calm") + prior),
        )

    def estimate_daily_count(share: Column, num_dates: Column) -> Column:
        smoothed_raw_total = (
            col("ratings")
            + _BURST_PRIOR * int(global_counts.ratings.sum()) / clipped_total
        )
        volume = col("calm") * smoothed_raw_total / (col("calm") + _BURST_PRIOR)
        return volume * coalesce(
            try_divide(share, num_dates), lit(1 / max(len(training_days), 1))
        )

    dates_per_weekday = lit(
        [sum(day % 7 == weekday for day in training_days) for weekday in range(7)]
    )
    cities = seasonal_counts.groupBy("city").agg(
        F.sum("ratings").alias("ratings"),
        F.sum("calm").cast("double").alias("calm"),
        _sum_by_index(col("hour"), 24, col("calm")).alias("by_hour"),
        _sum_by_index(col("weekday"), 7, col("calm")).alias("by_weekday"),
    )
    per_weekday = zip_with(
        smooth_shares("weekday", 7, _WEEKDAY_PRIOR),
        dates_per_weekday,
        estimate_daily_count,
    )
    hour_shares = smooth_shares("hour", 24, _HOUR_PRIOR)
    return cities.select(
        "city", per_weekday.alias("per_weekday"), hour_shares.alias("hour_shares")
    )


def _build_warning_examples(ratings: DataFrame, threshold: int) -> DataFrame:
    """Build the label and ``features`` for each city's minutes at or below the threshold."""
    second = pmod(unix_seconds("ingest_ts"), lit(60))
    minute_counts = (
        deduplicate_ratings(ratings, "city", "ingest_ts")
        .groupBy("city", slot("ingest_ts", MINUTE).alias("minute_no"))
        .agg(
            F.count("*").alias("now"),
            count_if(second >= 30).alias("last_half"),
            count_if(second >= 50).alias("last_seconds"),
        )
    )

    def build_lead_lag_counts(window: WindowSpec) -> dict[str, Column]:
        frames = {"next": (1, 1), "previous": (-1, -1), "earlier": (-10, -2)}
        return {
            name: zeroifnull(F.sum("now").over(window.rangeBetween(*bounds)))
            for name, bounds in frames.items()
        }

    # Quantize the log counts so that most examples collapse into a few weighted training rows.
    feature_cols = ("now", "last_half", "last_seconds", "previous", "earlier")
    features = array(*(rint(log1p(name) * 8) / 8 for name in feature_cols))
    return (
        with_bounded_windows(
            minute_counts, ["city"], "minute_no", (10, 1), build_lead_lag_counts
        )
        .where(col("now") <= threshold)
        .select(
            "city",
            slot_start("minute_no", MINUTE).alias("window_start"),
            (col("next") > threshold).alias("alerts_next"),
            features.alias("features"),
        )
    )


def _fit_alert_probability(examples: DataFrame) -> Column:
    """Fit the probability of ``alerts_next`` and return it as an expression over ``features``."""
    label = col("alerts_next").cast("double").alias("label")
    weighted_examples = checkpointed(examples.groupBy("features", label).count())
    distinct_labels = weighted_examples.agg(collect_set("label")).first()[0]
    if len(distinct_labels) < 2:
        return lit(max(distinct_labels, default=0.0))
    regression = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-5)
    model = regression.fit(
        weighted_examples.withColumn("features", array_to_vector(col("features")))
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
