"""Reports on trending movies, distinct movie counts and adjusted mean scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    unix_date,
    zeroifnull,
)

from reelpulse.functions.ratings import is_movie_id, score
from reelpulse.functions.times import utc_date
from reelpulse.operators.counts import (
    filter_city_ratings,
    count_ratings,
    deduplicate_ratings,
)
from reelpulse.operators.ordered import top
from reelpulse.operators.ridge import fit_city_effects, fit_movie_effects
from reelpulse.session import checkpointed
from reelpulse.sources.tables import read_table

_DAYS_PER_WEEK = 7


def rank_trending_movies(
    archive: DataFrame, top_n: int = 10, min_ratings: int = 3
) -> DataFrame:
    """Return each date's top movies by ``lift`` over their mean daily rating count in the prior week.

    Add-one smoothing is applied to that mean so that a new movie does not get an infinite lift.
    """
    valid_ratings = archive.filter(isnotnull("ingest_ts") & is_movie_id())
    daily_counts = count_ratings(
        valid_ratings, utc_date("ingest_ts").alias("rating_date"), "movie_id"
    )
    date_window = Window.partitionBy("movie_id").orderBy(unix_date("rating_date"))
    prior_week_count = zeroifnull(
        F.sum("ratings").over(date_window.rangeBetween(-_DAYS_PER_WEEK, -1))
    )
    with_lift = (
        daily_counts.withColumn("prior_ratings", prior_week_count)
        .filter(col("ratings") >= min_ratings)
        .withColumn(
            "lift",
            _DAYS_PER_WEEK * col("ratings") / (col("prior_ratings") + _DAYS_PER_WEEK),
        )
    )
    ranked = top(
        with_lift, ["rating_date"], [desc("lift"), desc("ratings"), "movie_id"], top_n
    )
    return ranked.select(
        "rating_date", "place", "movie_id", "ratings", "prior_ratings", "lift"
    )


def estimate_distinct_movies(archive: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Estimate the number of distinct movies rated per city for each date and its trailing week.

    One HyperLogLog sketch is shuffled per city and date, and weekly estimates union the daily
    sketches. The default sketch size has a standard error of about 1%.
    """
    daily_sketches = (
        filter_city_ratings(archive)
        .filter(is_movie_id())
        .groupBy("city", utc_date("ingest_ts").alias("rating_date"))
        .agg(hll_sketch_agg("movie_id", lg_config_k).alias("sketch"))
    )
    date_window = Window.partitionBy("city").orderBy(unix_date("rating_date"))
    weekly_sketch = hll_union_agg("sketch").over(
        date_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    )
    return daily_sketches.select(
        "city",
        "rating_date",
        hll_sketch_estimate("sketch").alias("day_movies"),
        hll_sketch_estimate(weekly_sketch).alias("week_movies"),
    )


def compute_adjusted_means(archive: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute mean scores per movie adjusted for city effects, and per city for movie effects.

    ``penalty`` is the L2 regularization strength, which shrinks estimates with few ratings towards
    the global mean.
    """
    valid_ratings = archive.filter(
        isnotnull("city") & is_movie_id() & score().isNotNull()
    )
    movie_city_totals = checkpointed(
        deduplicate_ratings(valid_ratings, "movie_id", "city", score().alias("score"))
        .groupBy("movie_id", "city")
        .agg(count("*").alias("ratings"), F.sum("score").alias("scores"))
    )
    global_mean = lit(
        movie_city_totals.agg(F.sum("scores") / F.sum("ratings")).first()[0]
    ).cast("double")
    residuals = movie_city_totals.withColumn(
        "excess", col("scores") - col("ratings") * global_mean
    )
    city_effects = fit_city_effects(residuals, penalty)
    movie_effects = fit_movie_effects(residuals, city_effects, penalty)
    adjusted_mean = global_mean + col("effect")
    return (
        movie_effects.select(lit("movie"), "movie_id", "ratings", adjusted_mean)
        .union(city_effects.select(lit("city"), "city", "ratings", adjusted_mean))
        .toDF("kind", "subject", "ratings", "adjusted_mean")
    )


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten trending movies for each date in the archive."""
    return rank_trending_movies(read_table(spark, data_dir, "rating_archive"))


def distinct_movies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct movie counts per city in the archive, by date and trailing week."""
    return estimate_distinct_movies(read_table(spark, data_dir, "rating_archive"))


def rating_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report adjusted mean scores that separate movie quality from city rating bias."""
    return compute_adjusted_means(read_table(spark, data_dir, "rating_archive"))
