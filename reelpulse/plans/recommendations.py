"""Movie recommendations for cities, based on ratings from cities with similar preferences.

Implicit matrix factorization learns each city's latent factors from all its rated movies, and
cities are clustered on those factors. Each cluster ranks all movies, and a city is recommended the
top-ranked ones it has not rated. Cost scales with the number of rated (city, movie) pairs rather
than the cross product of cities and movies.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from reelpulse.functions.ratings import is_movie_id
from reelpulse.operators.counts import filter_city_ratings, count_ratings
from reelpulse.operators.holdout import hold_out_last_week
from reelpulse.operators.kmeans import init_centres, nearest_centre
from reelpulse.operators.ordered import before, with_running_aggregates, top
from reelpulse.session import checkpointed, get_fixed_partition_count
from reelpulse.sources.tables import read_table

# ALS rank (number of latent factors) and iteration count.
_TASTE_FACTORS, _PASSES = 8, 4
# Weight of a rating from a city in the same cluster, relative to any other rating.
_SIMILAR_WEIGHT = 4


def recommend_movies(
    ratings: DataFrame, top_n: int = 10, num_clusters: int = 8
) -> DataFrame:
    """Recommend to each city the top movies in ``ratings`` that it has not rated."""
    interactions = checkpointed(count_ratings(ratings, "city", "movie_id"))
    movie_counts = interactions.groupBy("movie_id").agg(
        F.sum("ratings").alias("ratings")
    )
    city_clusters = checkpointed(_cluster_cities_by_taste(interactions, num_clusters))
    # Only already rated movies are filtered out, so their count plus top_n candidates is enough.
    candidate_positions = sequence(lit(1), col("movies") + top_n)
    candidates = (
        city_clusters.select(
            "city", "taste", explode(candidate_positions).alias("position")
        )
        .join(
            _rank_movies_per_cluster(
                interactions, movie_counts, city_clusters, num_clusters
            ),
            ["taste", "position"],
        )
        .join(interactions, ["city", "movie_id"], "left_anti")
    )
    return top(candidates, ["city"], ["position"], top_n).select(
        "city", "place", "movie_id"
    )


def city_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies per city, holding out the archive's last week for evaluation."""
    ratings = filter_city_ratings(read_table(spark, data_dir, "rating_archive")).filter(
        is_movie_id()
    )
    return recommend_movies(ratings.filter(hold_out_last_week(ratings).is_training()))


def _cluster_cities_by_taste(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Return each city's cluster ID (``taste``) and number of rated movies (``movies``)."""
    cities = interactions.groupBy("city").agg(
        count("*").alias("movies"), F.sum("ratings").alias("weight")
    )
    if interactions.isEmpty():
        return cities.select("city", "movies", lit(0).alias("taste"))
    # The square root keeps one heavily rated movie from dominating a city's factors. Names with
    # a hash collision share their factors but remain distinct downstream.
    implicit_ratings = interactions.select(
        F.hash("city").alias("user"),
        F.hash("movie_id").alias("item"),
        sqrt("ratings").alias("rating"),
    )
    als = ALS(rank=_TASTE_FACTORS, maxIter=_PASSES, implicitPrefs=True, seed=0)
    factors = (
        als.setNumBlocks(get_fixed_partition_count(interactions.sparkSession))
        .fit(implicit_ratings)
        .userFactors
    )
    norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x**2))
    unit_vector = transform("features", lambda x: zeroifnull(try_divide(x, norm)))
    city_factors = cities.join(factors, F.hash("city") == col("id"))
    profiles = checkpointed(
        city_factors.select("city", "movies", "weight", unit_vector.alias("features"))
    )
    cluster_id = nearest_centre(
        col("features"), init_centres(profiles, num_clusters)
    ).centre
    return profiles.select("city", "movies", cluster_id.alias("taste"))


def _rank_movies_per_cluster(
    interactions: DataFrame,
    movie_counts: DataFrame,
    city_clusters: DataFrame,
    num_clusters: int,
) -> DataFrame:
    """Rank all movies per cluster by weighted rating count, with the highest at ``position`` 1."""
    global_scores = movie_counts.withColumn(
        "taste", explode(sequence(lit(0), lit(num_clusters - 1)))
    )
    cluster_boosts = interactions.join(city_clusters, "city").select(
        "movie_id", col("ratings") * (_SIMILAR_WEIGHT - 1), "taste"
    )
    grouped = global_scores.union(cluster_boosts).groupBy("taste", "movie_id")
    scored = grouped.agg((-F.sum("ratings")).alias("key"))
    ranked = with_running_aggregates(
        scored, ["taste"], ["key", "movie_id"], ahead=before(F.sum, lit(1))
    )
    return ranked.select(
        "taste", "movie_id", (zeroifnull("ahead") + 1).alias("position")
    )
