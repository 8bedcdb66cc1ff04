"""Per-movie aggregations on the raw topic: scores, heavy hitters and top movies per alert."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.defaults import ALERT_THRESHOLD, ALLOWED_LATENESS
from reelpulse.functions.ratings import is_known_city, is_movie_id, score
from reelpulse.functions.strict_json import STRING
from reelpulse.functions.times import MINUTE, floor_time, to_micros
from reelpulse.operators.messages import WINDOW_KEY, decode
from reelpulse.operators.ordered import get_latest_by_key, top
from reelpulse.session import new_run_folder
from reelpulse.sources.batches import (
    Batch,
    cached,
    for_each_batch,
    require_no_batch_limit,
)
from reelpulse.sources.tables import stream_messages
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.counting import with_window_date, windows_table
from reelpulse.streaming.runner import drain

# With this many counters, a movie is undercounted by less than 0.1% of all ratings.
MAX_COUNTERS = 1000


def scores_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for :func:`movie_scores_job`."""
    return VersionedTable(spark, path, combine=_sum_by_movie)


def explanations_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for :func:`alert_movies_job`.

    A window's latest ranking is the one with the highest ``ratings_per_minute``.
    """
    return windows_table(
        spark,
        path,
        lambda rows: get_latest_by_key(
            rows, [*WINDOW_KEY, "place"], ["ratings_per_minute"]
        ),
    )


def movie_scores_job(records: DataFrame, scores: VersionedTable) -> DataStreamWriter:
    """Add each micro-batch to running totals per movie.

    Scores are multiples of 0.5, so their sums are exact.
    """
    ratings = decode(records, {"movieId": STRING, "rating": STRING}).filter(
        is_movie_id()
    )
    deltas = ratings.select(
        "movie_id",
        lit(1).alias("ratings"),
        score().isNotNull().cast("int").alias("scored"),
        score().alias("score_sum"),
        col("msg_ts").alias("last_ts"),
    )
    return for_each_batch(
        deltas, lambda rows, batch: scores.upsert(_sum_by_movie(rows), batch)
    )


def heavy_movies_job(
    records: DataFrame, summary: VersionedTable, counters: int = MAX_COUNTERS
) -> DataStreamWriter:
    """Maintain a Misra-Gries summary of the movies as one row with at most ``counters`` counts.

    Each micro-batch is merged into the summary, then the largest count that does not fit is
    subtracted from the others (Agarwal et al., "Mergeable summaries", 2012). ``max_error`` sums
    these decrements and stays below ``total_ratings / counters`` for any micro-batch boundaries.
    """

    def merge_batch(ratings: DataFrame, batch: Batch) -> None:
        # The row with a null movie_id holds the totals. No count exceeds it, so it sorts first.
        counts = ratings.rollup("movie_id").count().withColumn("max_error", lit(0))
        if summary.version():
            stored = summary.read()
            stored_counts = stored.select(inline("counts")).select(
                "movie_id", "ratings", lit(0)
            )
            stored_totals = stored.select(lit(None), "total_ratings", "max_error")
            counts = counts.union(stored_counts).union(stored_totals)
        entry = when(isnotnull("movie_id"), struct("ratings", "movie_id"))
        top_counts = (
            counts.groupBy("movie_id")
            .agg(F.sum("count").alias("ratings"), F.sum("max_error").alias("max_error"))
            .orderBy(desc("ratings"), "movie_id")
            .limit(counters + 2)
            .agg(
                zeroifnull(F.max("ratings")).alias("total_ratings"),
                zeroifnull(F.max("max_error")).alias("max_error"),
                sort_array(collect_list(entry), asc=False).alias("entries"),
            )
        )
        decrement = zeroifnull(get("entries", counters).ratings)
        decremented_counts = transform(
            F.filter("entries", lambda entry: entry.ratings > decrement),
            lambda entry: entry.withField("ratings", entry.ratings - decrement),
        )
        max_error = (col("max_error") + decrement).alias("max_error")
        merged = top_counts.select(
            "total_ratings", max_error, decremented_counts.alias("counts")
        )
        summary.overwrite(merged, batch)

    movies = (
        decode(records, {"movieId": STRING}).filter(is_movie_id()).select("movie_id")
    )
    return for_each_batch(movies, merge_batch)


def heavy_movies(summary: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the movies in a summary that may account for at least ``1 / one_in`` of all ratings.

    The result may include false positives but has no false negatives.
    """
    estimate = (col("ratings") + col("max_error")).alias("ratings_estimate")
    return (
        summary.select("*", inline("counts"))
        .select("movie_id", estimate, "total_ratings")
        .filter(col("ratings_estimate") * one_in >= col("total_ratings"))
    )


def alert_movies_job(
    records: DataFrame,
    explanations: VersionedTable,
    window_state: VersionedTable,
    threshold: int = ALERT_THRESHOLD,
    top_n: int = 3,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Maintain a windows table of the most rated movies per city and minute above the threshold.

    Ranking needs every movie in a window, but a streaming aggregation emits only changed rows.
    ``window_state`` therefore stores the counts for windows that still accept late records.
    """

    def process_batch(ratings: DataFrame, batch: Batch) -> None:
        if window_state.holds(batch):
            return
        if window_state.version():
            stored = window_state.read()
            ratings = ratings.filter(_is_open(stored, lateness)).unionByName(stored)
        counts = ratings.groupBy(*WINDOW_KEY, "movie_id").agg(
            F.sum("movie_ratings").alias("movie_ratings")
        )
        with cached(counts):
            explanations.upsert(_rank_top_movies(counts, threshold, top_n), batch)
            window_state.overwrite(counts.filter(_is_open(counts, lateness)), batch)
        window_state.purge()

    ratings = (
        decode(require_no_batch_limit(records), {"movieId": STRING, "city": STRING})
        .filter(isnotnull("msg_ts") & is_known_city())
        .select(
            "city",
            floor_time("msg_ts", MINUTE).alias("window_start"),
            when(is_movie_id(), col("movie_id")).alias("movie_id"),
            lit(1).alias("movie_ratings"),
        )
    )
    return for_each_batch(ratings, process_batch)


def movie_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean score after processing the recorded raw topic."""
    folder = new_run_folder(spark, "movie-scores")
    scores = scores_table(spark, f"{folder}/scores")
    records = stream_messages(spark, data_dir, "raw_records")
    drain(spark, movie_scores_job(records, scores), f"{folder}/progress")
    mean_rating = try_divide("score_sum", "scored").alias("mean_rating")
    return scores.read().select("movie_id", "ratings", "scored", mean_rating, "last_ts")


def heavy_movies_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with an estimated 0.5% or more of the ratings in the recorded raw topic."""
    folder = new_run_folder(spark, "heavy-movies")
    summary = VersionedTable(spark, f"{folder}/summary")
    records = stream_messages(spark, data_dir, "raw_records")
    drain(spark, heavy_movies_job(records, summary), f"{folder}/progress")
    return heavy_movies(summary.read())


def alert_top_movies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most rated movies per alerting city and minute in the recorded raw topic."""
    folder = new_run_folder(spark, "alert-movies")
    explanations = explanations_table(spark, f"{folder}/explanations")
    window_state = VersionedTable(spark, f"{folder}/open-minutes")
    records = stream_messages(spark, data_dir, "raw_records")
    drain(
        spark,
        alert_movies_job(records, explanations, window_state),
        f"{folder}/progress",
    )
    return explanations.read().drop("window_date")


def _sum_by_movie(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("ratings", "scored", "score_sum")]
    return rows.groupBy("movie_id").agg(*sums, F.max("last_ts").alias("last_ts"))


def _is_open(seen: DataFrame, lateness: timedelta) -> Column:
    """Check whether ``window_start`` is at most ``lateness`` before the latest one in ``seen``."""
    latest_start_micros = seen.agg(unix_micros(F.max("window_start"))).first()[0]
    if latest_start_micros is None:
        return lit(True)
    return unix_micros("window_start") >= latest_start_micros - to_micros(lateness)


def _rank_top_movies(counts: DataFrame, threshold: int, top_n: int) -> DataFrame:
    totals = counts.groupBy(*WINDOW_KEY).agg(
        F.sum("movie_ratings").alias("ratings_per_minute")
    )
    movies = counts.filter(isnotnull("movie_id")).join(
        totals.filter(col("ratings_per_minute") > threshold), list(WINDOW_KEY)
    )
    top_movies = top(movies, WINDOW_KEY, [desc("movie_ratings"), "movie_id"], top_n)
    return with_window_date(
        top_movies.select(
            *WINDOW_KEY, "place", "movie_id", "movie_ratings", "ratings_per_minute"
        )
    )
