"""Exact Jaccard similarity join on each city's set of minutes, without comparing all pairs.

Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). With each city's minutes sorted by ascending frequency, the prefixes of
two similar cities must overlap. The most frequent minutes sort last and generate no candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unix_micros,
)

from reelpulse.functions.times import MINUTE, to_micros, slot
from reelpulse.operators.bitmaps import pack_bitmaps
from reelpulse.operators.skew import salted_join, broadcast_or_salted_join
from reelpulse.session import checkpointed


def find_similarity_edges(
    minutes: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return enough edges ``(a, b)`` to preserve the similarity graph's connected components.

    Cities are similar if they share at least ``min_shared`` values of ``window_start`` and have a
    Jaccard similarity of at least ``min_jaccard``. Cities with identical minutes are deduplicated
    before comparison. Those sharing a prefix minute are first compared with one representative, the
    hub. Cities that match the hub are connected through it and need no pairwise comparison, so a
    group of near-duplicates costs one comparison per city. ``minutes`` should be materialized.
    """

    def meets_thresholds(shared: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - shared
        meets_jaccard = (
            shared * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )
        return (shared >= min_shared) & meets_jaccard

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        overlaps = _add_shared_minute_counts(
            pairs.select("a", "b", *sizes).distinct(), deduped_minutes
        )
        return overlaps.filter(meets_thresholds(col("shared"), *sizes)).select("a", "b")

    identical_pairs = _link_identical_cities(minutes, min_shared)
    representatives = identical_pairs.filter("a = b").select(col("a").alias("city"))
    deduped_minutes = checkpointed(minutes.join(representatives, "city", "left_semi"))
    remaining = col("left")
    sizes = (col("size_a"), col("size_b"))
    in_shared_prefix = (col("cities") > 1) & meets_thresholds(
        remaining, col("size"), remaining
    )
    prefixes = (
        _add_prefix_filter_stats(deduped_minutes)
        .filter(in_shared_prefix)
        .select("window_start", "city", "size", "left")
    )
    prefixes_a = checkpointed(prefixes.toDF("window_start", "a", "size_a", "left_a"))
    hub = F.min(struct(col("size_a").alias("size_b"), col("a").alias("b"))).alias("hub")
    hubs = prefixes_a.groupBy("window_start").agg(hub).select("window_start", "hub.*")
    hub_pairs = broadcast_or_salted_join(
        prefixes_a, hubs, "window_start", 64 + octet_length("b")
    )
    hub_edges = checkpointed(verify_pairs(hub_pairs))
    flagged = hub_pairs.join(
        hub_edges.withColumn("settled", lit(True)), ["a", "b"], "left"
    )
    candidates = generate_candidate_pairs(
        checkpointed(
            flagged.select(*prefixes_a.columns, isnotnull("settled").alias("settled"))
        )
    )
    other_edges = verify_pairs(
        candidates.filter(meets_thresholds(least("left_a", "left_b"), *sizes))
    )
    return (
        identical_pairs.union(hub_edges).union(other_edges).filter(col("a") != col("b"))
    )


def generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return each minute's unique city pairs, excluding those where both are ``settled``.

    A salted join distributes skewed minutes across tasks.
    """
    unmatched_a = prefixes.filter(~col("settled")).drop("settled")
    prefixes_b = prefixes.toDF("window_start", "b", "size_b", "left_b", "settled")
    pairs = salted_join(
        unmatched_a, prefixes_b, ["window_start"], "inner", sample=unmatched_a
    )
    return pairs.filter(col("settled") | (col("a") < col("b")))


def _link_identical_cities(minutes: DataFrame, min_shared: int) -> DataFrame:
    """Map each city ``a`` to ``b``, the first city by name with an identical set of minutes.

    Cities with fewer than ``min_shared`` minutes cannot be linked and are dropped.
    """
    sorted_minutes = sort_array(collect_list(unix_micros("window_start")))
    cities = minutes.groupBy(col("city").alias("a")).agg(sorted_minutes.alias("listed"))
    digest = sha2(col("listed").cast("string"), 256).alias("digest")
    hashed = checkpointed(
        cities.filter(size("listed") >= min_shared).select("a", digest)
    )
    representatives = hashed.groupBy("digest").agg(F.min("a").alias("b"))
    return checkpointed(
        broadcast_or_salted_join(
            hashed, representatives, "digest", 128 + octet_length("b")
        ).drop("digest")
    )


def _add_shared_minute_counts(pairs: DataFrame, minutes: DataFrame) -> DataFrame:
    """Add the number of minutes ``shared`` by each pair by intersecting 64-bit bitmaps."""
    # Windows that are not aligned to the minute get separate bitmaps for each offset.
    phase = pmod(unix_micros("window_start"), lit(to_micros(MINUTE))).alias("phase")
    bitmaps = pack_bitmaps(minutes, ["city", phase], slot("window_start", MINUTE))
    return (
        pairs.join(bitmaps.toDF("a", "phase", "word", "bits_a"), "a")
        .join(bitmaps.toDF("b", "phase", "word", "bits_b"), ["b", "phase", "word"])
        .groupBy(*pairs.columns)
        .agg(F.sum(bit_count(col("bits_a").bitwiseAND(col("bits_b")))).alias("shared"))
    )


def _add_prefix_filter_stats(minutes: DataFrame) -> DataFrame:
    """Add the minute's frequency (``cities``), the city's set ``size`` and suffix length ``left``.

    A city has at most one row per minute, so window partitions are bounded by the time range
    regardless of traffic volume.
    """
    frequencies = minutes.groupBy("window_start").agg(count("*").alias("cities"))
    city_window = Window.partitionBy("city")
    frequency_window = city_window.orderBy(desc("cities"), "window_start")
    return broadcast_or_salted_join(
        minutes, frequencies, "window_start", lit(48)
    ).withColumns(
        {
            "size": count("*").over(city_window),
            "left": row_number().over(frequency_window).cast("long"),
        }
    )
