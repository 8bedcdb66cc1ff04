"""City boundary validation and spatial joins of ratings to cities and zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    flatten,
    isnotnull,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from reelpulse.functions.geometry import bounds
from reelpulse.functions.ratings import is_known_city, normalize_city_name
from reelpulse.functions.strict_json import NAME, NUMBER
from reelpulse.functions.times import MINUTE, floor_time, utc_date
from reelpulse.operators.counts import deduplicate_ratings
from reelpulse.operators.coverage import ShapeIndex, label_or_unknown
from reelpulse.operators.feed import explode_feed_ratings, is_successful_poll
from reelpulse.operators.messages import RECORD_KEY, decode
from reelpulse.operators.scanlines import tag_approximately
from reelpulse.operators.shapes import cities, parse_zones
from reelpulse.operators.simplify import simplify_shapes
from reelpulse.session import new_run_folder
from reelpulse.sources.boundaries import BoundaryStore
from reelpulse.sources.tables import read_messages, read_table

# There are many zones and each covers few ratings, so a finer index would cost more than it saves.
_ZONE_INDEX_RESOLUTION = 0.25


def load_cities(city_shapes: DataFrame, store: BoundaryStore) -> DataFrame:
    """Store usable boundaries and their ranks for the tagging jobs, and summarize all boundaries."""
    store.load(city_shapes)
    shapes = store.shapes()
    is_usable = isnotnull("polygons")
    rings = flatten("polygons")
    with_positions = shapes.withColumn("positions", flatten(rings))
    with_bounds = with_positions.withColumn("box", bounds("positions"))
    return with_bounds.select(
        "city_rank",
        "city",
        is_usable.alias("usable"),
        array_size("polygons").alias("polygons"),
        (array_size(rings) - array_size("polygons")).alias("holes"),
        (array_size("positions") - array_size(rings)).alias("edges"),
        "box.*",
    )


def count_overlap_conflicts(archive: DataFrame, city_shapes: DataFrame) -> DataFrame:
    """Count ratings per pair of assigned city (``winner``) and other covering city (``loser``)."""
    index = ShapeIndex(cities(city_shapes))
    points = archive.select("rating_id", "longitude", "latitude")
    first_matches = index.with_first_cover(points).toDF(
        *points.columns, "first", "winner"
    )
    # Deduplicate last so that only the few ratings in overlapping cities are shuffled.
    return (
        index.all_covers(first_matches)
        .filter(col("rank") > col("first"))
        .groupBy("winner", col("label").alias("loser"))
        .agg(count_distinct("rating_id").alias("ratings"))
    )


def audit_city_tags(records: DataFrame, city_shapes: DataFrame) -> DataFrame:
    """Count raw records by covering ``city`` and the result of validating their city tag.

    The ``finding`` is 'right' for an exact match, 'missing' if the tag is null or blank, 'misspelt'
    if it differs only in case or spaces, 'swapped' if it matches the point with longitude and
    latitude swapped, and 'wrong' otherwise.
    """
    index = ShapeIndex(cities(city_shapes))
    ratings = decode(records, {"longitude": NUMBER, "latitude": NUMBER, "city": NAME})
    # Keep the record key so that a shuffle join can split skewed points with very many ratings.
    points = ratings.filter("readable").select(
        *RECORD_KEY, "longitude", "latitude", col("city").alias("tag")
    )
    swapped_points = index.tag(points).withColumns(
        {"longitude": col("latitude"), "latitude": col("longitude")}
    )
    tag = col("tag")
    finding = (
        when(tag == col("city"), "right")
        .when(tag.isNull() | (trim(tag) == ""), "missing")
        .when(normalize_city_name(tag) == normalize_city_name(), "misspelt")
        .when((tag == col("if_swapped")) & is_known_city(tag), "swapped")
        .otherwise("wrong")
    )
    findings = index.tag(swapped_points, "if_swapped").groupBy(
        "city", finding.alias("finding")
    )
    return findings.agg(count("*").alias("records"))


def match_first_zones(archive: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """Match each rating to the covering zone with the lowest id."""
    points = archive.select("rating_id", "longitude", "latitude")
    first_matches = ShapeIndex(
        parse_zones(zone_shapes), _ZONE_INDEX_RESOLUTION
    ).first_covers(points, "rating_id")
    return (
        deduplicate_ratings(archive)
        .join(first_matches, "rating_id", "left")
        .select(
            "rating_id",
            col("rank").alias("zone_id"),
            label_or_unknown().alias("zone_name"),
        )
    )


def compute_daily_zone_rates(archive: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """Compute the rating count and peak minute (earliest on ties) per zone and date."""
    points = archive.filter(isnotnull("ingest_ts")).select(
        "rating_id",
        "longitude",
        "latitude",
        floor_time("ingest_ts", MINUTE).alias("minute"),
    )
    zone_matches = ShapeIndex(
        parse_zones(zone_shapes), _ZONE_INDEX_RESOLUTION
    ).all_covers(points, distinct=True)
    minute_counts = zone_matches.groupBy(col("rank").alias("zone_id"), "minute").count()
    return minute_counts.groupBy(
        "zone_id", utc_date("minute").alias("rating_date")
    ).agg(
        F.sum("count").alias("ratings"),
        F.max("count").alias("peak_per_minute"),
        min_by("minute", struct(-col("count"), "minute")).alias("peak_start"),
    )


def city_shapes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city boundaries and report which are usable, with their size and bounding box."""
    store = BoundaryStore(spark, new_run_folder(spark, "boundaries"))
    return load_cities(read_table(spark, data_dir, "city_shapes"), store)


def shapes_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the city and zone boundaries to the accuracy required for tagging.

    Both shape tables are written to a folder that the tagging jobs can read directly.
    """
    output_dir = new_run_folder(spark, "thinned-shapes")
    results = []
    for kind, id_col in (("city", "city_rank"), ("zone", "zone_id")):
        shapes = read_table(spark, data_dir, f"{kind}_shapes")
        path = f"{output_dir}/{kind}_shapes.parquet"
        simplified = simplify_shapes(shapes, *shapes.columns[:2])
        simplified.write.parquet(path)
        results.append(
            spark.read.schema(simplified.schema)
            .parquet(path)
            .select(
                lit(kind).alias("kind"),
                col(id_col).alias("shape_id"),
                *simplified.columns[2:],
            )
        )
    return DataFrame.union(*results)


def city_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived ratings in overlapping cities whose assignment depends only on match order."""
    return count_overlap_conflicts(
        read_table(spark, data_dir, "rating_archive"),
        read_table(spark, data_dir, "city_shapes"),
    )


def raw_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many ratings on the raw topic are counted under an incorrect city name."""
    records = read_messages(spark, data_dir, "raw_records")
    return audit_city_tags(records, read_table(spark, data_dir, "city_shapes"))


def city_tag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each polled rating with its city, to within the accuracy of the boundaries."""
    polls = read_messages(spark, data_dir, "feed_polls").filter(is_successful_poll())
    points = explode_feed_ratings(polls, "longitude", "latitude")
    tagged = tag_approximately(
        points, cities(read_table(spark, data_dir, "city_shapes"))
    )
    # Deduplicate polls last to avoid shuffling their large response bodies.
    return tagged.select("poll_id", "element_no", "city").distinct()


def zone_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first matching zone for each archived rating."""
    return match_first_zones(
        read_table(spark, data_dir, "rating_archive"),
        read_table(spark, data_dir, "zone_shapes"),
    )


def zone_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily totals and peaks per zone, counting a rating in every zone that covers it."""
    return compute_daily_zone_rates(
        read_table(spark, data_dir, "rating_archive"),
        read_table(spark, data_dir, "zone_shapes"),
    )
