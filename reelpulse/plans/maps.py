"""Spatial analysis of ratings, mainly those outside all city boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    struct,
    try_divide,
)

from reelpulse.defaults import UNKNOWN_CITY
from reelpulse.functions.columns import floor_div
from reelpulse.functions.ratings import is_valid_coordinate, score
from reelpulse.operators.components import with_component
from reelpulse.operators.counts import deduplicate_ratings
from reelpulse.operators.kmeans import (
    centres_column,
    init_centres,
    nearest_centre,
    refine_centres,
)
from reelpulse.operators.nearest import with_nearest_shape
from reelpulse.operators.shapes import cities
from reelpulse.session import checkpointed
from reelpulse.sources.tables import read_table

# Cell ids are assigned in column-major order, with this many ids reserved per grid column.
_CELL_COLUMN_STRIDE = 2**32


def get_unknown_city_points(archive: DataFrame) -> DataFrame:
    """Return the id and coordinates of each rating tagged ``UNKNOWN_CITY``."""
    return deduplicate_ratings(
        archive.filter(col("city") == UNKNOWN_CITY), "longitude", "latitude"
    )


def build_heatmap(
    archive: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Compute the rating count, unknown-city count and mean score per grid cell.

    Coarser grids are rolled up from the finest grid.
    """
    max_resolution = max(cells_per_degree)
    if any(max_resolution % resolution for resolution in cells_per_degree):
        raise ValueError(
            "the cells of every grid must be whole numbers of the finest cells"
        )
    ratings = deduplicate_ratings(
        archive.filter(is_valid_coordinate()),
        floor(col("longitude") * max_resolution).alias("x"),
        floor(col("latitude") * max_resolution).alias("y"),
        (col("city") == UNKNOWN_CITY).alias("unknown"),
        score().alias("score"),
    )
    finest_grid = ratings.groupBy("x", "y").agg(
        count("*").alias("ratings"),
        count_if("unknown").alias("unknown"),
        F.sum("score").alias("score_sum"),
        count("score").alias("scored"),
    )
    cell_structs = [
        struct(
            lit(resolution).alias("cells_per_degree"),
            floor_div(col("x"), max_resolution // resolution)
            .cast("int")
            .alias("cell_x"),
            floor_div(col("y"), max_resolution // resolution)
            .cast("int")
            .alias("cell_y"),
        )
        for resolution in cells_per_degree
    ]
    return (
        finest_grid.select("*", inline(array(*cell_structs)))
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(
            F.sum("ratings").alias("ratings"),
            F.sum("unknown").alias("unknown_ratings"),
            try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_rating"),
        )
    )


def find_nearest_cities(
    points: DataFrame, city_shapes: DataFrame, max_distance: float = 0.1
) -> DataFrame:
    """Find each rating's nearest city within ``max_distance`` degrees, if any."""
    return with_nearest_shape(points, cities(city_shapes), max_distance).select(
        "rating_id",
        col("label").alias("nearest_city"),
        col("distance").alias("distance_deg"),
    )


def find_hotspots(
    points: DataFrame,
    cells_per_degree: int = 32,
    min_points: int = 2,
    min_share_denominator: int = 20_000,
) -> DataFrame:
    """Find connected components of dense cells that share an edge or a corner.

    Each hotspot is identified by its minimum cell. A cell is dense if it has at least
    ``min_points`` points and at least ``1 / min_share_denominator`` of all points.
    """
    cells = points.groupBy(
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
    ).agg(
        count("*").alias("n"),
        F.sum("longitude").alias("lon"),
        F.sum("latitude").alias("lat"),
    )
    cells = checkpointed(
        cells.withColumn("cell", col("cell_x") * _CELL_COLUMN_STRIDE + col("cell_y"))
    )
    total_points = cells.agg(F.sum("n")).first()[0]
    dense_cells = cells.filter(
        (col("n") >= min_points)
        & (col("n") * min_share_denominator >= lit(total_points))
    )
    forward_neighbours = array(
        *(
            col("cell") + offset
            for offset in (
                1,
                _CELL_COLUMN_STRIDE - 1,
                _CELL_COLUMN_STRIDE,
                _CELL_COLUMN_STRIDE + 1,
            )
        )
    )
    edges = dense_cells.select(
        col("cell").alias("a"), explode(forward_neighbours).alias("b")
    ).join(dense_cells.select(col("cell").alias("b")), "b", "left_semi")
    return (
        with_component(dense_cells, "cell", edges)
        .groupBy("component")
        .agg(
            F.min(struct("cell_x", "cell_y")).alias("least"),
            count("*").alias("cells"),
            F.sum("n").alias("ratings"),
            (F.sum("lon") / F.sum("n")).alias("centre_lon"),
            (F.sum("lat") / F.sum("n")).alias("centre_lat"),
        )
        .select("least.*", "cells", "ratings", "centre_lon", "centre_lat")
    )


def cluster_regions(
    points: DataFrame, k: int = 20, init_cells_per_degree: int = 8
) -> DataFrame:
    """Cluster the points and return ``k`` centres, numbered west to east, with their point counts.

    The many early k-means iterations run on a grid aggregate whose size is bounded by the map
    extent. Only the last few iterations scan the individual points.
    """
    features = checkpointed(
        points.select(array("longitude", "latitude").alias("features"))
    )
    coords = [col("features")[axis] for axis in (0, 1)]
    weighted_cells = features.groupBy(
        *(floor(coord * init_cells_per_degree) for coord in coords)
    ).agg(array(*map(avg, coords)).alias("features"), count("*").alias("weight"))
    centres = refine_centres(features, init_centres(checkpointed(weighted_cells), k), k)
    cluster_id = nearest_centre(col("features"), centres).centre.alias("centre")
    centre_coords = centres_column(centres)[col("centre")]
    return (
        features.groupBy(cluster_id)
        .count()
        .select(
            (col("centre") + 1).alias("centre_no"),
            centre_coords[0].alias("centre_lon"),
            centre_coords[1].alias("centre_lat"),
            col("count").alias("ratings"),
        )
    )


def rating_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of archived ratings at three grid resolutions."""
    return build_heatmap(read_table(spark, data_dir, "rating_archive"))


def unknown_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nearest city within the search radius for each unknown-city rating."""
    points = get_unknown_city_points(read_table(spark, data_dir, "rating_archive"))
    return find_nearest_cities(points, read_table(spark, data_dir, "city_shapes"))


def unknown_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hotspots of unknown-city ratings, which indicate missing boundaries."""
    geolocated_ratings = read_table(spark, data_dir, "rating_archive").filter(
        is_valid_coordinate()
    )
    return find_hotspots(get_unknown_city_points(geolocated_ratings))


def unknown_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unknown-city ratings into regions for aggregation."""
    geolocated_ratings = read_table(spark, data_dir, "rating_archive").filter(
        is_valid_coordinate()
    )
    return cluster_regions(get_unknown_city_points(geolocated_ratings))
