"""K-means with a verified local optimum and no empty clusters."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    struct,
    transform,
)

Centres = list[list[float]]

# Spark's codegen supports unrolled distance expressions but not higher-order functions.
# Unrolling more terms than this generates too much code.
_MAX_CODEGEN_TERMS = 64


def init_centres(points: DataFrame, k: int, seed: int = 0) -> Centres:
    """Initialise up to ``k`` centres with k-means|| from ``features`` (an array) and ``weight``."""
    first_rows = points.select("features").limit(k + 1).collect()
    if len(first_rows) <= k or k == 1:
        return [row.features for row in first_rows[:k]]
    vectors = points.select(
        array_to_vector(col("features")).alias("features"), "weight"
    )
    model = KMeans(k=k, seed=seed, weightCol="weight").fit(vectors)
    return [centre.tolist() for centre in model.clusterCenters()]


def refine_centres(
    points: DataFrame, centres: Centres, k: int, tolerance: float = 0.005
) -> Centres:
    """Refine the centres with Lloyd's algorithm on all ``points`` and return them sorted.

    Stops when there are ``k`` non-empty clusters (or one per distinct point) and moving the centres
    to their means would give a relative cost reduction of at most ``tolerance``. Each iteration
    lowers the cost and collects one row per centre to the driver.
    """
    while centres:
        centres = sorted(centres)
        clusters = _compute_cluster_stats(points, centres)
        non_empty = [centres[cluster.centre] for cluster in clusters]
        outliers = sorted(
            (cluster.farthest for cluster in clusters if cluster.cost), reverse=True
        )
        new_centres = [outlier.features for outlier in outliers[: k - len(non_empty)]]
        gain = sum(
            cluster.points * np.dot(cluster.shift, cluster.shift)
            for cluster in clusters
        )
        if new_centres:
            centres = non_empty + new_centres
        elif gain > tolerance * sum(cluster.cost for cluster in clusters):
            centres = np.add(
                non_empty, [cluster.shift for cluster in clusters]
            ).tolist()
            if centres == non_empty:
                return non_empty
        else:
            return non_empty
    return []


def nearest_centre(features: Column, centres: Centres) -> Column:
    """Return the squared distance and index of the nearest centre as ``(cost, centre)``.

    Ties are broken by the lowest index.
    """
    axes = range(len(centres[0]) if centres else 0)

    def score_centre(centre: Column | list[float], index: Column) -> Column:
        cost = sum((F.pow(features[axis] - centre[axis], 2) for axis in axes), lit(0.0))
        return struct(cost.alias("cost"), index.alias("centre"))

    if 0 < len(centres) * len(axes) <= _MAX_CODEGEN_TERMS:
        return array_min(
            array(*(score_centre(c, lit(i)) for i, c in enumerate(centres)))
        )
    return array_min(transform(centres_column(centres), score_centre))


def centres_column(centres: Centres) -> Column:
    """Return the centres as a literal array of arrays."""
    return array(*(lit(np.array(centre)) for centre in centres)).cast(
        "array<array<double>>"
    )


def _compute_cluster_stats(points: DataFrame, centres: Centres) -> list[Row]:
    """Collect each non-empty cluster's size, cost, centre-to-mean shift and farthest point."""
    features = col("features")
    centre = centres_column(centres)[col("centre")]
    shift = [avg(features[axis] - centre[axis]) for axis in range(len(centres[0]))]
    clusters = (
        points.select("features", nearest_centre(features, centres).alias("nearest"))
        .select("features", "nearest.*")
        .groupBy("centre")
        .agg(
            count("*").alias("points"),
            F.sum("cost").alias("cost"),
            array(*shift).alias("shift"),
            F.max(struct("cost", "features")).alias("farthest"),
        )
    )
    return sorted(clusters.collect())
