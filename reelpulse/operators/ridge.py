"""Ridge regression with one additive effect per movie and per city.

Given the city effects, each movie's effect has a closed form in its own ratings. Substituting it
leaves one linear equation per city, and this system is solved by matrix-free conjugate gradients.
The solver works on *cells*: one row per ``movie_id`` and ``city``, with the rating count
(``ratings``) and the sum of the mean-centred ratings (``excess``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from reelpulse.session import checkpointed

_RELATIVE_RESIDUAL = 1e-12


def fit_city_effects(
    cells: DataFrame, penalty: float, max_steps: int = 200
) -> DataFrame:
    """Fit the ``effect`` of each ``city``; raise if the solver does not converge in ``max_steps``.

    The solver's vectors are columns with one row per city; only their inner products are collected.
    """
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    precond = col("ratings") + penalty
    products = (
        direction * matvec,
        residual**2 / precond,
        residual * matvec / precond,
        matvec**2 / precond,
    )
    state = checkpointed(
        _subtract_movie_effects(cells, col("excess"), penalty)
        .withColumnRenamed("net", "residual")
        .withColumns({"effect": lit(0.0), "direction": residual / precond})
    )
    threshold = None
    for _ in range(max_steps):
        cell_directions = cells.join(state.select("city", "direction"), "city")
        unpenalised_matvec = _subtract_movie_effects(
            cell_directions, col("ratings") * direction, penalty
        ).drop("ratings")
        state = checkpointed(
            state.join(unpenalised_matvec, "city")
            .withColumn("image", col("net") + penalty * direction)
            .drop("net")
        )
        curvature, residual_sq, cross_term, matvec_sq = state.agg(
            *map(zeroifnull, map(F.sum, products))
        ).first()
        threshold = (
            residual_sq * _RELATIVE_RESIDUAL**2 if threshold is None else threshold
        )
        if residual_sq <= threshold:
            return state.select("city", "ratings", "effect")
        alpha = residual_sq / curvature
        # Derive the next residual norm from this iteration's sums to save a pass over the cities.
        beta = max(
            0.0, 1 - (2 * alpha * cross_term - alpha**2 * matvec_sq) / residual_sq
        )
        state = state.withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual / precond + beta * direction)
    raise ArithmeticError(f"the city effects have not settled after {max_steps} steps")


def fit_movie_effects(
    cells: DataFrame, city_effects: DataFrame, penalty: float
) -> DataFrame:
    """Fit the ``effect`` of each ``movie_id``, given the city effects."""
    residual = col("excess") - col("ratings") * col("effect")
    return (
        cells.join(city_effects.select("city", "effect"), "city")
        .groupBy("movie_id")
        .agg(
            F.sum("ratings").alias("ratings"),
            (F.sum(residual) / (F.sum("ratings") + penalty)).alias("effect"),
        )
    )


def _subtract_movie_effects(
    cells: DataFrame, value: Column, penalty: float
) -> DataFrame:
    """Return each city's total ``ratings`` and ``net``, the sum of ``value`` less movie effects."""
    movie_effect = F.sum(value) / (F.sum("ratings") + penalty)
    movie_effects = cells.groupBy("movie_id").agg(movie_effect.alias("each"))
    return (
        cells.join(movie_effects, "movie_id")
        .groupBy("city")
        .agg(
            F.sum("ratings").alias("ratings"),
            F.sum(value - col("ratings") * col("each")).alias("net"),
        )
    )
