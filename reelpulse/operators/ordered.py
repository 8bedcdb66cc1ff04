"""Order-dependent operations that stay parallel when keys are skewed."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from reelpulse.functions.columns import (
    ColumnOrName,
    to_column,
    prevent_inlining,
    floor_div,
)
from reelpulse.session import checkpointed, get_fixed_partition_count

# Target number of blocks per task for running aggregates, and a hard limit on split points.
_BLOCKS_PER_TASK = 16
_MAX_SPLIT_POINTS = 2**17 - 1


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), using map-side aggregation."""
    return _select_extreme_rows(df, keys, order, F.max)


def earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order`` (nulls sort first)."""
    return _select_extreme_rows(df, keys, order, F.min)


def top(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``place``.

    Each task shuffles at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Sort, checkpoint and number the rows from 1, returning the result and its row count.

    Each sorted partition is numbered locally, then offset by the sizes of the preceding partitions.
    """
    sorted_df = checkpointed(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, 33).cast("int")
    local_index = col(output_col) % 2**33
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1)
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
    return sorted_df.withColumn(output_col, offset + local_index), sum(sizes.values())


class RunningAggregate(NamedTuple):
    """A minimum, maximum or sum of ``value`` over either the preceding or the following rows."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    direction: Callable[[ColumnOrName], Column]


def before(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> RunningAggregate:
    """Define an ``F.min``, ``F.max`` or ``F.sum`` over the key's preceding rows (null if none)."""
    return RunningAggregate(agg_func, value, asc)


def after(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> RunningAggregate:
    """Define an ``F.min``, ``F.max`` or ``F.sum`` over the key's following rows (null if none)."""
    return RunningAggregate(agg_func, value, desc)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, without sorting a whole key or traffic spike in one task.

    Rows are range-partitioned into similarly sized blocks and sorted only within each block. The
    contribution of a key's other blocks is computed from one summary row per block and prepended as
    a carry-in row. Rows that tie on ``order`` share a block, so pre-aggregate them if there can be
    many.
    """

    def build_preceding_window(
        partition_cols: Sequence[str], *sort_cols: Column
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_keys = [*keys, "_block"]
    values = {name: to_column(agg.value) for name, agg in aggregates.items()}
    detail_rows = _assign_blocks(checkpointed(df), keys, order).withColumns(values)
    block_summaries = (
        detail_rows.filter("_is_cut")
        .groupBy(*block_keys)
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
    )
    carry_in_cols = {"_leads": lit(True)}
    running_cols = {}
    for name, agg in aggregates.items():
        carry_in_cols[name] = agg.combine(name).over(
            build_preceding_window(keys, agg.direction("_block"))
        )
        running_cols[name] = agg.combine(name).over(
            build_preceding_window(
                block_keys, desc("_leads"), *map(agg.direction, order)
            )
        )
    return (
        detail_rows.unionByName(
            block_summaries.withColumns(carry_in_cols), allowMissingColumns=True
        )
        .withColumns(running_cols)
        .filter(isnull("_leads"))
        .select(*df.columns, *aggregates)
    )


def with_bounded_windows(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    reach: tuple[int, int],
    columns: Callable[[WindowSpec], dict[str, Column]],
    block_length: int = 4096,
) -> DataFrame:
    """Add window ``columns`` bounded by ``reach`` = (lookback, lookahead) on an integer position.

    Each key is partitioned into blocks, and rows near a boundary are replicated to the adjacent
    block, so the work per task does not depend on the length of a key's history.
    """
    lookback, lookahead = reach
    pos = col(position)
    blocks = sequence(
        floor_div(pos - lookahead, block_length),
        floor_div(pos + lookback, block_length),
    )
    return (
        df.withColumn("_block", explode(blocks))
        .withColumns(columns(Window.partitionBy(*keys, "_block").orderBy(position)))
        .filter(col("_block") == floor_div(pos, block_length))
        .drop("_block")
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_block``, non-decreasing by keys and order, and ``_is_cut`` for keys that span blocks.

    As in a sample sort, the split points are randomly sampled rows, so they follow the data
    distribution. Each row's block is found by binary search over the split points.
    """
    target_blocks = min(
        _BLOCKS_PER_TASK * get_fixed_partition_count(df.sparkSession),
        _MAX_SPLIT_POINTS // 2,
    )
    steps = [
        2**power for power in reversed(range((2 * target_blocks - 1).bit_length()))
    ]
    keyed = df.withColumn("_place", struct(*keys, *order))
    sampled = keyed.sample(target_blocks / max(df.count(), target_blocks), seed=0)
    split_points = sampled.limit(sum(steps)).agg(sort_array(collect_list("_place")))
    keyed = keyed.withColumns(
        {"_cuts": checkpointed(split_points).scalar(), "_block": lit(0)}
    )
    for step in steps:
        is_past_split = f"get(_cuts, _block + {step - 1}) <= _place"
        keyed = keyed.withColumn(
            "_block", expr(f"if({is_past_split}, _block + {step}, _block)")
        )
    is_split_key = " OR ".join(
        " AND ".join(
            ["true", *(f"get(_cuts, {split_index}).{key} <=> {key}" for key in keys)]
        )
        for split_index in ("_block - 1", "_block")
    )
    # Prevent predicate pushdown: the filter expression would triple in size at each search step.
    return keyed.select(
        *df.columns, "_block", prevent_inlining(expr(is_split_key)).alias("_is_cut")
    )


def _select_extreme_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)
