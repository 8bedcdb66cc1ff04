"""Integer sets as 64-bit bitmap words, which shrink dense sets 64-fold before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    zip_with,
)

from reelpulse.functions.columns import ColumnOrName


def pack_bitmaps(
    df: DataFrame, keys: Sequence[ColumnOrName], value: Column
) -> DataFrame:
    """Pack each key's distinct values into rows of ``word`` (``value // 64``) and ``bits``."""
    word_index = shiftright(value, 6).alias("word")
    return df.groupBy(*keys, word_index).agg(bit_or(_bit_mask(value)).alias("bits"))


def holds(value: Column) -> Column:
    """Test whether a bitmap row contains the value. In a join, ``word`` is the equi-join key."""
    has_bit = col("bits").bitwiseAND(_bit_mask(value)) != 0
    return (col("word") == shiftright(value, 6)) & has_bit


def extract_bit_runs() -> Column:
    """Return the runs of consecutive values in a bitmap row as ``(first, last)`` structs."""
    bits, base = col("bits"), shiftleft("word", 6)

    def get_bit_positions(exclude_mask: Column) -> Column:
        masked = bits.bitwiseAND(bitwise_not(exclude_mask))
        return F.filter(
            sequence(lit(0), lit(63)), lambda pos: bit_get(masked, pos) == 1
        )

    def build_run(first: Column | int, last: Column | int) -> Column:
        return struct((base + first).alias("first"), (base + last).alias("last"))

    starts = get_bit_positions(shiftleft(bits, 1))
    ends = get_bit_positions(shiftrightunsigned(bits, 1))
    return when(bits == -1, array(build_run(0, 63))).otherwise(
        zip_with(starts, ends, build_run)
    )


def _bit_mask(value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
