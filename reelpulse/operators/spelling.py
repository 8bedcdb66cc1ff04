"""Fuzzy join on names within an edit distance of 1, without a cross join.

Two such names become equal after deleting at most one character from each, so candidate pairs are
found with an equi-join on these deletion variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)


def join_within_one_edit(
    queries: DataFrame, query_col: str, lookup: DataFrame, lookup_col: str
) -> DataFrame:
    """Join on names with a Levenshtein distance (``edits``) of 0 or 1. May return duplicates."""
    may_match = length(query_col) <= lookup.agg(F.max(length(lookup_col))).scalar() + 1
    return (
        queries.filter(may_match)
        .withColumn("variant", _explode_deletion_variants(col(query_col)))
        .join(
            lookup.withColumn(
                "variant", _explode_deletion_variants(col(lookup_col))
            ).hint("merge"),
            "variant",
        )
        .withColumn("edits", levenshtein(query_col, lookup_col, 1))
        .filter(col("edits") >= 0)
        .drop("variant")
    )


def _explode_deletion_variants(name: Column) -> Column:
    def hash_variant(delete_index: Column) -> Column:
        return xxhash64(
            concat(left(name, delete_index), substr(name, delete_index + 2))
        )

    return explode(
        array_distinct(transform(sequence(lit(0), length(name)), hash_variant))
    )
