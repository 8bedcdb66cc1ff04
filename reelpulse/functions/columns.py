"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    get,
    lit,
    pmod,
    transform,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``condition``, otherwise null. Evaluates ``value`` once."""
    return get(F.filter(array(value), condition), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how ``body`` uses it."""
    return get(transform(array(value), body), 0)


def prevent_inlining(value: ColumnOrName) -> Column:
    """Wrap an expensive ``select`` expression so that downstream filters reuse its result.

    Predicate pushdown inlines ordinary expressions into every filter, which would parse a message
    once per condition. The optimizer never inlines the output of a generator.
    """
    return explode(array(value))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
