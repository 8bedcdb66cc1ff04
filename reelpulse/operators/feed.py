"""Parse rating feed responses into one row per rating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode_outer,
)

from reelpulse.functions.columns import prevent_inlining
from reelpulse.functions.strict_json import parse_text_array, parse_object_array
from reelpulse.operators.messages import FEED_FIELDS, get_payload_columns


def is_successful_poll() -> Column:
    """Return whether a poll received a response without an HTTP error."""
    return coalesce(col("http_status") < 400, lit(False))


def explode_feed_ratings(
    polls: DataFrame, *field_names: str, with_text: bool = False
) -> DataFrame:
    """Return one row per object in each ``response_body`` that is a complete JSON array.

    The body is replaced by ``element_no``, the object's array index, and the requested fields (all
    by default). ``with_text`` adds the whole object as compact JSON in ``element``.
    """
    elements = explode_feed_elements(polls, *field_names, with_text=with_text)
    return elements.filter("is_rating").drop("is_array", "is_rating")


def explode_feed_elements(
    polls: DataFrame, *field_names: str, with_text: bool = False
) -> DataFrame:
    """Like :func:`explode_feed_ratings`, but keep non-object elements and polls with no elements.

    ``is_array`` flags bodies that are complete arrays, and ``is_rating`` flags object elements.
    """
    fields = {name: FEED_FIELDS[name] for name in field_names or FEED_FIELDS}
    body = col("response_body")
    parsed_arrays = {"payload": parse_object_array(body, fields)}
    if with_text:
        parsed_arrays["element"] = parse_text_array(body)
    elements = arrays_zip(*(array.alias(name) for name, array in parsed_arrays.items()))
    passthrough_columns = polls.drop("response_body").columns
    payload = col("parts.payload")
    return (
        polls.select(*passthrough_columns, prevent_inlining(elements).alias("elements"))
        .select(
            *passthrough_columns,
            isnotnull("elements").alias("is_array"),
            posexplode_outer("elements").alias("element_no", "parts"),
        )
        .select(
            *passthrough_columns,
            "is_array",
            isnotnull(payload).alias("is_rating"),
            "element_no",
            *get_payload_columns(payload, fields),
            "parts.*",
        )
        .drop("payload")
    )
