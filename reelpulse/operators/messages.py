"""Encode and decode rating messages (the raw topic) and count messages (the other two topics)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    struct,
    to_json,
)

from reelpulse.defaults import UNKNOWN_CITY
from reelpulse.functions.columns import ColumnOrName, prevent_inlining
from reelpulse.functions.geometry import finite_or_null
from reelpulse.functions.strict_json import (
    INTEGER,
    NAME,
    NUMBER,
    TEXT,
    FieldDecoders,
    decode_utf8,
    with_parsed_object,
)
from reelpulse.functions.times import format_utc_timestamp, parse_instant
from reelpulse.operators.ordered import get_latest_by_key

# JSON fields of a feed element, a rating message and a count message.
FEED_FIELDS = {
    "movieId": TEXT,
    "rating": TEXT,
    "datetime": TEXT,
    "longitude": NUMBER,
    "latitude": NUMBER,
}
RATING_FIELDS = FEED_FIELDS | {"city": TEXT}
COUNT_FIELDS = {
    "window_start": TEXT,
    "window_end": TEXT,
    "city": TEXT,
    "ratings_per_minute": INTEGER,
}
_COLUMN_NAMES = {"movieId": "movie_id", "datetime": "rated_at"}

# The unique key of a record, the sort key for send order, and the unique key of a count.
RECORD_KEY = ("msg_partition", "msg_offset")
SEND_ORDER = ("msg_ts", "msg_partition", "msg_offset")
WINDOW_KEY = ("city", "window_start")


def get_payload_columns(payload: Column, fields: FieldDecoders) -> list[Column]:
    """Return the fields of a decoded struct, aliased to their table column names."""
    return [payload[name].alias(_COLUMN_NAMES.get(name, name)) for name in fields]


def decode(records: DataFrame, fields: FieldDecoders) -> DataFrame:
    """Add a ``readable`` flag and a column per ``msg_value`` field (all null if parsing fails)."""
    payload = col("payload")
    return with_parsed_object(
        records, "payload", decode_utf8("msg_value"), fields
    ).select(
        *records.columns,
        payload.isNotNull().alias("readable"),
        *get_payload_columns(payload, fields),
    )


def with_city(records: DataFrame) -> DataFrame:
    """Add the ``city`` of rating messages; the other fields are validated but not converted."""
    return decode(records, {"city": RATING_FIELDS["city"]})


def mark_updates(records: DataFrame) -> DataFrame:
    """Decode count messages; ``is_update`` flags those with a city name, a window and a count.

    ``window_start`` is parsed to a timestamp. ``start_text`` and ``end_text`` keep the raw bounds.
    """
    counts = decode(records, COUNT_FIELDS | {"city": NAME})
    is_valid = (
        isnotnull("city") & isnotnull("window_start") & isnotnull("ratings_per_minute")
    )
    return (
        counts.withColumnsRenamed(
            {"window_start": "start_text", "window_end": "end_text"}
        )
        .withColumn("window_start", prevent_inlining(parse_instant("start_text")))
        .withColumn("is_update", is_valid)
    )


def count_updates(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the window key, count, send order and ``extra_cols`` of valid count messages."""
    updates = mark_updates(records).filter("is_update")
    return updates.select(*WINDOW_KEY, "ratings_per_minute", *SEND_ORDER, *extra_cols)


def window_key(start_col: str = "window_start") -> Column:
    """Build a count's ``msg_key``: ``city|start``, or just the start time if the city is null."""
    return concat_ws("|", "city", format_utc_timestamp(start_col)).alias("msg_key")


def serialize_message(*fields: ColumnOrName, fraction_digits: int = 3) -> Column:
    """Serialize ``fields`` to a compact JSON ``msg_value`` with UTC timestamps, omitting nulls."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{'S' * fraction_digits}XXX",
        "ignoreNullFields": "true",
    }
    return to_json(struct(*fields), options).alias("msg_value")


def serialize_rating() -> Column:
    """Serialize a decoded rating to ``msg_value``, omitting values that JSON cannot represent."""
    return serialize_message(
        col("movie_id").alias("movieId"),
        "rating",
        col("rated_at").alias("datetime"),
        finite_or_null("longitude").alias("longitude"),
        finite_or_null("latitude").alias("latitude"),
        coalesce("city", lit(UNKNOWN_CITY)).alias("city"),
    )


def get_latest_messages(records: DataFrame) -> DataFrame:
    """Return the latest ``msg_value`` for each ``msg_key``, both cast to strings."""
    latest = get_latest_by_key(
        records.select("msg_key", "msg_value", *SEND_ORDER), ["msg_key"], SEND_ORDER
    )
    return latest.select(col("msg_key").cast("string"), col("msg_value").cast("string"))
