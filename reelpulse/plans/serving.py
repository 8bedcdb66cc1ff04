"""Warehouse serving queries: the latest count for one city or for all cities.

"Latest" is determined by send time, so a query can return a late update to an old window.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    zeroifnull,
)

from reelpulse.functions.ratings import normalize_city_name
from reelpulse.functions.strict_json import SCALAR, TEXT
from reelpulse.functions.times import DAY, slot, slot_start
from reelpulse.operators.messages import decode
from reelpulse.operators.ordered import (
    before,
    get_latest_by_key,
    add_row_numbers,
    with_running_aggregates,
)
from reelpulse.operators.sizing import materialize_with_join_hint
from reelpulse.operators.spelling import join_within_one_edit
from reelpulse.session import checkpointed, new_run_folder
from reelpulse.sources.tables import read_messages, read_table
from reelpulse.sources.versioned import VersionedTable

# Ties on send time are broken by window, then by topic partition and offset.
RECENCY_ORDER = ("msg_ts", "window_start", "msg_partition", "msg_offset")
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}


def to_serving_rows(warehouse: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode warehouse rows, leaving scalars as unvalidated text and accepting quoted counts."""
    count_text = col("ratings_per_minute")
    count = when(count_text.rlike(r"\A[+-]?[0-9]+\z"), count_text.try_cast("bigint"))
    fields = {"city": SCALAR, "window_start": SCALAR, "ratings_per_minute": TEXT}
    return decode(warehouse, fields).select(
        "city", count.alias("ratings_per_minute"), *RECENCY_ORDER, *extra_cols
    )


def look_up_latest_count(warehouse: VersionedTable, city: str) -> DataFrame:
    """Return the city's latest count, or no rows. ``city`` is only compared as a literal value.

    Date partitions are scanned newest first, twice as many each time, until the city is found.
    """
    dates = warehouse.partitions()[::-1]
    chunks = (
        warehouse.read(partitions=dates[start:end])
        for start, end in _doubling_ranges(len(dates))
    )
    return _find_latest_count(
        (chunk.filter(col("msg_city") == city) for chunk in chunks), city
    )


def get_latest_for_city(warehouse: DataFrame, city: str) -> DataFrame:
    """Like :func:`look_up_latest_count`, but for a DataFrame with the ``warehouse_rows`` schema.

    Parquet predicate pushdown skips the older rows.
    """
    day_bounds = [zeroifnull(slot(agg_fn("msg_ts"), DAY)) for agg_fn in (F.min, F.max)]
    min_day, max_day = warehouse.agg(*day_bounds).first()
    # A matching message must contain the city name verbatim or an escape, so skip parsing the rest.
    msg_value = col("msg_value")
    msg_ts = col("msg_ts")
    candidates = warehouse.filter(msg_value.contains(city) | msg_value.contains("\\"))

    def get_lookback_start(days: int) -> Column:
        return slot_start(lit(max_day + 1 - days).cast("bigint"), DAY)

    chunks = (
        candidates.filter(
            (msg_ts >= get_lookback_start(end)) & (msg_ts < get_lookback_start(start))
        )
        for start, end in _doubling_ranges(max_day + 1 - min_day)
    )
    return _find_latest_count(chunks, city)


def get_city_document(warehouse: VersionedTable, city: str) -> str | None:
    """Return the result of :func:`look_up_latest_count` as JSON, or ``None`` if it is empty."""
    row = (
        look_up_latest_count(warehouse, city)
        .select(_city_count_json("window_start"))
        .first()
    )
    return row[0] if row else None


class Overview(NamedTuple):
    """The latest count for every city, numbered in name order with nulls first."""

    cities: DataFrame
    city_count: int

    @classmethod
    def of(cls, warehouse: DataFrame) -> "Overview":
        """Build an overview from warehouse rows."""
        cities, count = add_row_numbers(
            get_latest_by_key(to_serving_rows(warehouse), ["city"], RECENCY_ORDER),
            ["city"],
            "sort_no",
        )
        sort_no = col("sort_no").cast("int")
        city_count = lit(count).cast("bigint")
        columns = (
            sort_no,
            "city",
            "ratings_per_minute",
            "msg_ts",
            city_count.alias("city_count"),
        )
        return cls(cities.select(*columns), count)

    def write_document(self, folder: str) -> None:
        """Write the JSON document ``{"cities": [...], "count": n}``.

        Each city is written as one line, so no task builds the whole document. If the output spans
        multiple files, concatenate them in name order to get the document.
        """
        prefix = '{"cities":['
        suffix = f'],"count":{self.city_count}}}'
        if self.city_count:
            terminator = when(col("sort_no") == self.city_count, suffix).otherwise(",")
            lines = self.cities.select(
                concat_ws(
                    "",
                    when(col("sort_no") == 1, prefix),
                    _city_count_json(),
                    terminator,
                )
            )
        else:
            lines = self.cities.sparkSession.range(1).select(lit(prefix + suffix))
        lines.write.text(folder)


def answer_lookups_as_of(lookups: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the latest count loaded as of each lookup's request time, or status 404 if none.

    The as-of join uses a running aggregate over each city's distinct load and request timestamps,
    so a hot key causes neither a cross product of lookups and rows nor a straggler task.
    """
    requests = lookups.select(
        "lookup_id", "city", col("asked_at").alias("instant")
    ).distinct()
    loads = (
        to_serving_rows(warehouse, "synced_at")
        .groupBy("city", col("synced_at").alias("instant"))
        .agg(F.max(struct(*RECENCY_ORDER, "ratings_per_minute")).alias("loaded"))
    )
    events = (
        loads.unionByName(requests.select("city", "instant"), allowMissingColumns=True)
        .groupBy("city", "instant")
        .agg(F.max("loaded").alias("loaded"))
    )
    timeline = with_running_aggregates(
        events, ["city"], ["instant"], stored=before(F.max, "loaded")
    ).select("city", "instant", greatest("stored", "loaded").alias("answer"))
    return requests.join(timeline, ["city", "instant"], "left").select(
        "lookup_id",
        when(isnull("answer"), 404).otherwise(200).alias("status"),
        "answer.msg_ts",
        "answer.window_start",
        "answer.ratings_per_minute",
    )


def count_misses_by_cause(lookups: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count lookup misses by requested ``city`` and ``cause``.

    The cause is 'too_early' if the name was first loaded after the lookup, 'misspelt' if a stored
    name is within edit distance 1 ignoring case and surrounding whitespace, and 'no_such_city'
    otherwise. ``suggestion`` is the closest such name, with ties broken by earliest load time.
    """
    loads_by_city = decode(warehouse, {"city": SCALAR}).groupBy("city")
    known_cities = loads_by_city.agg(F.min("synced_at").alias("known_since"))
    known_cities = materialize_with_join_hint(
        known_cities, 64 + 2 * octet_length("city")
    )
    was_loaded = isnotnull("known_since")
    misses = checkpointed(
        lookups.join(known_cities, "city", "left")
        .filter(~was_loaded | (col("asked_at") < col("known_since")))
        .groupBy("city", "known_since")
        .agg(count_distinct("lookup_id").alias("lookups"))
        .withColumn("asked", when(~was_loaded, normalize_city_name()))
    )
    fuzzy_matches = join_within_one_edit(
        misses.select("asked").distinct(),
        "asked",
        known_cities.withColumn("stored", normalize_city_name()),
        "stored",
    )
    best_match = F.min(struct("edits", "known_since", "city")).city.alias("suggestion")
    misses = misses.join(
        fuzzy_matches.groupBy("asked").agg(best_match), "asked", "left"
    )
    cause = when(was_loaded, "too_early").when(isnotnull("suggestion"), "misspelt")
    return misses.select(
        "city", cause.otherwise("no_such_city").alias("cause"), "suggestion", "lookups"
    )


def latest_rate_for_city(
    spark: SparkSession, data_dir: str, city: str = "Velomund"
) -> DataFrame:
    """Return the latest count for one city."""
    return get_latest_for_city(read_table(spark, data_dir, "warehouse_rows"), city)


def latest_rates_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count for every city and write the result as a JSON document."""
    overview = Overview.of(read_messages(spark, data_dir, "warehouse_rows"))
    overview.write_document(new_run_folder(spark, "overview"))
    return overview.cities


def city_lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each logged lookup's response from the warehouse state at request time."""
    lookups = read_table(spark, data_dir, "city_lookups")
    return answer_lookups_as_of(
        lookups, read_messages(spark, data_dir, "warehouse_rows")
    )


def city_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify logged lookup misses by cause and suggest spelling corrections."""
    lookups = read_table(spark, data_dir, "city_lookups")
    return count_misses_by_cause(
        lookups, read_messages(spark, data_dir, "warehouse_rows")
    )


def _doubling_ranges(count: int) -> list[tuple[int, int]]:
    """Return one or more half-open ranges of size 1, 2, 4, ... that cover ``count`` items."""
    return [(2**n - 1, 2 ** (n + 1) - 1) for n in range(max(1, count.bit_length()))]


def _find_latest_count(
    chunks_newest_first: Iterable[DataFrame], city: str
) -> DataFrame:
    for chunk in chunks_newest_first:
        counts = to_serving_rows(chunk).filter(col("city") == city)
        if not counts.isEmpty():
            break
    latest = counts.orderBy(*map(desc, RECENCY_ORDER)).limit(1)
    return latest.select("city", "window_start", "ratings_per_minute", "msg_ts")


def _city_count_json(*extra_cols: str) -> Column:
    """Serialize a city's count as a JSON response object, with the send time as a string."""
    payload = struct(
        "city", *extra_cols, "ratings_per_minute", col("msg_ts").alias("timestamp")
    )
    return to_json(payload, _JSON_OPTIONS)
