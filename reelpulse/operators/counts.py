"""Base rating counts used by most reports, computed from the archive or from count messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, isnotnull

from reelpulse.functions.columns import ColumnOrName
from reelpulse.functions.ratings import is_known_city
from reelpulse.functions.times import MINUTE, floor_time
from reelpulse.operators import bitmaps
from reelpulse.operators.messages import SEND_ORDER, WINDOW_KEY, count_updates
from reelpulse.operators.ordered import get_latest_by_key


def deduplicate_ratings(archive: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``rating_id`` and ``columns`` once per rating. Rows sharing an ID are duplicates."""
    return archive.select("rating_id", *columns).distinct()


def count_ratings(
    archive: DataFrame, *keys: ColumnOrName, name: str = "ratings"
) -> DataFrame:
    """Return the exact count of distinct ratings per group.

    IDs are shuffled as bitmap words. Larger groups pack more IDs into each word, and a group's
    words are distributed across all tasks.
    """
    packed = bitmaps.pack_bitmaps(archive, keys, col("rating_id"))
    return packed.groupBy(*packed.columns[: len(keys)]).agg(
        F.sum(bit_count("bits")).alias(name)
    )


def filter_city_ratings(archive: DataFrame) -> DataFrame:
    """Keep the archived ratings that have an ingest timestamp and a known city."""
    return archive.filter(isnotnull("ingest_ts") & is_known_city())


def count_ratings_per_minute(archive: DataFrame) -> DataFrame:
    """Compute ``ratings_per_minute`` per known ``city`` and ``window_start`` in the archive."""
    minute = floor_time("ingest_ts", MINUTE).alias("window_start")
    return count_ratings(
        filter_city_ratings(archive), "city", minute, name="ratings_per_minute"
    )


def get_latest_counts(records: DataFrame) -> DataFrame:
    """Return the latest update for each city and window from count messages."""
    return get_latest_by_key(count_updates(records), WINDOW_KEY, SEND_ORDER)
