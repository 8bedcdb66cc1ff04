"""Validation rules for rating fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, trim, when

from reelpulse.defaults import ALERT_THRESHOLD, UNKNOWN_CITY
from reelpulse.functions.columns import ColumnOrName, to_column

# The ten allowed scores, formatted as they appear in the feed.
VALID_SCORES = ("0.5", "1.0", "1.5", "2.0", "2.5", "3.0", "3.5", "4.0", "4.5", "5.0")


def is_movie_id(text: ColumnOrName = "movie_id") -> Column:
    """Check whether a string consists of one or more ASCII digits."""
    return to_column(text).rlike(r"\A[0-9]+\z")


def score(text: ColumnOrName = "rating") -> Column:
    """Cast a rating to double; return null unless it exactly matches one of ``VALID_SCORES``."""
    return when(to_column(text).isin(*VALID_SCORES), to_column(text).try_cast("double"))


def is_valid_coordinate(
    lon: ColumnOrName = "longitude", lat: ColumnOrName = "latitude"
) -> Column:
    """Check whether longitude and latitude are both in range. NaN is invalid."""
    return to_column(lon).between(-180, 180) & to_column(lat).between(-90, 90)


def is_known_city(city: ColumnOrName = "city") -> Column:
    """Check whether a tag is a known city. A null tag returns null, so filters exclude it."""
    return to_column(city) != UNKNOWN_CITY


def normalize_city_name(city: ColumnOrName = "city") -> Column:
    """Trim and lowercase a city name."""
    return lower(trim(city))


def is_alert(threshold: int | Column = ALERT_THRESHOLD) -> Column:
    """Check whether ``ratings_per_minute`` exceeds the threshold for a known ``city``."""
    return (col("ratings_per_minute") > threshold) & is_known_city()
