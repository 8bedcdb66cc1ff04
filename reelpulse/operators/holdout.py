"""Time-based train/test split: models train on earlier data and are evaluated on the last week."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.times import DAY, slot

HOLDOUT_DAYS = 7


class Holdout(NamedTuple):
    """The first day of the data and the first day of the holdout week, in days since the epoch."""

    first_day: int
    trial_day: int

    def is_training(self, timestamp: Column | str = "ingest_ts") -> Column:
        """Return whether a timestamp falls before the holdout week."""
        return slot(timestamp, DAY) < self.trial_day


def hold_out_last_week(ratings: DataFrame) -> Holdout:
    """Hold out the seven UTC dates ending on the latest ``ingest_ts`` date."""
    first_day, last_day = ratings.agg(
        slot(F.min("ingest_ts"), DAY), slot(F.max("ingest_ts"), DAY)
    ).first()
    return (
        Holdout(0, 0)
        if last_day is None
        else Holdout(first_day, last_day + 1 - HOLDOUT_DAYS)
    )
