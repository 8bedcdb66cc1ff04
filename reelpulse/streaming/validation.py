"""Validate raw topic records and route them to a typed archive or a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.functions.columns import prevent_inlining
from reelpulse.functions.ratings import is_movie_id, is_valid_coordinate, score
from reelpulse.functions.strict_json import STRING, TEXT
from reelpulse.functions.times import parse_clock_text, utc_date
from reelpulse.operators.messages import RATING_FIELDS, RECORD_KEY, decode
from reelpulse.session import new_run_folder
from reelpulse.sources.batches import Batch, cached, for_each_batch
from reelpulse.sources.tables import stream_messages
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.runner import drain

_STRICT_FIELDS = {
    name: STRING if field_type is TEXT else field_type
    for name, field_type in RATING_FIELDS.items()
}
_RATING_COLUMNS = ("movie_id", "rating", "rated_at", "longitude", "latitude", "city")


def validate_ratings(records: DataFrame) -> DataFrame:
    """Decode raw records to typed columns and set ``verdict`` to the first failed rule, or 'ok'."""
    rules = {
        "unreadable": col("readable"),
        "no_time": isnotnull("msg_ts"),
        "bad_movie": is_movie_id(),
        "bad_rating": isnotnull("rating"),
        "bad_datetime": isnotnull("rated_at"),
        "bad_point": is_valid_coordinate(),
        "bad_city": col("city") != "",
    }
    violations = [
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    return (
        decode(records, _STRICT_FIELDS)
        .withColumn("rated_at", prevent_inlining(parse_clock_text("rated_at")))
        .withColumns({"rating": score(), "ingest_date": utc_date("msg_ts")})
        .withColumn("verdict", coalesce(*violations, lit("ok")))
    )


def validation_job(
    records: DataFrame, archive: VersionedTable, quarantine: VersionedTable
) -> DataStreamWriter:
    """Append valid ratings to ``archive`` and invalid records, in raw form, to ``quarantine``.

    Each table tracks its committed micro-batches, so a restart between the two writes causes no
    data loss or duplicates.
    """
    is_valid = col("verdict") == "ok"
    raw_columns = [
        when(~is_valid, col(name)).alias(name) for name in ("msg_key", "msg_value")
    ]
    validated = validate_ratings(records).select(
        *RECORD_KEY, "msg_ts", "verdict", *_RATING_COLUMNS, *raw_columns, "ingest_date"
    )

    def write_batch(df: DataFrame, batch: Batch) -> None:
        with cached(df):
            archive.append(
                df.filter(is_valid).drop("verdict", "msg_key", "msg_value"), batch
            )
            quarantine.append(df.filter(~is_valid).drop(*_RATING_COLUMNS), batch)

    return for_each_batch(validated, write_batch)


def raw_validate_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recorded raw topic and read each record's verdict from the output tables."""
    folder = new_run_folder(spark, "validation")
    archive = VersionedTable(spark, f"{folder}/archive", partition_by="ingest_date")
    quarantine = VersionedTable(spark, f"{folder}/quarantine")
    records = stream_messages(spark, data_dir, "raw_records")
    drain(spark, validation_job(records, archive, quarantine), f"{folder}/progress")
    columns = (*RECORD_KEY, "ingest_date")
    return (
        quarantine.read()
        .select(*columns, "verdict")
        .union(archive.read().select(*columns, lit("ok")))
    )
