"""Typed views of the topics and payload profiling to detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelpulse.functions.strict_json import explode_json_fields, decode_utf8
from reelpulse.functions.times import parse_instant
from reelpulse.operators.messages import COUNT_FIELDS, RATING_FIELDS, RECORD_KEY, decode
from reelpulse.sources.tables import read_messages


def decode_rating_records(records: DataFrame) -> DataFrame:
    """Decode raw records into typed rating columns, which are null if a record is not ``readable``."""
    with_ingest_ts = records.select(
        *RECORD_KEY, col("msg_ts").alias("ingest_ts"), "msg_value"
    )
    return decode(with_ingest_ts, RATING_FIELDS).drop("msg_value")


def decode_count_records(records: DataFrame) -> DataFrame:
    """Decode count records into typed columns, setting only the invalid fields to null."""
    return decode(records, COUNT_FIELDS).select(
        *RECORD_KEY,
        "msg_ts",
        parse_instant("window_start").alias("window_start"),
        parse_instant("window_end").alias("window_end"),
        "city",
        "ratings_per_minute",
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Compute the count and first and last seen times for each field name and JSON type.

    ``in_schema`` indicates whether the field is part of the rating schema.
    """
    return (
        explode_json_fields(records, decode_utf8("msg_value"))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*RATING_FIELDS))
    )


def raw_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw topic into typed ratings."""
    return decode_rating_records(read_messages(spark, data_dir, "raw_records"))


def aggregate_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the aggregates topic into typed counts."""
    return decode_count_records(read_messages(spark, data_dir, "aggregate_records"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw topic's fields and types to detect drift from the fixed schema."""
    return profile_payload_fields(read_messages(spark, data_dir, "raw_records"))
