"""Kafka-backed topics. The session requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.sources.batches import Batch
from reelpulse.sources.topics import (
    FolderTopic,
    Topic,
    get_header,
    headers,
    to_message_columns,
)

_BROKER_CONF_PREFIX = "spark.reelpulse.broker."
# Spark's Kafka sink timestamps records at send time, so a message with an explicit timestamp
# stores it in this header, in microseconds since the epoch.
_TIME_HEADER = "record_time"


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings, using TLS with hostname verification and SASL PLAIN.

    ``options`` extends or overrides the connector options, for example ``maxOffsetsPerTrigger``
    to limit micro-batch size or ``minPartitions`` to split a hot partition across tasks.
    ``topics`` maps logical topic names to broker topic names where they differ.
    """

    servers: str
    username: str
    password: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    topics: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Broker | None":
        """The broker in the settings ``spark.reelpulse.broker.*``, if there are any.

        They are ``servers``, ``username``, ``password``, ``option.<name>`` and ``topic.<name>``.
        """
        settings = _options_with_prefix(spark.conf.getAll, _BROKER_CONF_PREFIX)
        if not settings:
            return None
        connection_args = [
            spark.conf.get(_BROKER_CONF_PREFIX + name)
            for name in ("servers", "username", "password")
        ]
        return cls(
            *connection_args,
            _options_with_prefix(settings, "option."),
            _options_with_prefix(settings, "topic."),
        )

    def connection(self) -> dict[str, str]:
        """Return the connection options shared by readers and writers."""
        jaas_config = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required"
            f" username={_quote(self.username)} password={_quote(self.password)};"
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.ssl.endpoint.identification.algorithm": "https",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": jaas_config,
            **self.options,
        }


class KafkaTopic:
    """A Kafka topic with at-least-once delivery: a retried task may write duplicate messages."""

    FORMAT = "kafka"

    def __init__(self, spark: SparkSession, broker: Broker, name: str):
        self._spark = spark
        subscription = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        self._reading = subscription | broker.connection()
        self._writing = {"topic": name} | broker.connection()

    def read(self) -> DataFrame:
        """Read all available records as a batch."""
        return _records(self._spark.read.load(format=self.FORMAT, **self._reading))

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""
        return _records(
            self._spark.readStream.load(format=self.FORMAT, **self._reading)
        )

    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        """Append messages. Not idempotent: the broker cannot detect a replayed ``batch``."""
        _to_kafka_records(messages_df).write.save(
            format=self.FORMAT, mode="append", **self._writing
        )

    def sink(self, messages_df: DataFrame, output_mode: str) -> DataStreamWriter:
        """Return a stream writer that appends the messages emitted in ``output_mode``."""
        writer = _to_kafka_records(messages_df).writeStream.outputMode(output_mode)
        return writer.format(self.FORMAT).options(**self._writing)


def open_topic(
    spark: SparkSession, name: str, folder: str, broker: Broker | None
) -> Topic:
    """Open the named topic on ``broker``, or as a subfolder of ``folder`` if there is no broker."""
    if broker is None:
        return FolderTopic(spark, f"{folder}/{name}")
    return KafkaTopic(spark, broker, broker.topics.get(name, name))


def _options_with_prefix(settings: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): settings[key]
        for key in settings
        if key.startswith(prefix)
    }


def _records(kafka_df: DataFrame) -> DataFrame:
    header_ts = timestamp_micros(get_header(_TIME_HEADER).try_cast("long"))
    has_time_header = array_contains("msg_headers.key", _TIME_HEADER)
    return kafka_df.withColumnRenamed("headers", "msg_headers").select(
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        when(has_time_header, header_ts).otherwise(col("timestamp")).alias("msg_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "msg_headers",
    )


def _to_kafka_records(messages_df: DataFrame) -> DataFrame:
    key, value, msg_headers = to_message_columns(messages_df)
    if "msg_ts" in messages_df.columns:
        time_header = headers(**{_TIME_HEADER: unix_micros("msg_ts")})
        msg_headers = concat(time_header, coalesce(msg_headers, headers()))
    return messages_df.select(
        key.alias("key"), value.alias("value"), msg_headers.alias("headers")
    )


def _quote(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
