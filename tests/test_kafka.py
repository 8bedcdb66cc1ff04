"""Tests for the Kafka adapter, using a fake connector and dummy credentials."""

import json
import pickle
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from reelpulse.sources.kafka import Broker, KafkaTopic, open_topic
from reelpulse.sources.tables import read_table
from reelpulse.sources.topics import get_header, headers
from reelpulse.streaming.rehearsals import smoke_test_broker
from tests.support import at, make_df, query, collect_sorted, run_statement


def _make_fake_kafka_source() -> type[DataSource]:
    """Build a fake Kafka source that uses ``kafka.bootstrap.servers`` as its storage directory."""

    class FileBackedTopic:
        def __init__(self, options, topic_option: str, operation: str):
            self.folder = Path(
                options["kafka.bootstrap.servers"], options[topic_option]
            )
            self.folder.mkdir(exist_ok=True)
            (self.folder / f"{operation}.json").write_text(json.dumps(dict(options)))

        def write(self, rows):
            messages = [
                (row.key, row.value, list(map(tuple, row.headers))) for row in rows
            ]
            task = TaskContext.get()
            path = self.folder / f"{task.stageId():09d}-{task.partitionId():03d}.sent"
            path.write_bytes(pickle.dumps(messages))
            return WriterCommitMessage()

        def read(self, partition):
            for partition_id, path in enumerate(sorted(self.folder.glob("*.sent"))):
                for offset, message in enumerate(pickle.loads(path.read_bytes())):
                    yield (
                        *message,
                        partition_id,
                        offset,
                        datetime(2030, 1, 1, tzinfo=UTC),
                    )

    class SingleBatchStreamReader(FileBackedTopic, DataSourceStreamReader):
        def initialOffset(self):
            return {"batches": 0}

        def latestOffset(self):
            return {"batches": 1}

        def partitions(self, start, end):
            return [InputPartition(0)] * (end["batches"] - start["batches"])

        def read(self, partition):
            return super().read(partition) if partition else iter(())

    class StreamWriter(FileBackedTopic, DataSourceStreamWriter):
        pass

    class BatchReaderWriter(FileBackedTopic, DataSourceReader, DataSourceWriter):
        pass

    class Connector(DataSource):
        def schema(self):
            return (
                "key binary, value binary, headers array<struct<key: string, value: binary>>,"
                " partition int, offset bigint, timestamp timestamp"
            )

        def reader(self, schema):
            return BatchReaderWriter(self.options, "subscribe", "reading")

        def writer(self, schema, overwrite):
            return BatchReaderWriter(self.options, "topic", "writing")

        def streamReader(self, schema):
            return SingleBatchStreamReader(self.options, "subscribe", "reading")

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options, "topic", "writing")

    return Connector


@pytest.fixture
def connected(spark, tmp_path, monkeypatch):
    """Yield the session configured with a fake broker that stores its topics in ``tmp_path``."""
    spark.dataSource.register(_make_fake_kafka_source())
    monkeypatch.setattr(KafkaTopic, "FORMAT", "Connector")
    settings = {"servers": str(tmp_path), "username": "reader", "password": "made-up"}
    settings["topic.raw"] = "ratings"
    for name, value in settings.items():
        spark.conf.set(f"spark.reelpulse.broker.{name}", value)
    yield spark
    for name in settings:
        spark.conf.unset(f"spark.reelpulse.broker.{name}")


def test_broker_is_built_from_session_config(spark):
    assert Broker.of_session(spark) is None
    session = spark.newSession()
    settings = {
        "servers": "broker.invalid:9092",
        "username": "reader",
        "topic.raw": "ratings",
    }
    for name, value in (settings | {"option.minPartitions": "64"}).items():
        session.conf.set(f"spark.reelpulse.broker.{name}", value)
    with pytest.raises(Exception, match="broker.password"):
        Broker.of_session(session)
    session.conf.set("spark.reelpulse.broker.password", 'made"up\\')
    broker = Broker.of_session(session)
    assert broker.topics == {"raw": "ratings"} and "made" not in repr(broker)
    assert broker.connection() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.ssl.endpoint.identification.algorithm": "https",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required"
        ' username="reader" password="made\\"up\\\\";',
        "minPartitions": "64",
    }


def test_round_trip_preserves_message_timestamps_and_headers(
    spark, connected, tmp_path
):
    topic = open_topic(spark, "raw", "unused", Broker.of_session(spark))
    timestamped_df = make_df(
        spark, "msg_ts timestamp, msg_value string", [(at(micros=1), "é"), (None, None)]
    )
    topic.publish(timestamped_df.select("*", headers(poll_id=lit(9))))
    topic.publish(make_df(spark, "msg_key string, msg_value string", [("k", "v")]))
    assert collect_sorted(
        topic.read().select("msg_ts", "msg_key", "msg_value", get_header("poll_id"))
    ) == [
        (None, None, None, "9"),
        (at(micros=1), None, "é".encode(), "9"),
        (datetime(2030, 1, 1, tzinfo=UTC), b"k", b"v", None),
    ]
    read_options = json.loads((tmp_path / "ratings" / "reading.json").read_text())
    assert read_options["startingoffsets"] == "earliest"
    assert read_options["kafka.security.protocol"] == "SASL_SSL"


def test_broker_smoke_test_reads_back_all_published_messages(connected, odd_dir):
    totals_sql = (
        "SELECT count(*), count(msg_key), sum(octet_length(msg_value)) FROM {}_records"
    )
    [aggregate_totals], [raw_totals] = (
        collect_sorted(query(odd_dir, totals_sql.format(n)))
        for n in ("aggregate", "raw")
    )
    alerts = run_statement(odd_dir, "threshold_alerts_stream")["msg_value"].to_pylist()
    input_dfs = (
        read_table(connected, odd_dir, f"{name}_records")
        for name in ("raw", "aggregate")
    )
    assert collect_sorted(
        smoke_test_broker(Broker.of_session(connected), *input_dfs)
    ) == [
        ("aggregates", *aggregate_totals),
        ("alerts", len(alerts), len(alerts), len("".join(alerts).encode())),
        ("raw", *raw_totals),
    ]
