"""Test the options and records passed to Spark's Kafka reader and writer. Both are mocked, so no broker is needed."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from moodtide.plans import feed_sql
from moodtide.plans.workspace import Workspace
from moodtide.sources.topic import MESSAGE_SCHEMA, Start, open_topic
from moodtide.streaming.collectors import collect_to_topic
from tests.helpers import at, collect_rows, run_sql

ADDRESS = "kafka://one.example:9092/posts?kafka.client.id=a"
CONNECTION_OPTIONS = {
    "format": "kafka",
    "kafka.bootstrap.servers": "one.example:9092",
    "kafka.client.id": "a",
}
RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def test_open_topic_parses_servers_topic_and_options_from_url(spark):
    topic = open_topic(
        spark,
        "kafka://one.example:9092,two.example:9092/posts?kafka.client.id=a",
        {"minPartitions": 4},
    )
    assert (topic.servers, topic.name) == ("one.example:9092,two.example:9092", "posts")
    assert topic.options == {"kafka.client.id": "a", "minPartitions": 4}
    assert open_topic(spark, "kafka://one.example:9092").name == "tweet"


@pytest.mark.parametrize("start", [None, *Start])
def test_reader_subscribes_and_maps_records_to_message_schema(spark, start):
    def fake_load(**options):
        assert options == CONNECTION_OPTIONS | {"subscribe": "posts"} | (
            {"startingOffsets": start.value} if start else {}
        )
        return spark.createDataFrame(
            [(b"k", b"{}", "posts", 3, 17, at("10:00"))], RECORD_SCHEMA
        )

    topic = open_topic(
        SimpleNamespace(
            **{"readStream" if start else "read": SimpleNamespace(load=fake_load)}
        ),
        ADDRESS,
    )
    messages = topic.stream(start) if start else topic.read()
    assert messages.schema == spark.createDataFrame([], MESSAGE_SCHEMA).schema
    assert list(collect_rows(messages)[0].values()) == [3, 17, at("10:00"), b"k", b"{}"]


def test_collector_writes_binary_values_keyed_by_status_id(
    spark, awkward_dir, monkeypatch
):
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writes.append((options, collect_rows(writer._df))),
    )
    workspace = Workspace(spark, awkward_dir)
    collect_to_topic(
        workspace.feed(),
        workspace.collector,
        open_topic(spark, ADDRESS),
        workspace.run(),
    ).awaitTermination()

    [(options, records)] = writes
    assert options == CONNECTION_OPTIONS | {"topic": "posts"}
    assert all(
        list(record) == ["key", "value"] and record["value"].startswith(b'{"timestamp"')
        for record in records
    )
    expected_statuses = run_sql(feed_sql.UNIQUE_STATUSES, awkward_dir)
    assert {int(record["key"]) for record in records} == {
        status["status_id"] for status in expected_statuses
    }
