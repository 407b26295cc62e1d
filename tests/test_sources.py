"""Tests for topic, collection and archive sources. The broker address and password are fake."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from swapmeet.plans import history, matching, services, store
from swapmeet.schemas import STORED_OFFER
from swapmeet.sources.dataset import Dataset
from swapmeet.sources.store import open_collection
from swapmeet.sources.topics import FolderTopic, KafkaTopic, topic_at
from tests.compare import to_multiset, get_query_plan
from tests.tables import NOON, add_rows, payload, make_topic_rows


def make_fake_kafka_source(output_path: Path) -> type[DataSource]:
    """Build a fake data source with the Kafka connector's schema that returns its options as a single message."""
    noon = NOON

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            yield None, json.dumps(self.options).encode(), "offers", 3, 17, noon

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            output_path.write_text(
                json.dumps([self.options, [bytes(row.value).decode() for row in rows]])
            )
            return WriterCommitMessage()

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "broker_stand_in"

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return FakeKafkaReader(dict(self.options))

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(dict(self.options))

    return FakeKafkaSource


def test_parses_topic_addresses():
    assert topic_at("/data/offers?maxFilesPerTrigger=2") == FolderTopic(
        "/data/offers", {"maxFilesPerTrigger": "2"}
    )
    assert topic_at("hdfs://name-node/offers") == FolderTopic("hdfs://name-node/offers")
    assert topic_at("kafka://a:9092,b:9092/offers") == KafkaTopic(
        "a:9092,b:9092", "offers"
    )


def test_kafka_topic_uses_connector_options_and_columns(spark, tmp_path):
    spark.dataSource.register(make_fake_kafka_source(tmp_path / "written"))
    topic = topic_at(
        "kafka://broker.test:9092/offers?startingOffsets=earliest&kafka.ssl.key.password=secret"
    )
    topic = replace(topic, connector="broker_stand_in")
    client_options = {
        "kafka.bootstrap.servers": "broker.test:9092",
        "kafka.ssl.key.password": "secret",
    }

    ((partition, offset, timestamp, message),) = to_multiset(topic.read(spark))
    assert (partition, offset, timestamp) == (3, 17, NOON)
    expected = client_options | {
        "subscribe": "offers",
        "failondataloss": "false",
        "startingoffsets": "earliest",
    }
    assert json.loads(message).items() >= expected.items()

    topic.publish(spark.createDataFrame([("é",)], "payload string").coalesce(1))
    assert json.loads((tmp_path / "written").read_text()) == [
        client_options | {"topic": "offers"},
        ["é"],
    ]


def test_folder_topic_publish_is_idempotent_per_producer_batch(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic")).create(spark)
    assert topic.read(spark).count() == 0
    messages_df = spark.range(20).select(col("id").cast("string").alias("payload"))
    for producer, batch_id in [
        ("first", 0),
        ("first", 0),
        ("first", 1),
        ("second", 0),
        (None, 0),
        (None, 0),
    ]:
        topic.publish(messages_df, producer, batch_id)
    rows = topic.read(spark).collect()
    assert (
        len(rows) == len({(row.msg_partition, row.msg_offset) for row in rows}) == 100
    )


def test_collection_reads_camel_case_fields(spark, tmp_path):
    documents = [
        {"offerGuid": "g", "userId": user_id, "give": "saw", "colour": "red"}
        for user_id in (5, 0, -1, None)
    ]
    (tmp_path / "offers.json").write_text("\n".join(map(json.dumps, documents)))
    offers = open_collection(
        f"{tmp_path}/offers.json?format=json&spelling=camel", STORED_OFFER
    )
    assert offers.scan(spark).collect() == [(None, "g", 5, "saw", None, None)]
    with pytest.raises(ValueError, match="spelling"):
        open_collection("offers?spelling=kebab", STORED_OFFER)


def test_job_uses_configured_key_field_and_fails_without_key(spark, tmp_path):
    documents = [
        {"id": key, "offerGuid": "g", "userId": key, "give": "saw", "take": "saw"}
        for key in (1, 2)
    ]
    (tmp_path / "offers.json").write_text("\n".join(map(json.dumps, documents)))
    address = f"{tmp_path}/offers.json?format=json&spelling=camel"
    pairs_df = matching.match_whole_store(spark, {"stored_offers": f"{address}&key=id"})
    assert pairs_df.select("a_doc_id", "b_doc_id").collect() == [(1, 2)]
    with pytest.raises(Exception, match="needs an integer key"):
        matching.match_whole_store(spark, {"stored_offers": address})


def test_scan_pushes_down_user_filter_and_prunes_columns(spark, data_sets):
    plan = get_query_plan(store.scan_offers(spark, data_sets["crowded"]).select("give"))
    assert (
        "GreaterThan(user_id,0)" in plan
        and "ReadSchema: struct<user_id:bigint,give:string>" in plan
    )


def test_missing_table_error_includes_table_name(spark, data_sets):
    users_only_inputs = {"stored_users": f"{data_sets['crowded']}/stored_users.parquet"}
    assert store.scan_users(spark, users_only_inputs).count() > 0
    with pytest.raises(ValueError, match="stored_offers"):
        store.scan_offers(spark, users_only_inputs)


def test_archive_jobs_read_archiver_output(spark, tmp_path):
    match = payload(streamOfferGuid="a", dbOfferGuid="b", dbGive="two\nlines")
    services.archive_match_stream(
        spark,
        add_rows(tmp_path, match_topic=make_topic_rows(match, None, match)),
        str(tmp_path),
    )
    inputs = {"archive_lines": f"{tmp_path}/archive?format=archive"}
    lines = Dataset(spark, inputs).archive_lines().collect()
    assert [(line.line_no, json.loads(line.line_text)) for line in lines] == [
        (1, json.loads(match)),
        (2, {}),
        (3, json.loads(match)),
    ]
    assert history.compact_match_archive(spark, inputs).select(
        "dbGive", "copies"
    ).collect() == [("two\nlines", 2)]
