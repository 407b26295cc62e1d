"""Test the services against a fake Kafka connector that stores a single topic in a file. No broker is required."""

import json
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from swapmeet.sources.dataset import Dataset
from swapmeet.sources.topics import KafkaTopic
from swapmeet.streaming.chain import ServicePipeline
from swapmeet.streaming.matcher import Matcher
from swapmeet.streaming.runner import RunSettings
from tests.tables import NOON, add_rows, offer, make_topic_rows


def make_fake_topic(spark, log_path: Path) -> KafkaTopic:
    """Create a file-backed topic. As with Kafka, streams start at the latest offset unless they request "earliest"."""
    timestamp = NOON

    class FakeKafkaStreamReader(DataSourceStreamReader):
        def __init__(self, from_earliest: bool):
            self.from_earliest = from_earliest

        def initialOffset(self):
            return {"offset": 0} if self.from_earliest else self.latestOffset()

        def latestOffset(self):
            return {"offset": len(log_path.read_text().splitlines())}

        def partitions(self, start, end):
            return [InputPartition(range(start["offset"], end["offset"]))]

        def read(self, partition):
            lines = log_path.read_text().splitlines()
            return (
                (json.loads(lines[offset])[1].encode(), 0, offset, timestamp)
                for offset in partition.value
            )

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, rows):
            with log_path.open("a") as log_file:
                for row in rows:
                    log_file.write(
                        json.dumps([bytes(row.key).decode(), bytes(row.value).decode()])
                        + "\n"
                    )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return f"log_{log_path.name}"

        def schema(self):
            return "value binary, partition int, offset long, timestamp timestamp"

        def streamReader(self, schema):
            return FakeKafkaStreamReader(
                self.options.get("startingOffsets") == "earliest"
            )

        def writer(self, schema, overwrite):
            return FakeKafkaWriter()

    spark.dataSource.register(FakeKafkaDataSource)
    return KafkaTopic(
        "broker.test:9092", log_path.name, connector=FakeKafkaDataSource.name()
    )


def test_drained_pipeline_archives_and_notifies_every_match(spark, tmp_path):
    topic_rows = make_topic_rows(*[offer("new", 1, "saw", "tent")] * 2)
    offers = [(1, "old", 1, "tent", "saw", None)]
    users = [(1, 1, "a@x.test", "A", "B", None)]
    dataset = Dataset(
        spark,
        add_rows(
            tmp_path, offer_topic=topic_rows, stored_offers=offers, stored_users=users
        ),
    )
    matcher = Matcher(
        spark,
        f"{tmp_path}/out",
        dataset.store(),
        make_fake_topic(spark, tmp_path / "matches"),
    )
    pipeline = ServicePipeline(
        dataset.offer_topic, matcher, RunSettings.draining(f"{tmp_path}/out")
    )
    pipeline.run()
    assert pipeline.tally().collect() == [("a@x.test", 4, 4, 0)]


def test_message_keys_are_unique_and_stable_on_batch_replay(spark, tmp_path):
    topic = make_fake_topic(spark, tmp_path / "replays")
    for batch_id in (0, 0, 1):
        topic.publish(
            spark.sql("SELECT explode(array('a', 'a', 'b')) AS payload"),
            "matcher",
            batch_id,
        )
    keys = [
        json.loads(line)[0] for line in (tmp_path / "replays").read_text().splitlines()
    ]
    assert set(keys[:3]) == set(keys[3:6]) and len(set(keys)) == 6
