"""Per-batch audit log that accounts for every row consumed from the offer and match topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from swapmeet.operators.records import TOPIC_SCHEMAS, all_null, decode_rows
from swapmeet.schemas import RECORD_KEY
from swapmeet.sources.outputs import AppendTable
from swapmeet.sources.topics import Topic
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service

_ENTRY_SCHEMA = "topic string, msg_partition long, rows_read long, rows_empty long, first_offset long, last_offset long"


class BatchLog(Service):
    """Logs each batch's row counts and offset range per topic and partition.

    The ``entries`` table holds the per-batch metrics. A row is empty if all its schema fields are null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.entries = AppendTable(spark, f"{folder}/batch_log", _ENTRY_SCHEMA)

    def start(
        self, offer_topic: Topic, match_topic: Topic, *, settings: RunSettings
    ) -> StreamingQuery:
        def consume(name: str, topic: Topic) -> DataFrame:
            schema = TOPIC_SCHEMAS[name]
            df = decode_rows(
                topic.stream(self.spark, settings.fail_on_data_loss), schema
            )
            return df.select(
                lit(name).alias("topic"),
                *RECORD_KEY,
                all_null(schema.names).alias("empty"),
            )

        return self._follow(
            consume("offer_topic", offer_topic).union(
                consume("match_topic", match_topic)
            ),
            settings,
        )

    def read(self) -> DataFrame:
        """Return the total row counts and offset range per topic and partition."""
        return (
            self.entries.read()
            .groupBy("topic", "msg_partition")
            .agg(
                F.sum("rows_read").alias("rows_read"),
                F.sum("rows_empty").alias("rows_empty"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )

    def _process(self, batch: Batch) -> None:
        metrics = batch.rows.groupBy("topic", "msg_partition").agg(
            count("*").alias("rows_read"),
            count_if("empty").alias("rows_empty"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        self.entries.append(metrics, batch.id)
