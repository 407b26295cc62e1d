"""Message topics backed by Kafka, or by a folder of Parquet files when there is no broker.

Both backends return the columns ``msg_partition, msg_offset, ts, payload``.
"""

import uuid
from dataclasses import dataclass, field, replace
from typing import Protocol, Self
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from swapmeet.schemas import RECORD_KEY, TOPIC_ROW, extend_schema
from swapmeet.sources.addresses import parse_address
from swapmeet.sources.files import Location, repartition_single_file
from swapmeet.sources.outputs import AppendTable

# The low 33 bits of monotonically_increasing_id hold the row number within a task's partition.
_ROWS_PER_TASK = 1 << 33


class DataLossError(RuntimeError):
    """Raised when records are missing from a topic."""


class Topic(Protocol):
    """A message log that supports batch reads, streaming reads and appends."""

    def create(self, spark: SparkSession) -> Self:
        """Ensure that the topic is readable before its first message is published."""

    def from_beginning(self) -> Self:
        """Return a topic whose new streams start at the earliest offset, unless its address overrides that."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows currently in the topic."""

    def stream(self, spark: SparkSession, fail_on_data_loss: bool = False) -> DataFrame:
        """Read the topic as a stream. By default, rows deleted before they are read are skipped."""

    def publish(
        self, messages: DataFrame, producer: str | None = None, batch_id: int = 0
    ) -> None:
        """Append each row's ``payload`` as one message. Services pass their ``producer`` id and ``batch_id``."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that supports multiple producers.

    Publishing is atomic and idempotent per producer and batch. ``options`` are passed
    to Spark's file source, for example ``maxFilesPerTrigger``.

    With ``fail_on_data_loss``, a stream fails at startup if a partition has an offset gap, and
    fails if a file is deleted while it is being read. Unlike a broker, this backend cannot detect
    that the first or last records of a partition were deleted before they were consumed.
    """

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> Self:
        Location(spark, self.path).make_folder()
        return self

    def from_beginning(self) -> Self:
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        df = (
            spark.read.schema(TOPIC_ROW)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        return repartition_single_file(df, self.path, RECORD_KEY)

    def read_published(self, spark: SparkSession) -> DataFrame:
        """Read the rows written by ``publish``, including their ``producer`` and ``batch_id``."""
        return spark.read.schema(
            extend_schema(TOPIC_ROW, producer="string", batch_id="long")
        ).parquet(self.path)

    def stream(self, spark: SparkSession, fail_on_data_loss: bool = False) -> DataFrame:
        if fail_on_data_loss:
            self._refuse_gaps(spark)
        df = stream_parquet(
            spark, self.path, TOPIC_ROW, fail_on_data_loss, **self.options
        )
        return repartition_single_file(df, self.path, RECORD_KEY)

    def publish(
        self, messages: DataFrame, producer: str | None = None, batch_id: int = 0
    ) -> None:
        # Each task writes its own topic partition, so offsets can be assigned without a shuffle.
        producer = producer or str(uuid.uuid4())
        task_hash = xxhash64(lit(producer), lit(batch_id), spark_partition_id())
        df = messages.select(
            shiftrightunsigned(task_hash, 1).alias("msg_partition"),
            (monotonically_increasing_id() % _ROWS_PER_TASK).alias("msg_offset"),
            current_timestamp().alias("ts"),
            col("payload").cast("binary"),
        )
        AppendTable(
            messages.sparkSession, f"{self.path}/producer={producer}", TOPIC_ROW
        ).append(df, batch_id)

    def _refuse_gaps(self, spark: SparkSession) -> None:
        missing_count = (
            F.max("msg_offset") - F.min("msg_offset") + 1 - count_distinct("msg_offset")
        )
        partitions = (
            self.read(spark)
            .groupBy("msg_partition")
            .agg(missing_count.alias("missing"))
        )
        if gap := partitions.filter(col("missing") > 0).first():
            raise DataLossError(
                f"partition {gap.msg_partition} of {self.path} lacks {gap.missing} records"
            )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package; ``options`` are passed to that connector.

    The connector does not support transactions, so a batch that is interrupted during publishing
    is republished in full: delivery to Kafka is at least once. Services give each message a unique key
    that is stable across retries, so consumers can deduplicate.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def create(self, spark: SparkSession) -> Self:
        """Do nothing: Kafka topics are provisioned by the broker's operator."""
        return self

    def from_beginning(self) -> Self:
        has_start_position = any(
            name.lower().startswith("starting") for name in self.options
        )
        return (
            self
            if has_start_position
            else replace(self, options=self.options | {"startingOffsets": "earliest"})
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return _to_topic_rows(
            spark.read.format(self.connector)
            .options(**self._source_options(spark, False))
            .load()
        )

    def stream(self, spark: SparkSession, fail_on_data_loss: bool = False) -> DataFrame:
        options = self._source_options(spark, fail_on_data_loss)
        return _to_topic_rows(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def publish(
        self, messages: DataFrame, producer: str | None = None, batch_id: int = 0
    ) -> None:
        client_options = {
            name: value
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        } | client_options
        records = messages.select(col("payload").cast("binary").alias("value"))
        if producer:
            records = records.withColumn("key", _message_key(producer, batch_id))
        records.write.format(self.connector).options(**options).mode("append").save()

    def _source_options(
        self, spark: SparkSession, fail_on_data_loss: bool
    ) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
            # Lets the connector split a hot topic partition across several tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        return defaults | self.options


def topic_at(address: str) -> Topic:
    """Return the topic at ``kafka://host:port/name`` or at a path; either may end in ``?option=value&...``."""
    location, options = parse_address(address)
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), options)
    return FolderTopic(location, options)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fail_on_data_loss: bool = False,
    **options: str,
) -> DataFrame:
    """Read a growing folder of Parquet files, or a single file, as a stream."""
    if Location(spark, path).is_file():
        # The file source only accepts folders and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, ignoreMissingFiles=not fail_on_data_loss
    )
    return reader.options(**options).parquet(path)


def _message_key(producer: str, batch_id: int) -> Column:
    """Build a key from the producer, batch id, ``value`` hash and row number among the batch's duplicate values."""
    occurrence = row_number().over(Window.partitionBy("value").orderBy("value"))
    return concat_ws(
        ":", lit(producer), lit(batch_id), sha2("value", 256), occurrence
    ).cast("binary")


def _to_topic_rows(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("ts"),
        col("value").alias("payload"),
    )
