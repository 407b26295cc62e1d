"""Exact windowed counts of offer topic traffic. There is no watermark, so late records are always counted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swapmeet.functions.times import HOUR, slot_start
from swapmeet.operators.joins import bloom_prefilter
from swapmeet.operators.records import any_null, decode_rows
from swapmeet.schemas import OFFER, RECORD_KEY, extend_schema, select_fields
from swapmeet.sources.outputs import MergeTable
from swapmeet.sources.topics import Topic
from swapmeet.streaming.history import min_timestamp
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service


class DistinctCounts:
    """Exact distinct counts per key over a stream, stored in ``table``.

    The stream is deduplicated by key, count name and value. Each batch's counts can therefore
    simply be added to the table, at a cost that depends only on the batch size.
    The state is partitioned by value as well as by key, so a hot key is spread across all tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, counts: list[str]
    ):
        key_struct = StructType.fromDDL(key_schema)
        self.keys = key_struct.names
        self.counts = counts
        self.table = MergeTable(
            spark,
            path,
            extend_schema(key_struct, **dict.fromkeys(counts, "long")),
            self._add_up,
        )

    def first_sightings(self, stream: DataFrame, **values: Column) -> DataFrame:
        """Return the first occurrence of each non-null value per key and count name."""
        values_df = stream.select(
            *self.keys,
            *[values[name].cast("string").alias(name) for name in self.counts],
        )
        return (
            values_df.unpivot(self.keys, self.counts, "count", "value")
            .dropna(subset="value")
            .dropDuplicates()
        )

    def add(self, batch: Batch) -> None:
        increments = {name: (col("count") == name).cast("long") for name in self.counts}
        self.table.merge(batch.rows.withColumns(increments), batch.id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.counts]
        )


class HourlyActivity(Service):
    """Counts the offer topic's records, incomplete records, distinct offers and distinct users per UTC hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        count_names = ["records", "incomplete", "offers", "traders"]
        self._hours = DistinctCounts(
            spark, f"{folder}/hours", "hour_start timestamp", count_names
        )

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        offers = decode_rows(
            source.stream(self.spark, settings.fail_on_data_loss), OFFER
        )
        distinct_values = self._hours.first_sightings(
            offers.withColumn("hour_start", slot_start("ts", HOUR)),
            records=_record_id(),
            incomplete=when(any_null(OFFER.names), _record_id()),
            offers=col("offerGuid"),
            traders=when(col("userId") > 0, col("userId")),
        )
        return self._follow(distinct_values, settings)

    def read(self) -> DataFrame:
        return self._hours.table.read()

    def _process(self, batch: Batch) -> None:
        self._hours.add(batch)


class FloodAlerts(Service):
    """Maintains one alert per user and ten-minute window in which the user sent at least ``threshold`` records.

    Windows slide every five minutes. Once an alert is raised, its counts continue to be
    updated as more records arrive.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: int = 10):
        super().__init__(spark, folder)
        self.threshold = threshold
        key_schema = "user_id long, window_start timestamp"
        self._windows = DistinctCounts(
            spark, f"{folder}/windows", key_schema, ["records", "takes"]
        )
        self._alerts = MergeTable(
            spark, f"{folder}/alerts", self._windows.table.schema, self._highest_counts
        )

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        df = decode_rows(
            source.stream(self.spark, settings.fail_on_data_loss),
            select_fields(OFFER, "userId", "take"),
        )
        windowed = (
            df.filter(col("userId") > 0)
            .withColumn("window", window("ts", "10 minutes", "5 minutes"))
            .withColumns(
                {"user_id": col("userId"), "window_start": col("window.start")}
            )
        )
        distinct_values = self._windows.first_sightings(
            windowed, records=_record_id(), takes=col("take")
        )
        return self._follow(distinct_values, settings)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _process(self, batch: Batch) -> None:
        def filter_affected_windows(windows: DataFrame) -> DataFrame:
            recent_windows = windows.filter(
                col("window_start") >= min_timestamp(batch.rows, "window_start")
            )
            return bloom_prefilter(
                recent_windows, batch.rows, self._windows.keys, batch.size
            )

        self._windows.add(batch)
        totals = self._windows.table.read(narrow=filter_affected_windows)
        self._alerts.merge(totals.filter(col("records") >= self.threshold), batch.id)

    def _highest_counts(self, alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*self._windows.keys).agg(
            *[F.max(name).alias(name) for name in self._windows.counts]
        )


def _record_id() -> Column:
    return concat_ws(":", *RECORD_KEY)
