"""Track the most frequent ``take`` patterns (heavy hitters) in a bounded-size summary.

Uses the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when
from pyspark.sql.streaming import StreamingQuery

from swapmeet.operators.records import decode_rows
from swapmeet.schemas import OFFER, select_fields
from swapmeet.sources.outputs import AppendTable
from swapmeet.sources.topics import Topic
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service
from swapmeet.workspace import materialize_measured


class FrequentTakes(Service):
    """Tracks the offer topic's most frequent ``take`` patterns in a bounded-size summary.

    Each batch's exact counts are added to the previous summary, and all counts are then decremented until at most
    ``counters`` remain. An estimate therefore never overcounts, and undercounts by at most
    ``1 / (counters + 1)`` of all rows, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str, counters: int = 4000):
        super().__init__(spark, folder)
        self.counters = counters
        # Each batch stores a complete summary. The row with a null take holds the cumulative row count.
        self.summaries = AppendTable(
            spark, f"{folder}/summaries", "take string, estimate long"
        )

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        df = decode_rows(
            source.stream(self.spark, settings.fail_on_data_loss),
            select_fields(OFFER, "take"),
        )
        return self._follow(df.select("take").dropna(), settings)

    def read(self, min_share: float = 0.001) -> DataFrame:
        """Return the ``take`` patterns guaranteed to account for at least ``min_share`` of the rows."""
        summary = self.summaries.read_batch(self.summaries.next_batch_id() - 1)
        total_rows = summary.agg(F.max("estimate")).first()[0] or 0
        frequent = summary.filter(
            col("take").isNotNull() & (col("estimate") >= min_share * total_rows)
        )
        return frequent.withColumn("total_rows", lit(total_rows).cast("long"))

    def _process(self, batch: Batch) -> None:
        counts = batch.rows.rollup("take").agg(count("*").alias("estimate"))
        previous_summary = self.summaries.read_batch(batch.id - 1)
        merged = (
            counts.unionByName(previous_summary)
            .groupBy("take")
            .agg(F.sum("estimate").alias("estimate"))
        )

        # Decrement each take by the count at rank counters + 1. The limit includes that row and the total row.
        row_limit = self.counters + 2
        decrement_expr = when(count("*") == row_limit, F.min("estimate")).otherwise(0)
        top_counts = merged.orderBy(desc("estimate"), "take").limit(row_limit)
        top_counts, decrement = materialize_measured(top_counts, decrement_expr)
        new_estimate = col("estimate") - when(col("take").isNull(), 0).otherwise(
            decrement
        )
        self.summaries.append(
            top_counts.withColumn("estimate", new_estimate).filter(col("estimate") > 0),
            batch.id,
        )
