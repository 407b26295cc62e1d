"""Ledger of every offer pair ever published as a match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from swapmeet.functions.codec import decode_json
from swapmeet.operators.records import decode_records
from swapmeet.schemas import MATCH_GUIDS
from swapmeet.sources.outputs import AppendTable, MergeTable

# A match event is identified by its source position: archive file and line, or topic partition and offset.
_JOURNAL_KEY = ["from_archive", "log", "position"]
_JOURNAL_SCHEMA = "from_archive boolean, log string, position long, guid_a string, guid_b string, ts timestamp"
_PAIR_SCHEMA = "guid_a string, guid_b string, first_seen timestamp, last_seen timestamp, archived long, published long"


class MatchLedger:
    """Tracks when and how often each unordered offer pair was published as a match.

    A journal records every match event already counted, which makes merges idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = AppendTable(spark, f"{folder}/journal", _JOURNAL_SCHEMA)
        self._pairs = MergeTable(spark, f"{folder}/ledger", _PAIR_SCHEMA, _add_up)

    def merge_archive(self, lines: DataFrame) -> None:
        """Merge archive lines into the ledger, skipping those already counted."""
        renames = {"file_name": "log", "line_no": "position", "written_at": "ts"}
        self._merge(
            decode_json(lines, "line_text", MATCH_GUIDS).withColumnsRenamed(renames),
            from_archive=True,
        )

    def merge_topic(self, rows: DataFrame) -> None:
        """Merge match topic records into the ledger, skipping those already counted."""
        position_cols = {
            "log": col("msg_partition").cast("string"),
            "position": col("msg_offset"),
        }
        self._merge(
            decode_records(rows, MATCH_GUIDS).withColumns(position_cols),
            from_archive=False,
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _merge(self, match_events: DataFrame, from_archive: bool) -> None:
        guids = MATCH_GUIDS.names
        tagged = match_events.withColumn("from_archive", lit(from_archive))
        entries = tagged.dropna(subset=guids).withColumns(
            {"guid_a": least(*guids), "guid_b": greatest(*guids)}
        )
        existing = self._journal.read().filter(col("from_archive") == from_archive)
        self._journal.append(entries.join(existing, _JOURNAL_KEY, "anti"))

        # Apply all pending journal batches, including any left unmerged by an interrupted run.
        archived = col("from_archive").cast("long")
        metrics = {
            "first_seen": col("ts"),
            "last_seen": col("ts"),
            "archived": archived,
            "published": 1 - archived,
        }
        for batch_id in range(
            self._pairs.next_batch_id(), self._journal.next_batch_id()
        ):
            self._pairs.merge(
                self._journal.read_batch(batch_id).withColumns(metrics), batch_id
            )


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("guid_a", "guid_b").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("archived").alias("archived"),
        F.sum("published").alias("published"),
    )
