"""Service that upserts new and edited offers from the offer topic into the offers collection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from swapmeet.functions.codec import decode_json
from swapmeet.operators.offers import to_store_columns, is_storable
from swapmeet.operators.records import latest
from swapmeet.schemas import OFFER, RECORD_KEY, TOPIC_ROW
from swapmeet.sources.outputs import AppendTable, MergeTable
from swapmeet.sources.store import Scan
from swapmeet.sources.topics import Topic
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service
from swapmeet.workspace import run_concurrently

_VERSION_SCHEMA = """
    offer_guid string, user_id long, give string, take string, updated_at timestamp, origin string, position array<long>
"""
# The origin "topic" sorts after "store", so topic records always take precedence over stored rows.
_PRECEDENCE_COLUMNS = ["origin", "updated_at", "position"]


class OfferUpserter(Service):
    """Maintains the latest offer per GUID, bootstrapped from the store and updated from the offer topic.

    Each row retains its precedence columns, so a late or duplicate record cannot overwrite
    a newer one. Records without a GUID or a valid user ID go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", TOPIC_ROW)
        keep_latest = partial(latest, keys=["offer_guid"], order=_PRECEDENCE_COLUMNS)
        self._offers = MergeTable(
            spark, f"{folder}/offers", _VERSION_SCHEMA, keep_latest
        )

    def start(
        self, source: Topic, stored_offers: Scan, *, settings: RunSettings
    ) -> StreamingQuery:
        # The initial load is written as batch 0, so it is skipped on restart.
        stored = stored_offers(self.spark).filter(is_storable())
        self._offers.merge(
            stored.withColumns({"origin": lit("store"), "position": array("doc_id")}),
            batch_id=0,
        )

        offers = to_store_columns(
            decode_json(
                source.stream(self.spark, settings.fail_on_data_loss), "payload", OFFER
            )
        )
        return self._follow(
            offers.withColumn("payload", when(~is_storable(), col("payload"))), settings
        )

    def read(self) -> DataFrame:
        return self._offers.read().drop("position")

    def _process(self, batch: Batch) -> None:
        precedence_cols = {
            "origin": lit("topic"),
            "updated_at": col("ts"),
            "position": array(*RECORD_KEY),
        }
        run_concurrently(
            self.spark,
            lambda: self._offers.merge(
                batch.rows.filter(is_storable()).withColumns(precedence_cols),
                batch.id + 1,
            ),
            lambda: self.quarantine.append(batch.rows.filter(~is_storable()), batch.id),
        )
