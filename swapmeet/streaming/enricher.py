"""Enricher service: republishes each offer with its owner's contact details."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from swapmeet.functions.codec import encode_json
from swapmeet.operators.contacts import with_owner_contact
from swapmeet.operators.records import decode_rows
from swapmeet.schemas import OFFER, OFFER_WITH_CONTACT
from swapmeet.sources.store import Scan
from swapmeet.sources.topics import Topic
from swapmeet.streaming.runner import Batch, RunSettings, start_batches


def start_enricher(
    spark: SparkSession, source: Topic, users: Scan, sink: Topic, settings: RunSettings
) -> StreamingQuery:
    """Publish every row of the offer topic, enriched with contact details looked up when its batch is processed."""

    def enrich(batch: Batch) -> None:
        enriched = with_owner_contact(batch.rows, users(spark))
        sink.publish(
            enriched.select(encode_json(OFFER_WITH_CONTACT).alias("payload")),
            batch.query_id,
            batch.id,
        )

    offers = decode_rows(
        source.stream(spark, settings.fail_on_data_loss), OFFER
    ).select(*OFFER.names)
    return start_batches("Enricher", offers, enrich, settings)
