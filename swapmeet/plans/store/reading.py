"""Jobs that scan, preview and publish the stored collections, filtered as they are for the matcher."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swapmeet.functions.codec import encode_json
from swapmeet.operators.offers import OFFER_FIELDS
from swapmeet.schemas import MESSAGE_FIELD_NAMES, OFFER
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.topics import topic_at
from swapmeet.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def scan_offers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stored offers used by the matcher: those with a positive user id."""
    return Dataset(spark, inputs).offers.scan(spark)


def scan_users(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stored users used by the matcher: those with a positive user id."""
    return Dataset(spark, inputs).users.scan(spark)


def preview_store(spark: SparkSession, inputs: Inputs, rows: int = 20) -> DataFrame:
    """Preview the schema and first rows of both collections, as read by the matcher.

    Logs the schemas and returns the first ``rows`` documents of each collection by ``doc_id``,
    tagged with their ``source``. Columns that exist only in the other collection are null.
    """

    def preview_collection(source: str, documents: DataFrame) -> DataFrame:
        log.info("schema of %s:\n%s", source, documents.schema.treeString())
        return documents.orderBy("doc_id").limit(rows).withColumn("source", lit(source))

    offers = preview_collection("stored_offers", scan_offers(spark, inputs))
    users = preview_collection("stored_users", scan_users(spark, inputs))
    combined = offers.unionByName(users, allowMissingColumns=True)
    return combined.select(
        "source",
        "doc_id",
        "user_id",
        "offer_guid",
        "give",
        "take",
        "email",
        "fname",
        "lname",
    )


def publish_stored_offers(
    spark: SparkSession, inputs: Inputs, topic: str | None = None
) -> DataFrame:
    """Publish the stored offers as messages, to backfill a new offer topic or rematch all offers.

    ``topic`` is a Kafka address or a folder. Returns each document's id and message payload.
    """
    offers = (
        scan_offers(spark, inputs)
        .select("doc_id", *OFFER_FIELDS)
        .withColumnsRenamed(MESSAGE_FIELD_NAMES)
    )
    messages = offers.select("doc_id", encode_json(OFFER).alias("payload"))
    topic_at(resolve_output_folder(spark, topic)).publish(messages)
    return messages
