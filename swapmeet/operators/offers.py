"""Column mappings and validation for offer messages, stored offers and match messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from swapmeet.functions.patterns import is_invalid
from swapmeet.operators.records import latest
from swapmeet.schemas import MESSAGE_FIELD_NAMES, RECORD_ORDER

# The core fields of an offer, as named in the store schema.
OFFER_FIELDS = ["offer_guid", "user_id", "give", "take"]


def to_store_columns(messages: DataFrame) -> DataFrame:
    """Rename the columns of decoded offer messages to match the store schema."""
    return messages.withColumnsRenamed(
        {
            message_col: store_col
            for store_col, message_col in MESSAGE_FIELD_NAMES.items()
        }
    )


def match_fields() -> list[Column]:
    """Return the eight offer fields of a match between a decoded message ``a`` and a stored offer ``b``."""
    return [
        col("a.offerGuid").alias("streamOfferGuid"),
        col("a.userId").alias("streamUserId"),
        col("a.give").alias("streamGive"),
        col("a.take").alias("streamTake"),
        col("b.offer_guid").alias("dbOfferGuid"),
        col("b.user_id").alias("dbUserId"),
        col("b.give").alias("dbGive"),
        col("b.take").alias("dbTake"),
    ]


def find_invalid_pattern_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that can never match because their take is not a valid Java regex."""
    return offers.filter(is_invalid(col("take")))


def is_storable() -> Column:
    """Check that an offer has a guid and a positive user id. Expects the store's column names."""
    return col("offer_guid").isNotNull() & coalesce(col("user_id") > 0, lit(False))


def get_latest_edits(messages: DataFrame) -> DataFrame:
    """Return the latest storable record per guid from decoded offer messages, with the store's column names."""
    return latest(
        to_store_columns(messages).filter(is_storable()), ["offer_guid"], RECORD_ORDER
    )
