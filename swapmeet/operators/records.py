"""Decode the topics and the archive. A *row* is one delivery; *records* are rows deduplicated across redeliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, max_by, struct
from pyspark.sql.types import StructType

from swapmeet.functions.codec import decode_json
from swapmeet.schemas import MATCH, OFFER, RECORD_KEY

TOPIC_SCHEMAS = {"offer_topic": OFFER, "match_topic": MATCH}


def decode_rows(topic_rows: DataFrame, schema: StructType) -> DataFrame:
    """Replace each row's JSON payload with the schema's fields, without deduplicating."""
    return decode_json(topic_rows, "payload", schema).drop("payload", "readable")


def deduplicate_records(topic_rows: DataFrame) -> DataFrame:
    """Drop redeliveries. Streams keep every key in the state store, since a redelivery can be arbitrarily late."""
    return (
        topic_rows.dropDuplicates(RECORD_KEY)
        if topic_rows.isStreaming
        else topic_rows.distinct()
    )


def decode_records(topic_rows: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate a topic's rows and replace each JSON payload with the schema's fields."""
    return decode_rows(deduplicate_records(topic_rows), schema)


def decode_match_history(
    archive_lines: DataFrame, match_rows: DataFrame, schema: StructType
) -> DataFrame:
    """Union the archive lines with the deduplicated match topic, returning ``ts`` and the schema's fields."""
    archived = archive_lines.select(
        col("written_at").alias("ts"), col("line_text").cast("binary").alias("payload")
    )
    return decode_rows(
        archived.unionByName(deduplicate_records(match_rows).select("ts", "payload")),
        schema,
    )


def all_null(columns: Sequence[str]) -> Column:
    return coalesce(*[col(name).cast("string") for name in columns]).isNull()


def any_null(columns: Sequence[str]) -> Column:
    return array_contains(array(*[col(name).isNull() for name in columns]), True)


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorted first. Partially aggregates before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_values = max_by(struct(*value_columns), struct(*order)).alias("_last")
    return (
        rows.groupBy(*keys)
        .agg(latest_values)
        .select(*keys, "_last.*")
        .select(*rows.columns)
    )
