"""Topic health checks: invalid records, offset gaps, late data and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from swapmeet.functions.codec import decode_json, top_level_fields
from swapmeet.functions.patterns import is_invalid
from swapmeet.functions.times import DAY, HOUR, MILLISECOND, floor_div
from swapmeet.operators.ordered import RunningAggregate, with_preceding_aggregates
from swapmeet.operators.records import (
    TOPIC_SCHEMAS,
    any_null,
    decode_rows,
    deduplicate_records,
)
from swapmeet.schemas import OFFER, RECORD_KEY
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.sources.topics import DataLossError
from swapmeet.workspace import materialize, resolve_output_folder, run_concurrently

_TOPIC_PARTITION_KEY = ["topic", "msg_partition"]
_OFFSETS_PER_BLOCK = 16_384


def decode_offers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode every row of the offer topic as the services do; fields that cannot be parsed are null."""
    return decode_rows(Dataset(spark, inputs).offer_topic.read(spark), OFFER)


def validate_offer_topic(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Decode the offer topic into a typed table and quarantine invalid records.

    Returns each record with the first ``verdict`` that applies: "unreadable", "no_guid", "bad_user",
    "no_text", "bad_pattern" or "ok". Valid records are written to ``offers``, and invalid records to
    ``quarantine`` with their raw payload.
    """
    output = resolve_output_folder(spark, output)
    verdict = (
        when(~col("readable"), "unreadable")
        .when(col("offerGuid").isNull(), "no_guid")
        .when(coalesce("userId", lit(0)) < 1, "bad_user")
        .when(any_null(["give", "take"]), "no_text")
        .when(is_invalid(col("take")), "bad_pattern")
        .otherwise("ok")
    )
    is_valid = col("verdict") == "ok"
    records = deduplicate_records(Dataset(spark, inputs).offer_topic.read(spark))
    classified = materialize(
        decode_json(records, "payload", OFFER)
        .withColumn("verdict", verdict)
        .withColumn("payload", when(~is_valid, col("payload")))
        .drop("readable")
    )
    offers, quarantine = run_concurrently(
        spark,
        lambda: replace_table(
            classified.filter(is_valid).drop("payload"), f"{output}/offers"
        ),
        lambda: replace_table(classified.filter(~is_valid), f"{output}/quarantine"),
    )
    return offers.unionByName(quarantine.drop("payload")).select(
        *RECORD_KEY, *OFFER.names, "verdict"
    )


def topic_offset_gaps(
    spark: SparkSession, inputs: Inputs, fail_on_gap: bool = False
) -> DataFrame:
    """Report offset gaps in both topics, which services that tolerate data loss skip silently.

    Returns each missing offset range within a partition, with its length and the timestamps of the
    records before and after it. If ``fail_on_gap`` is set, any gap raises a ``DataLossError``.
    """
    records = _with_preceding_offset_aggregates(
        Dataset(spark, inputs), before=(F.max, struct("msg_offset", "ts"))
    )
    offset = col("msg_offset")
    prev_offset = col("before.msg_offset")
    gaps = records.filter(prev_offset + 1 < offset).select(
        *_TOPIC_PARTITION_KEY,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - prev_offset).alias("missing"),
        col("before.ts").alias("ts_before"),
        col("ts").alias("ts_after"),
    )
    if fail_on_gap and (gap := gaps.first()):
        topic_partition = f"partition {gap.msg_partition} of {gap.topic}"
        raise DataLossError(
            f"offsets {gap.first_missing} to {gap.last_missing} are missing from {topic_partition}"
        )
    return gaps


def topic_lateness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure event-time lateness per partition, to decide how long streaming jobs must wait for late data.

    Lateness is how far a record's timestamp lags the maximum timestamp at earlier offsets in its partition.
    Returns, per partition, the total record count, the counts of records late by any amount, by over an
    hour and by over a day, and the maximum lateness.
    """
    records = _with_preceding_offset_aggregates(
        Dataset(spark, inputs), newest=(F.max, col("ts"))
    )
    lateness = unix_micros(greatest("newest", "ts")) - unix_micros("ts")
    return records.groupBy(*_TOPIC_PARTITION_KEY).agg(
        count("*").alias("records"),
        count_if(lateness > 0).alias("late_records"),
        count_if(lateness > HOUR).alias("over_hour"),
        count_if(lateness > DAY).alias("over_day"),
        floor_div(F.max(lateness), MILLISECOND).alias("max_lateness_ms"),
    )


def payload_field_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the fields and types that producers send, to reveal what the declared schemas silently drop.

    Returns one row per topic, top-level field name and JSON type, with the count of parseable records
    containing it, their first and last timestamps, and whether the name is ``declared`` in the topic's schema.
    """
    records = decode_json(
        deduplicate_records(_union_topics(Dataset(spark, inputs))),
        "payload",
        StructType(),
    )
    declared_in_topic = [
        when(col("topic") == topic, col("field_name").isin(schema.names))
        for topic, schema in TOPIC_SCHEMAS.items()
    ]
    return (
        records.filter("readable")
        .withColumn("members", top_level_fields(col("payload").cast("string")))
        .select("topic", "ts", inline(_deduplicate_fields(col("members"))))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("declared", coalesce(*declared_in_topic))
    )


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["field_name"]

    def is_last(field: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(names, index + 2, size(names)), field["field_name"]
        )

    return when(size(array_distinct(names)) == size(names), fields).otherwise(
        F.filter(fields, is_last)
    )


def _union_topics(data: Dataset) -> DataFrame:
    offers = data.offer_topic.read(data.spark).withColumn("topic", lit("offer_topic"))
    matches = data.match_topic.read(data.spark).withColumn("topic", lit("match_topic"))
    return offers.union(matches)


def _with_preceding_offset_aggregates(
    data: Dataset, **aggregates: RunningAggregate
) -> DataFrame:
    """Return both topics' records without payloads, adding aggregates over earlier offsets in each partition."""
    records = deduplicate_records(_union_topics(data).drop("payload"))
    offset_block = floor_div(col("msg_offset"), _OFFSETS_PER_BLOCK)
    return with_preceding_aggregates(
        records, _TOPIC_PARTITION_KEY, offset_block, ["msg_offset"], **aggregates
    )
