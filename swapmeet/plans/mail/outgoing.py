"""Digests, throttling and retry scheduling for outgoing mail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from swapmeet.functions.codec import decode_json
from swapmeet.functions.text import normalize_email
from swapmeet.functions.times import (
    DAY,
    MINUTE,
    timestamp_literal,
    add_duration,
    slot,
    utc_date,
)
from swapmeet.operators.deliveries import (
    MESSAGE_KEY,
    summarize_deliveries,
    is_permanent,
)
from swapmeet.operators.notifications import explode_sides
from swapmeet.operators.ordered import first_rows
from swapmeet.operators.records import decode_records
from swapmeet.operators.spacing import throttle_events
from swapmeet.schemas import MATCH, MATCH_GUIDS, RECORD_KEY, select_fields
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import AppendTable, replace_partitions
from swapmeet.workspace import materialize, resolve_output_folder

_EMAIL_SCHEMA = select_fields(MATCH, "streamEmail", "dbEmail")
_DIGEST_INPUT_SCHEMA = select_fields(
    MATCH, *_EMAIL_SCHEMA.names, *MATCH_GUIDS.names, "streamGive", "dbGive"
)
_DIGEST_KEY = ["mailbox", "digest_day"]


def daily_match_digest(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    day: str | None = None,
    top: int = 5,
) -> DataFrame:
    """Aggregate individual notifications into one digest per mailbox and day.

    Returns the ``digests`` outbox: per mailbox and UTC day, the message count, the distinct counts of own
    and partner offers, and the ``top`` most frequently offered goods. If ``day`` (an ISO date) is given,
    only that day's partition is computed and overwritten.
    """
    match_rows = Dataset(spark, inputs).match_topic.read(spark)
    if day:
        match_rows = match_rows.filter(
            (col("ts") >= timestamp_literal(day))
            & (col("ts") < add_duration(timestamp_literal(day), DAY))
        )
    fields = {
        "own_guid": "{own}OfferGuid",
        "partner_guid": "{other}OfferGuid",
        "give": "{other}Give",
    }
    messages = materialize(
        _messages(match_rows, _DIGEST_INPUT_SCHEMA, **fields).select(
            "mailbox", utc_date("ts").alias("digest_day"), *fields
        )
    )

    counts = messages.groupBy(*_DIGEST_KEY).agg(
        count("*").alias("messages"),
        count_distinct("own_guid").alias("own_offers"),
        count_distinct("partner_guid").alias("partner_offers"),
    )
    digests = (
        counts.join(_top_gives(messages, top), _DIGEST_KEY, "left")
        .withColumn("top_gives", coalesce("top_gives", array()))
        .hint("rebalance", "digest_day")
    )
    return replace_partitions(
        digests, f"{resolve_output_folder(spark, output)}/digests", "digest_day"
    )


def throttle_notifications(
    spark: SparkSession, inputs: Inputs, minutes: int = 60
) -> DataFrame:
    """Rate-limit notifications to one per mailbox per interval (an hour by default).

    A mailbox's first message is released, followed by the first one at least ``minutes`` after the previous
    release. Returns every message with a ``released`` flag and the timestamp of the latest release.
    """
    interval = minutes * MINUTE
    event_key = ["mailbox", "ts"]
    messages = materialize(
        _messages(Dataset(spark, inputs).match_topic.read(spark), _EMAIL_SCHEMA)
    )
    sort_key = struct("ts", *MESSAGE_KEY)
    release_candidates = messages.join(
        throttle_events(messages, "mailbox", interval), event_key
    )
    releases = release_candidates.groupBy(*event_key).agg(
        F.min(sort_key).alias("release")
    )

    # A message's latest release is less than one interval old, so it is in the same time slot or the previous one.
    slots = array(slot("ts", interval), slot("ts", interval) + 1)
    releases_by_slot = releases.select(
        "mailbox", "release", explode(slots).alias("slot")
    )
    within_interval = (col("release.ts") <= col("ts")) & (
        col("ts") < add_duration("release.ts", interval)
    )
    return (
        messages.withColumn("slot", slot("ts", interval))
        .join(releases_by_slot, ["mailbox", "slot"])
        .filter(within_interval)
        .select(
            *MESSAGE_KEY,
            *event_key,
            (sort_key == col("release")).alias("released"),
            col("release.ts").alias("last_release"),
        )
    )


def schedule_mail_retries(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_attempts: int = 5,
    first_wait_minutes: int = 10,
) -> DataFrame:
    """Queue messages with transient failures for retry with exponential backoff.

    A message is retried while it has had fewer than ``max_attempts`` attempts, has a usable address and its
    match is still on the topic. The backoff doubles with each attempt. Returns each such message with
    its ``retry_at`` and both GUIDs; ``retry_outbox`` also stores the match payload.
    """
    data = Dataset(spark, inputs)
    backoff = F.pow(2, col("attempts") - 1).cast("long") * first_wait_minutes * MINUTE
    retryable = (
        summarize_deliveries(data.mail_attempts().distinct())
        .filter((col("successes") == 0) & (col("attempts") < max_attempts))
        .filter(
            col("last.recipient").contains("@") & ~is_permanent(col("last.reply_code"))
        )
        .select(
            *MESSAGE_KEY,
            "last.recipient",
            "attempts",
            add_duration("last.attempted_at", backoff).alias("retry_at"),
        )
    )
    with_payload = retryable.join(
        data.match_topic.read(spark).drop("ts"), RECORD_KEY
    ).distinct()
    retries = materialize(
        decode_json(with_payload, "payload", MATCH_GUIDS).drop("readable")
    )

    # Deduplicate on message key and attempt count: each new failure adds an entry, but none is queued twice.
    outbox = AppendTable(
        spark, f"{resolve_output_folder(spark, output)}/retry_outbox", retries.schema
    )
    outbox.append(retries.join(outbox.read(), [*MESSAGE_KEY, "attempts"], "anti"))
    return retries.drop("payload")


def _messages(match_rows: DataFrame, schema: StructType, **fields: str) -> DataFrame:
    """Explode match records into messages, dropping any without a mailbox. Passes ``fields`` to ``explode_sides``."""
    sides = explode_sides(
        decode_records(match_rows, schema), recipient="{own}Email", **fields
    )
    messages = sides.select(
        *MESSAGE_KEY, "ts", normalize_email(col("recipient")).alias("mailbox"), *fields
    )
    return messages.dropna(subset="mailbox")


def _top_gives(messages: DataFrame, top: int) -> DataFrame:
    """Return each digest's most frequent gives as an array, limiting them to ``top`` before collecting."""
    give_counts = messages.dropna(subset="give").groupBy(*_DIGEST_KEY, "give").count()
    ranked_gives = first_rows(
        give_counts, _DIGEST_KEY, [desc("count"), asc("give")], top, "rank"
    )
    sorted_gives = sort_array(collect_list(struct("rank", "give")))
    return ranked_gives.groupBy(*_DIGEST_KEY).agg(
        sorted_gives["give"].alias("top_gives")
    )
