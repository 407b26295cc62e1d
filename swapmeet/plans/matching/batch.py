"""Batch jobs for standard matching: full topic replay, full store rebuild and backfill after an outage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
)

from swapmeet.functions.codec import encode_json
from swapmeet.operators.contacts import with_both_contacts
from swapmeet.operators.matching import (
    build_offer_indexes,
    match_offers,
    match_within,
    match_offer_groups,
)
from swapmeet.operators.offers import (
    OFFER_FIELDS,
    match_fields,
    find_invalid_pattern_offers,
)
from swapmeet.operators.records import decode_match_history, decode_rows, latest
from swapmeet.schemas import MATCH, MATCH_GUIDS, OFFER, RECORD_ORDER
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.sources.topics import FolderTopic, topic_at
from swapmeet.workspace import (
    materialize,
    materialize_counted,
    resolve_output_folder,
    run_concurrently,
)


def match_enriched(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the matches that the matcher would emit for the whole offer topic, without publishing them.

    Returns the 14 match fields, including both users' contact details.
    """
    data = Dataset(spark, inputs)
    incoming = materialize(
        decode_rows(data.offer_topic.read(spark), OFFER).select(*OFFER.names)
    )
    matches = match_offers(incoming, data.offers.scan(spark)).select(*match_fields())
    return with_both_contacts(matches, data.users.scan(spark))


def match_whole_store(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Match all stored offers against each other, for an initial load or a full rebuild.

    Returns the ``pairs`` table: one row per pair of distinct documents, with their guids and users and the
    smaller ``doc_id`` as ``a``. Offers with an invalid pattern are written to ``rejected_offers``.
    """
    offers = Dataset(spark, inputs).offers.scan(spark)
    output = resolve_output_folder(spark, output)

    def write_pairs() -> DataFrame:
        pairs = match_within(offers.drop("updated_at"), "doc_id").select(
            col("a.doc_id").alias("a_doc_id"),
            col("b.doc_id").alias("b_doc_id"),
            col("a.offer_guid").alias("a_guid"),
            col("a.user_id").alias("a_user_id"),
            col("b.offer_guid").alias("b_guid"),
            col("b.user_id").alias("b_user_id"),
            (col("a.user_id") == col("b.user_id")).alias("same_user"),
        )
        return replace_table(pairs, f"{output}/pairs")

    def write_rejects() -> DataFrame:
        return replace_table(
            find_invalid_pattern_offers(offers), f"{output}/rejected_offers"
        )

    pairs, _ = run_concurrently(spark, write_pairs, write_rejects)
    return pairs


def backfill_missed_matches(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """After an outage, backfill the matches that the offer topic should have produced but were never published.

    A guid pair counts as published if it appears in the match topic or the archive in either order.
    Writes one message per missed pair to ``topic`` (default: ``match_topic`` in the output folder),
    skipping pairs already there. Returns the 14 match fields and the time the match should first have occurred.
    Field values come from the earliest matching record and the latest offer and user documents.
    """
    data = Dataset(spark, inputs)
    guid_cols = MATCH_GUIDS.names
    pair_key = {"low": least(*guid_cols), "high": greatest(*guid_cols)}
    history = decode_match_history(
        data.archive_lines(), data.match_topic.read(spark), MATCH_GUIDS
    )
    published = (
        history.dropna(subset=guid_cols)
        .withColumns(pair_key)
        .select(*pair_key)
        .distinct()
    )
    missed = (
        _find_expected_matches(data)
        .withColumns(pair_key)
        .join(published, list(pair_key), "anti")
    )
    users = materialize(latest(data.users.scan(spark), ["user_id"], ["doc_id"]))
    missed = materialize(with_both_contacts(missed, users))

    sink = (
        topic_at(topic)
        if topic
        else FolderTopic(f"{resolve_output_folder(spark, output)}/match_topic")
    )
    sink_pairs = (
        decode_rows(sink.create(spark).read(spark), MATCH_GUIDS)
        .select(*guid_cols)
        .distinct()
    )
    sink.publish(
        missed.join(sink_pairs, guid_cols, "anti").select(
            encode_json(MATCH).alias("payload")
        )
    )
    return missed.select(*MATCH.names, "first_ts")


def estimate_match_volume(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate how many matches an offer topic replay would publish, before incurring its compute and email costs.

    Returns one row with both input row counts and ``estimated_matches``. The estimate multiplies the
    duplicate counts of matching texts, so individual matches are never materialized. Sampling would
    be cheaper, but the data can be skewed: a sample would miss the few offers that cause most matches.
    """
    data = Dataset(spark, inputs)
    incoming, topic_rows = materialize_counted(
        decode_rows(data.offer_topic.read(spark), OFFER).select("give", "take")
    )
    stored = data.offers.scan(spark)
    return match_offer_groups(*build_offer_indexes(incoming, stored)).agg(
        lit(topic_rows).cast("long").alias("topic_rows"),
        lit(stored.count()).cast("long").alias("stored_rows"),
        coalesce(F.sum(col("a.copies") * col("b.copies")), lit(0)).alias(
            "estimated_matches"
        ),
    )


def _find_expected_matches(data: Dataset) -> DataFrame:
    """Return the earliest match and its ``first_ts`` for each pair of incoming and stored guids."""
    records = decode_rows(data.offer_topic.read(data.spark), OFFER).dropna(
        subset="offerGuid"
    )
    incoming = materialize(
        records.groupBy(*OFFER.names).agg(
            F.min(struct(*RECORD_ORDER)).alias("position")
        )
    )
    stored = (
        data.offers.scan(data.spark)
        .select("doc_id", *OFFER_FIELDS)
        .dropna(subset="offer_guid")
    )
    match = struct(col("a.position.ts").alias("first_ts"), *match_fields())
    position_asc_doc_id_desc = struct("a.position", bitwise_not("b.doc_id"))
    by_pair = match_offers(incoming, stored).groupBy("a.offerGuid", "b.offer_guid")
    return by_pair.agg(min_by(match, position_asc_doc_id_desc).alias("match")).select(
        "match.*"
    )
