"""Audit published matches for correctness and staleness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from swapmeet.functions.patterns import accepts, is_invalid
from swapmeet.operators.joins import join_summary
from swapmeet.operators.notifications import explode_sides
from swapmeet.operators.offers import get_latest_edits
from swapmeet.operators.periods import max_value_as_of
from swapmeet.operators.records import any_null, decode_records, decode_rows
from swapmeet.operators.users import build_validity_periods, build_user_versions
from swapmeet.schemas import (
    MATCH,
    MATCH_GUIDS,
    OFFER,
    PLAIN_MATCH,
    RECORD_KEY,
    SIDES,
    select_fields,
)
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.workspace import materialize, materialize_all

_VERSION_KEY = ["offer_guid", "give", "take"]
_USER_EMAIL_SCHEMA = select_fields(
    MATCH, "streamUserId", "streamEmail", "dbUserId", "dbEmail"
)


def audit_published_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Validate that the two offers in each match, as published, satisfy each other.

    Returns, for each record, whether each side's pattern accepts the other's text, and the first
    ``verdict`` that applies: "incomplete", "bad_pattern", "not_mutual", "own_offer" or "ok".
    """
    side_checks = {
        "stream_satisfied": accepts(col("streamTake"), col("dbGive")),
        "db_satisfied": accepts(col("dbTake"), col("streamGive")),
    }
    verdict = (
        when(any_null(["streamGive", "streamTake", "dbGive", "dbTake"]), "incomplete")
        .when(is_invalid(col("streamTake")) | is_invalid(col("dbTake")), "bad_pattern")
        .when(~(col("stream_satisfied") & col("db_satisfied")), "not_mutual")
        .when(col("streamUserId") == col("dbUserId"), "own_offer")
        .otherwise("ok")
    )
    matches = decode_records(
        Dataset(spark, inputs).match_topic.read(spark), PLAIN_MATCH
    )
    return matches.withColumns(side_checks).select(
        *RECORD_KEY, *side_checks, verdict.alias("verdict")
    )


def find_stale_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find published matches that should be retracted because an offer was edited or no longer exists.

    An offer's current version is its latest topic record, falling back to the store. Returns the
    records with both GUIDs in which either side's state is "edited" or "gone" rather than "current".
    """
    dataset = Dataset(spark, inputs)
    current_versions = _get_current_versions(dataset)
    matches = decode_records(dataset.match_topic.read(spark), PLAIN_MATCH).dropna(
        subset=MATCH_GUIDS.names
    )
    for side in SIDES:
        matches = _with_offer_state(matches, side, current_versions)
    stale_matches = matches.filter(
        (col("stream_state") != "current") | (col("db_state") != "current")
    )
    return stale_matches.select(
        *RECORD_KEY, *MATCH_GUIDS.names, "stream_state", "db_state"
    )


def find_outdated_contacts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find matches published with an email address that the user did not have at the time.

    Returns each affected side with the published email, whether the user had any document at that
    time, and the email in their latest document as of that time.
    """
    dataset = Dataset(spark, inputs)
    matches = decode_records(dataset.match_topic.read(spark), _USER_EMAIL_SCHEMA)
    sides_with_email = (
        explode_sides(matches, user_id="{own}UserId", email="{own}Email")
        .filter((col("user_id") > 0) & col("email").isNotNull())
        .select(*RECORD_KEY, "ts", "side", "user_id", "email")
    )
    versions = build_user_versions(dataset.users.read(spark), dataset.user_changes())
    sides, periods = materialize_all(sides_with_email, build_validity_periods(versions))

    valid_contacts = max_value_as_of(sides, periods, ["user_id", "email"], "doc_id")
    outdated_contacts = materialize(
        sides.join(valid_contacts, ["user_id", "email", "ts"], "anti")
    )
    documents = periods.withColumn("document", struct("doc_id", "email"))
    as_of_documents = max_value_as_of(
        outdated_contacts, documents, ["user_id"], "document"
    )
    return outdated_contacts.join(as_of_documents, ["user_id", "ts"], "left").select(
        *RECORD_KEY,
        "side",
        "user_id",
        col("email").alias("announced_email"),
        col("document").isNotNull().alias("user_known"),
        col("document.email").alias("stored_email"),
    )


def _get_current_versions(dataset: Dataset) -> DataFrame:
    edited_offers = materialize(
        get_latest_edits(
            decode_rows(dataset.offer_topic.read(dataset.spark), OFFER)
        ).select(*_VERSION_KEY)
    )
    unedited_offers = (
        dataset.offers.scan(dataset.spark)
        .join(edited_offers, "offer_guid", "anti")
        .select(*_VERSION_KEY)
    )
    return materialize(edited_offers.union(unedited_offers.distinct()))


def _with_offer_state(
    matches: DataFrame, side: str, current_versions: DataFrame
) -> DataFrame:
    """Add ``{side}_state`` by comparing that side's offer with the distinct current versions of all offers."""
    guid_column = f"{side}OfferGuid"
    join_keys = [guid_column, f"{side}Give", f"{side}Take"]
    versions = current_versions.toDF(*join_keys)
    matches = join_summary(
        matches, versions.withColumn("unchanged", lit(True)), join_keys, "left"
    )
    matches = join_summary(
        matches,
        versions.select(guid_column, lit(True).alias("exists")).distinct(),
        [guid_column],
        "left",
    )
    state = (
        when(col("unchanged"), "current")
        .when(col("exists"), "edited")
        .otherwise("gone")
    )
    return matches.withColumn(f"{side}_state", state).drop("unchanged", "exists")
