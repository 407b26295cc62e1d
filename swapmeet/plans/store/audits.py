"""Data quality checks and duplicate detection for the stored collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from swapmeet.functions.patterns import is_invalid
from swapmeet.functions.text import normalize_email, normalize_whitespace
from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.joins import join_summary
from swapmeet.operators.records import any_null
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.workspace import resolve_output_folder


def audit_stored_offers(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Find stored offers that the matcher would skip, report twice or be unable to send notifications for.

    Returns the ``quarantine`` table: one row per failing document, with flags for a user id that is
    invalid, unknown or shared by multiple user documents, a missing or duplicate guid, missing
    text and an invalid pattern.
    """
    data = Dataset(spark, inputs)
    stored_offers = data.offers.read(spark)
    offers = stored_offers.select(
        "doc_id",
        "user_id",
        "offer_guid",
        any_null(["give", "take"]).alias("no_text"),
        is_invalid(col("take")).alias("bad_pattern"),
    )
    user_doc_counts = (
        data.users.scan(spark)
        .groupBy("user_id")
        .agg(count("*").alias("user_documents"))
    )
    guid_counts = stored_offers.groupBy("offer_guid").agg(
        count("offer_guid").alias("guid_uses")
    )
    offers = join_summary(offers, user_doc_counts, ["user_id"], "left")
    offers = join_summary(
        offers, guid_counts.filter(col("guid_uses") > 1), ["offer_guid"], "left"
    )

    has_valid_user_id = coalesce(col("user_id") > 0, lit(False))
    num_user_docs = coalesce("user_documents", lit(0))
    flags = {
        "bad_user": ~has_valid_user_id,
        "unknown_user": has_valid_user_id & (num_user_docs == 0),
        "repeated_user": num_user_docs > 1,
        "no_guid": col("offer_guid").isNull(),
        "repeated_guid": col("guid_uses").isNotNull(),
        "no_text": col("no_text"),
        "bad_pattern": col("bad_pattern"),
    }
    flagged = (
        offers.withColumns(flags).select("doc_id", *flags).filter(greatest(*flags))
    )
    return replace_table(flagged, f"{resolve_output_folder(spark, output)}/quarantine")


def link_duplicate_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group user documents that belong to the same person, since duplicates multiply matches and emails.

    Documents are linked transitively by a shared user id or normalized email address. Returns the
    documents of every account that has more than one, with the account's minimum user id, document
    count and distinct user id count.
    """
    normalized_email = when(
        col("email").contains("@"), normalize_email(col("email"))
    ).alias("mailbox")
    documents = (
        Dataset(spark, inputs)
        .users.scan(spark)
        .select("doc_id", "user_id", normalized_email)
    )

    # Linking to the minimum user id per email address connects all of its users with only one edge each.
    docs_with_email = documents.dropna(subset="mailbox")
    min_user_ids = docs_with_email.groupBy("mailbox").agg(F.min("user_id").alias("b"))
    edges = join_summary(docs_with_email, min_user_ids, ["mailbox"]).withColumnRenamed(
        "user_id", "a"
    )

    accounts = documents.join(
        connected_components(edges), col("user_id") == col("node"), "left"
    ).select("doc_id", "user_id", coalesce("component", "user_id").alias("account_id"))
    account_sizes = accounts.groupBy("account_id").agg(
        count("*").alias("documents"), count_distinct("user_id").alias("user_ids")
    )
    return join_summary(
        accounts, account_sizes.filter(col("documents") > 1), ["account_id"]
    )


def find_reposted_offers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each user's duplicate stored offers and identify the document to keep.

    Duplicates have the same user and take, and the same give after normalizing case and whitespace. Returns
    all but the latest document in each group, with the ``kept_doc_id`` and the total number of ``copies``.
    """
    dedup_keys = ["user_id", "give", "take"]
    offers = Dataset(spark, inputs).offers.scan(spark).dropna(subset=["give", "take"])
    normalized = offers.withColumn("give", normalize_whitespace(lower("give")))
    groups = normalized.groupBy(*dedup_keys).agg(
        max_by("doc_id", struct("updated_at", "doc_id")).alias("kept_doc_id"),
        count("*").alias("copies"),
    )
    duplicates = join_summary(normalized, groups.filter(col("copies") > 1), dedup_keys)
    return duplicates.filter(col("doc_id") != col("kept_doc_id")).select(
        "doc_id", "user_id", "kept_doc_id", "copies"
    )
