"""Apply the change feed (CDC) to the users collection. A document's latest version has the highest ``change_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from swapmeet.functions.times import floor_div
from swapmeet.operators.ordered import with_following_aggregates
from swapmeet.operators.records import latest
from swapmeet.schemas import STORED_USER, extend_schema

# One version of a user document. The version from the stored snapshot has a null change_id.
USER_VERSION = extend_schema(STORED_USER, change_id="long", deleted="boolean")

_CHANGES_PER_BLOCK = 65_536
_INITIAL_BLOCK_ID = -(1 << 62)


def versions_from_store(stored_users: DataFrame) -> DataFrame:
    return stored_users.withColumns(
        {"change_id": lit(None).cast("long"), "deleted": lit(False)}
    )


def versions_from_changes(changes: DataFrame) -> DataFrame:
    renamed_changes = changes.withColumnRenamed("changed_at", "updated_at")
    return renamed_changes.select(
        *STORED_USER.names, "change_id", (col("op") == "delete").alias("deleted")
    )


def build_user_versions(stored_users: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the stored snapshot and the change feed into all known versions of each document."""
    return versions_from_store(stored_users).unionByName(versions_from_changes(changes))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each document, which may be a tombstone."""
    return latest(versions, ["doc_id"], ["change_id"])


def find_deleted_user_ids(versions: DataFrame) -> DataFrame:
    """Return the real (positive) ``user_id`` values that appear in some version but in no active document."""
    versions = versions.select("doc_id", "change_id", "user_id", "deleted")
    active_documents = newest_versions(versions).filter(~col("deleted"))
    user_flags = versions.select("user_id", lit(False).alias("remains")).union(
        active_documents.select("user_id", lit(True))
    )
    users = (
        user_flags.filter(col("user_id") > 0)
        .groupBy("user_id")
        .agg(F.max("remains").alias("remains"))
    )
    return users.filter(~col("remains")).select("user_id")


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Return ``doc_id, user_id, email, valid_from, valid_to`` for each version except tombstones.

    A version is valid from its change time until the earliest time of any change with a higher id.
    A null bound is open-ended.
    """
    versions_with_start = versions.distinct().withColumn(
        "valid_from", when(col("change_id").isNotNull(), col("updated_at"))
    )
    block = coalesce(
        floor_div(col("change_id"), _CHANGES_PER_BLOCK), lit(_INITIAL_BLOCK_ID)
    )
    periods = with_following_aggregates(
        versions_with_start,
        ["doc_id"],
        block,
        ["change_id"],
        valid_to=(F.min, col("valid_from")),
    )
    return periods.filter(~col("deleted")).select(
        "doc_id", "user_id", "email", "valid_from", "valid_to"
    )
