"""Build each offer's version history with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from swapmeet.functions.times import MINUTE, slot
from swapmeet.operators.ordered import RunningAggregate, with_preceding_aggregates
from swapmeet.schemas import RECORD_ORDER
from swapmeet.workspace import materialize

_CONTENT_COLUMNS = ["user_id", "give", "take"]


def build_offer_versions(records: DataFrame) -> DataFrame:
    """Return one row per ``offer_guid`` and ``version``, from deduplicated records with the store's column names.

    A record starts a new version if its content differs from the previous record's. ``valid_to`` is
    the start time of the next version, and the ``records`` column counts the records in the version.
    """
    content = struct(*_CONTENT_COLUMNS).alias("content")
    edits = records.dropna(subset="offer_guid").select(
        "offer_guid", *RECORD_ORDER, content
    )
    edits_with_previous = _with_preceding_edit_aggregates(
        edits, previous=(F.max, struct(*RECORD_ORDER, "content"))
    )
    flagged_edits = edits_with_previous.withColumn(
        "opens", ~col("content").eqNullSafe(col("previous.content"))
    ).drop("previous")
    is_new_version = col("opens")
    prior_version_count = col("opened_before")
    numbered_edits = _with_preceding_edit_aggregates(
        flagged_edits, opened_before=(F.sum, is_new_version.cast("long"))
    )

    # Each record belongs to its own version. A record that starts a version also closes the previous one.
    member_entry = struct(
        (prior_version_count + is_new_version.cast("long")).alias("version"),
        lit(False).alias("ends"),
    )
    closing_entry = struct(
        prior_version_count.alias("version"), lit(True).alias("ends")
    )
    version_entries = when(
        is_new_version & (prior_version_count > 0), array(member_entry, closing_entry)
    ).otherwise(array(member_entry))
    is_member = ~col("ends")
    return (
        numbered_edits.select("*", inline(version_entries))
        .groupBy("offer_guid", "version")
        .agg(
            *[
                F.max(when(is_member, col("content")[name])).alias(name)
                for name in _CONTENT_COLUMNS
            ],
            F.min("ts").alias("valid_from"),
            F.max(when(~is_member, col("ts"))).alias("valid_to"),
            count_if(is_member).alias("records"),
        )
    )


def _with_preceding_edit_aggregates(
    df: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return with_preceding_aggregates(
        materialize(df),
        ["offer_guid"],
        slot("ts", 10 * MINUTE),
        RECORD_ORDER,
        **aggregates,
    )
