"""Maintenance jobs for the match archive and its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from swapmeet.functions.codec import decode_json
from swapmeet.functions.times import utc_date
from swapmeet.operators.contacts import contact_columns
from swapmeet.operators.records import all_null
from swapmeet.operators.users import find_deleted_user_ids, build_user_versions
from swapmeet.schemas import ARCHIVE_LINE, MATCH, SIDES
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import create_table, replace_table
from swapmeet.tables.ledger import MatchLedger
from swapmeet.workspace import materialize, resolve_output_folder, run_concurrently


def compact_match_archive(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compact the archive's small JSON files into deduplicated Parquet files partitioned by day.

    Returns the new ``archive``: each distinct match with the timestamp and day of its first line and its
    number of ``copies``. Lines whose fields are all null go to ``quarantine`` with their file and line number.
    """
    output = resolve_output_folder(spark, output)
    decoded = decode_json(Dataset(spark, inputs).archive_lines(), "line_text", MATCH)
    is_empty = col("empty")
    lines = materialize(
        decoded.withColumn("empty", all_null(MATCH.names)).withColumn(
            "line_text", when(is_empty, col("line_text"))
        )
    )
    matches = (
        lines.filter(~is_empty)
        .groupBy(*MATCH.names)
        .agg(
            F.min("written_at").alias("first_written_at"),
            utc_date(F.min("written_at")).alias("archive_day"),
            count("*").alias("copies"),
        )
        # Rebalancing writes a small daily partition as one file and still splits a large one into several.
        .hint("rebalance", "archive_day")
    )
    archive, _ = run_concurrently(
        spark,
        lambda: replace_table(
            matches, f"{output}/archive", partition_by=["archive_day"]
        ),
        lambda: replace_table(
            lines.filter(is_empty).select(*ARCHIVE_LINE.names), f"{output}/quarantine"
        ),
    )
    return archive


def erase_deleted_users(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Remove the names and addresses of deleted users from the match archive.

    A user is deleted if no document remains after applying the change feed. Returns the cleaned ``archive``:
    each line's file, line number, fields and number of ``erased_sides``. Only decoded fields are copied,
    because a malformed line may still contain contact details. For the same reason, the job fails if the
    folder contains a previous result instead of silently moving that result aside.
    """
    data = Dataset(spark, inputs)
    deleted_ids = materialize(
        find_deleted_user_ids(
            build_user_versions(data.users.read(spark), data.user_changes())
        )
    )
    lines = decode_json(data.archive_lines(), "line_text", MATCH).withColumn(
        "erased_sides", lit(0)
    )
    for side in SIDES:
        lines = _erase_side_contacts(lines, side, deleted_ids)
    cleaned = lines.select("file_name", "line_no", *MATCH.names, "erased_sides")
    return create_table(cleaned, f"{resolve_output_folder(spark, output)}/archive")


def merge_match_ledger(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Merge the archive and the match topic into a ledger with one row per announced offer pair.

    Returns each unordered pair of GUIDs with its first and last timestamps and its counts of archive
    lines and topic records. The merge is idempotent.
    """
    data = Dataset(spark, inputs)
    ledger = MatchLedger(spark, resolve_output_folder(spark, output))
    ledger.merge_archive(data.archive_lines())
    ledger.merge_topic(data.match_topic.read(spark))
    return ledger.read()


def _erase_side_contacts(
    lines: DataFrame, side: str, deleted_ids: DataFrame
) -> DataFrame:
    deletion_flags = deleted_ids.select(
        col("user_id").alias(f"{side}UserId"), lit(True).alias("deleted")
    )
    is_deleted = col("deleted").isNotNull()
    return (
        lines.join(deletion_flags, f"{side}UserId", "left")
        .withColumns(
            {name: when(~is_deleted, col(name)) for name in contact_columns(side)}
        )
        .withColumn("erased_sides", col("erased_sides") + is_deleted.cast("int"))
        .drop("deleted")
    )
