"""Aggregate the mailer's delivery log per message. A message is one side of one match record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from swapmeet.schemas import RECORD_KEY

MESSAGE_KEY = [*RECORD_KEY, "side"]
DELIVERY = """
    msg_partition long, msg_offset long, side string, attempts long, successes long, first_sent_at timestamp,
    last struct<attempted_at: timestamp, attempt_id: long, recipient: string, reply_code: int>
"""


def is_permanent(reply_code: Column) -> Column:
    """Return whether a reply code is a permanent failure (5xx). A missing reply counts as a transient failure."""
    return coalesce(reply_code.between(500, 599), lit(False))


def summarize_deliveries(attempts: DataFrame) -> DataFrame:
    """Return each message's counts, first success and last attempt. ``attempts`` must already be deduplicated."""
    attempt_summaries = attempts.select(
        *MESSAGE_KEY,
        lit(1).alias("attempts"),
        col("sent").cast("int").alias("successes"),
        when(col("sent"), col("attempted_at")).alias("first_sent_at"),
        struct("attempted_at", "attempt_id", "recipient", "reply_code").alias("last"),
    )
    return combine_deliveries(attempt_summaries)


def combine_deliveries(partial: DataFrame) -> DataFrame:
    """Merge partial summaries of disjoint sets of attempts into one row per message."""
    return partial.groupBy(*MESSAGE_KEY).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("successes").alias("successes"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last").alias("last"),
    )
