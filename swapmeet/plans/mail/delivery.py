"""Delivery status and metrics per message, domain and mailbox, derived from the mailer's log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx, when

from swapmeet.functions.text import mail_domain, normalize_email
from swapmeet.functions.times import millis_between, utc_date
from swapmeet.operators.deliveries import (
    MESSAGE_KEY,
    summarize_deliveries,
    is_permanent,
)
from swapmeet.operators.joins import join_summary
from swapmeet.operators.notifications import explode_sides
from swapmeet.operators.records import deduplicate_records
from swapmeet.schemas import RECORD_KEY
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.streaming.error_queue import ErrorQueue
from swapmeet.workspace import resolve_output_folder

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def notification_error_queue(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Maintain the error queue of messages that were attempted but never delivered.

    Returns each such message with its attempt count, its last attempt and the ``reason``:
    "no_recipient", "permanent" or "temporary". A successful delivery permanently removes a message from the queue.
    """
    return ErrorQueue(spark, resolve_output_folder(spark, output)).drain(
        Dataset(spark, inputs).address("mail_attempts")
    )


def reconcile_notifications(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the two messages expected for each announced match against the mailer's log.

    Returns every expected or logged message with its attempt and success counts, its first delivery
    time and a ``status``: "unexplained", "never_tried", "failed", "delivered" or "delivered_repeatedly".
    """
    data = Dataset(spark, inputs)
    expected = explode_sides(
        data.match_topic.read(spark).select(*RECORD_KEY).distinct()
    ).withColumn("owed", lit(True))
    status = (
        when(col("owed").isNull(), "unexplained")
        .when(col("attempts") == 0, "never_tried")
        .when(col("successes") == 0, "failed")
        .when(col("successes") == 1, "delivered")
        .otherwise("delivered_repeatedly")
    )
    return (
        expected.join(
            summarize_deliveries(data.mail_attempts().distinct()), MESSAGE_KEY, "full"
        )
        .fillna(0, ["attempts", "successes"])
        .select(
            *MESSAGE_KEY,
            "attempts",
            "successes",
            "first_sent_at",
            status.alias("status"),
        )
    )


def mail_delivery_by_domain(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate delivery outcomes by day and mail domain.

    Returns the total, accepted, permanently refused and deferred attempt counts and the ``failure_rate``
    per UTC day and domain. Recipients without a domain are grouped under the empty domain.
    """
    failed = ~col("sent")
    permanent = is_permanent(col("reply_code"))
    return (
        Dataset(spark, inputs)
        .mail_attempts()
        .distinct()
        .groupBy(
            utc_date("attempted_at").alias("attempt_day"),
            mail_domain(col("recipient")).alias("mail_domain"),
        )
        .agg(
            count("*").alias("attempts"),
            count_if("sent").alias("accepted"),
            count_if(failed & permanent).alias("refused"),
            count_if(failed & ~permanent).alias("deferred"),
            (count_if(failed) / count("*")).alias("failure_rate"),
        )
    )


def suppress_dead_mailboxes(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    min_refusals: int = 2,
) -> DataFrame:
    """List the mailboxes with repeated hard bounces so that no more mail is sent to them.

    Overwrites and returns the ``suppression_list``: each mailbox with at least ``min_refusals`` hard
    bounces since its last successful delivery, with the timestamps of the first such bounce and of that delivery.
    """
    mail_log = Dataset(spark, inputs).mail_attempts()
    attempts = mail_log.withColumn("mailbox", normalize_email(col("recipient"))).dropna(
        subset="mailbox"
    )
    last_successes = (
        attempts.filter("sent")
        .groupBy("mailbox")
        .agg(F.max("attempted_at").alias("last_sent_at"))
    )
    hard_bounces = attempts.filter(
        ~col("sent") & is_permanent(col("reply_code"))
    ).distinct()
    suppressed = (
        join_summary(hard_bounces, last_successes, ["mailbox"], "left")
        .filter(
            col("last_sent_at").isNull() | (col("attempted_at") > col("last_sent_at"))
        )
        .groupBy("mailbox")
        .agg(
            count("*").alias("refusals"),
            F.min("attempted_at").alias("refused_since"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
        .filter(col("refusals") >= min_refusals)
    )
    return replace_table(
        suppressed, f"{resolve_output_folder(spark, output)}/suppression_list"
    )


def approx_mail_delay_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate daily quantiles of the delay between a match announcement and its mail delivery.

    Returns, per UTC day of announcement, the exact delivered message count, the maximum delay, and
    the approximate median, 95th and 99th percentiles from a bounded-size sketch.
    """
    data = Dataset(spark, inputs)
    sent = (
        data.mail_attempts()
        .filter("sent")
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("attempted_at").alias("sent_at"))
    )
    matches = deduplicate_records(data.match_topic.read(spark).drop("payload"))
    delay_ms = millis_between("ts", "sent_at")
    quantiles = percentile_approx(
        delay_ms, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sent.join(matches, RECORD_KEY)
        .groupBy(utc_date("ts").alias("match_day"))
        .agg(
            count("*").alias("messages"),
            F.max(delay_ms).alias("max_ms"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
