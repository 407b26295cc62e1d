"""Services that render published matches as emails in an outbox table. The mailer handles delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from swapmeet.functions.text import normalize_email
from swapmeet.operators.joins import join_summary, bloom_prefilter
from swapmeet.operators.notifications import MAIL_SCHEMA, render_mails
from swapmeet.operators.records import decode_records, decode_rows
from swapmeet.schemas import MATCH, RECORD_ORDER
from swapmeet.sources.outputs import AppendTable, MergeTable
from swapmeet.sources.store import Scan
from swapmeet.sources.topics import Topic
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service
from swapmeet.workspace import materialize_counted, run_concurrently

_PAIR_KEY = ["recipient", "own_guid", "partner_guid"]
_PAIR_SCHEMA = "recipient string, own_guid string, partner_guid string"


class Notifier(Service):
    """Queues two emails in the ``outbox`` for every row of the match topic.

    An email goes to ``rejects`` instead, with a ``reason``, if it has no recipient or if its normalized
    address is on the suppression list. The list is optional and is re-read for every batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.outbox = AppendTable(spark, f"{folder}/outbox", MAIL_SCHEMA)
        self.rejects = AppendTable(
            spark, f"{folder}/rejected_mails", f"{MAIL_SCHEMA}, reason string"
        )
        self._suppressed: Scan | None = None

    def start(
        self,
        source: Topic,
        suppression_list: Scan | None = None,
        *,
        settings: RunSettings,
    ) -> StreamingQuery:
        self._suppressed = suppression_list
        return self._follow(
            decode_rows(source.stream(self.spark, settings.fail_on_data_loss), MATCH),
            settings,
        )

    def read(self) -> DataFrame:
        return self.outbox.read()

    def _process(self, batch: Batch) -> None:
        mails = self._with_reason_to_reject(render_mails(batch.rows))
        is_rejected = col("reason").isNotNull()
        run_concurrently(
            self.spark,
            lambda: self.outbox.append(mails.filter(~is_rejected), batch.id),
            lambda: self.rejects.append(mails.filter(is_rejected), batch.id),
        )

    def _with_reason_to_reject(self, mails: DataFrame) -> DataFrame:
        reason = when(col("recipient").isNull(), "no_recipient")
        if self._suppressed:
            suppressed = (
                self._suppressed(self.spark)
                .select("mailbox", lit(True).alias("listed"))
                .distinct()
            )
            mails = join_summary(
                mails.withColumn("mailbox", normalize_email(col("recipient"))),
                suppressed,
                ["mailbox"],
                "left",
            )
            reason = reason.when(col("listed"), "suppressed")
        return mails.withColumn("reason", reason)


class OncePerPairNotifier(Service):
    """Deduplicates notifications, queuing only the first email for each recipient and offer pair."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.outbox = AppendTable(
            spark, f"{folder}/outbox", f"{_PAIR_SCHEMA}, subject string, body string"
        )
        self._told = MergeTable(
            spark,
            f"{folder}/told",
            f"{_PAIR_SCHEMA}, ts timestamp, mails long",
            _aggregate_mail_counts,
        )

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        return self._follow(
            decode_records(
                source.stream(self.spark, settings.fail_on_data_loss), MATCH
            ),
            settings,
        )

    def read(self) -> DataFrame:
        """Return the earliest match timestamp and suppressed duplicate count per recipient and offer pair."""
        suppressed_count = (col("mails") - 1).alias("suppressed")
        return self._told.read().select(
            *_PAIR_KEY, col("ts").alias("first_ts"), suppressed_count
        )

    def _process(self, batch: Batch) -> None:
        earliest = min_by(
            struct("ts", "subject", "body"), struct(*RECORD_ORDER, "side")
        )
        candidates, candidate_count = materialize_counted(
            render_mails(batch.rows)
            .dropna(subset=_PAIR_KEY)
            .groupBy(*_PAIR_KEY)
            .agg(earliest.alias("earliest"), count("*").alias("mails"))
            .select(*_PAIR_KEY, "earliest.*", "mails")
        )
        notified = self._told.read(
            narrow=lambda rows: bloom_prefilter(
                rows, candidates, _PAIR_KEY, candidate_count
            )
        )
        # Write the outbox first so replays are safe: either the deduplication state does not contain
        # this batch's pairs yet, or the outbox already has the batch.
        self.outbox.append(candidates.join(notified, _PAIR_KEY, "anti"), batch.id)
        self._told.merge(candidates, batch.id)


def _aggregate_mail_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_PAIR_KEY).agg(
        F.min("ts").alias("ts"), F.sum("mails").alias("mails")
    )
