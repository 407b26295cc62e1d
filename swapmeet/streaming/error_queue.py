"""Error queue of messages for which every delivery attempt has failed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from swapmeet.operators.deliveries import (
    DELIVERY,
    MESSAGE_KEY,
    combine_deliveries,
    summarize_deliveries,
    is_permanent,
)
from swapmeet.schemas import MAIL_ATTEMPT
from swapmeet.sources.addresses import parse_address
from swapmeet.sources.outputs import MergeTable
from swapmeet.sources.topics import stream_parquet
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service


class ErrorQueue(Service):
    """Streams the mailer's log and maintains the queue of undelivered messages.

    Successful deliveries are also tracked, so a failure that arrives after a success does not requeue the message.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._messages = MergeTable(
            spark, f"{folder}/queue", DELIVERY, combine_deliveries
        )

    def start(self, log_address: str, *, settings: RunSettings) -> StreamingQuery:
        path, options = parse_address(log_address)
        attempts = stream_parquet(
            self.spark, path, MAIL_ATTEMPT, settings.fail_on_data_loss, **options
        )
        return self._follow(attempts.dropDuplicates(["attempt_id"]), settings)

    def read(self) -> DataFrame:
        """Return each undelivered message with its latest attempt and that attempt's failure ``reason``."""
        reason = (
            when(col("last.recipient").isNull(), "no_recipient")
            .when(is_permanent(col("last.reply_code")), "permanent")
            .otherwise("temporary")
        )
        return (
            self._messages.read()
            .filter(col("successes") == 0)
            .select(
                *MESSAGE_KEY,
                "last.recipient",
                "attempts",
                col("last.attempted_at").alias("last_attempt_at"),
                "last.reply_code",
                reason.alias("reason"),
            )
        )

    def _process(self, batch: Batch) -> None:
        self._messages.merge(summarize_deliveries(batch.rows), batch.id)
