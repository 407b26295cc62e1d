"""A publisher driven by a SQL statement, so its logic can be updated without code changes."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from swapmeet.functions.codec import encode_json
from swapmeet.operators.records import decode_rows
from swapmeet.operators.sql_views import run_statement
from swapmeet.schemas import OFFER
from swapmeet.sources.store import Store
from swapmeet.sources.topics import Topic
from swapmeet.streaming.runner import Batch, RunSettings, start_batches


def start_sql_publisher(
    spark: SparkSession,
    source: Topic,
    store: Store,
    statement: str,
    sink: Topic,
    settings: RunSettings,
) -> StreamingQuery:
    """Run the statement on each offer batch and the store's current offers and users, and publish the rows as JSON."""

    def publish_batch(batch: Batch) -> None:
        result = run_statement(
            statement, batch.rows, store.offers(spark), store.users(spark)
        )
        sink.publish(
            result.select(encode_json(result.schema).alias("payload")),
            batch.query_id,
            batch.id,
        )

    incoming = decode_rows(source.stream(spark, settings.fail_on_data_loss), OFFER)
    return start_batches("SqlPublisher", incoming, publish_batch, settings)
