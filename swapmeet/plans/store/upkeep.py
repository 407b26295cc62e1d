"""Jobs that incrementally update copies of the stored collections."""

from pyspark.sql import DataFrame, SparkSession

from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.streaming.upserter import OfferUpserter
from swapmeet.tables.offer_cache import OfferCache
from swapmeet.tables.users import UsersTable
from swapmeet.workspace import resolve_output_folder


def upsert_offer_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert the stream of new and edited offers into the offers collection.

    Returns one row per guid: its latest record, falling back to its latest stored document, with ``origin``
    set to "topic" or "store". Records without a guid or a valid user id are written to ``quarantine``.
    """
    data = Dataset(spark, inputs)
    return OfferUpserter(spark, resolve_output_folder(spark, output)).drain(
        data.offer_topic, data.offers.scan
    )


def apply_user_changes(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Apply the CDC feed of inserts, updates and deletes to the users collection.

    The highest ``change_id`` per document takes precedence, including across runs. Returns the remaining
    documents, with ``changed`` set where their values come from the feed.
    """
    data = Dataset(spark, inputs)
    users = UsersTable(spark, f"{resolve_output_folder(spark, output)}/users").seed(
        data.users.read(spark)
    )
    users.apply(data.user_changes())
    return users.read()


def refresh_offer_cache(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    poll_times: tuple[str, ...] = ("2024-02-10", "2024-02-20", "2024-03-01"),
) -> DataFrame:
    """Refresh the cache of the last month's offers, fetching only those updated since the previous poll.

    Polls the store as of each time in ``poll_times``, skipping polls completed by an earlier run.
    Returns the cached offers, each with the time of the poll that fetched it.
    """
    cache = OfferCache(
        spark, resolve_output_folder(spark, output), Dataset(spark, inputs).offers.scan
    )
    for poll_time in poll_times:
        cache.poll(poll_time)
    return cache.read()
