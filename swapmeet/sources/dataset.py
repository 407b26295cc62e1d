"""Access to the jobs' input tables."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from swapmeet import schemas
from swapmeet.sources.archive import Archive
from swapmeet.sources.files import Location, repartition_single_file
from swapmeet.sources.store import Collection, Store, open_collection
from swapmeet.sources.topics import Topic, topic_at

# A folder containing each table as ``NAME.parquet``, or a mapping from table name to address.
Inputs = str | Mapping[str, str]

TABLE_SCHEMAS = {
    "stored_offers": schemas.STORED_OFFER,
    "pending_offers": schemas.STORED_OFFER,
    "stored_users": schemas.STORED_USER,
    "offer_topic": schemas.TOPIC_ROW,
    "match_topic": schemas.TOPIC_ROW,
    "archive_lines": schemas.ARCHIVE_LINE,
    "user_changes": schemas.USER_CHANGE,
    "mail_attempts": schemas.MAIL_ATTEMPT,
    "legacy_docs": schemas.LEGACY_DOCUMENT,
    "events": schemas.EVENT,
}


def discover_tables(folder: str) -> dict[str, str]:
    """Map each table name to its address in ``folder``. A table can be a Parquet file or a folder of them."""
    return {table: f"{folder}/{table}.parquet" for table in TABLE_SCHEMAS}


class Dataset:
    """Opens a job's input tables on demand, each with its declared schema."""

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self.spark = spark
        self._addresses = (
            inputs if isinstance(inputs, Mapping) else discover_tables(inputs)
        )

    def address(self, table: str) -> str:
        if table not in self._addresses:
            raise ValueError(
                f"this job reads the table {table}, but no address was given for it"
            )
        return self._addresses[table]

    @property
    def offers(self) -> Collection:
        return replace(self._collection("stored_offers"), needs_key=True)

    @property
    def users(self) -> Collection:
        return replace(self._collection("stored_users"), needs_key=True)

    def pending_offers(self) -> DataFrame | None:
        """Read the offers waiting to be added to the store, or return None if this optional table is absent."""
        if "pending_offers" not in self._addresses:
            return None
        pending = self._collection("pending_offers")
        return (
            None
            if pending.path and not Location(self.spark, pending.path).exists()
            else pending.read(self.spark)
        )

    def store(self, contacts: bool = True) -> Store:
        """Return the collections as a ``Store`` for matchers, which do not require document keys."""
        scan_users = self._collection("stored_users").scan if contacts else None
        return Store(self._collection("stored_offers").scan, scan_users)

    @property
    def offer_topic(self) -> Topic:
        return topic_at(self.address("offer_topic"))

    @property
    def match_topic(self) -> Topic:
        return topic_at(self.address("match_topic"))

    def archive_lines(self) -> DataFrame:
        """Read the archive lines table or, with the option ``format=archive``, the archiver's JSON output folder."""
        lines = self._collection("archive_lines")
        if lines.format == "archive":
            return Archive(lines.path).read_lines(self.spark)
        return repartition_single_file(
            lines.read(self.spark), lines.path, ["file_name", "line_no"]
        )

    def user_changes(self) -> DataFrame:
        return self._collection("user_changes").read(self.spark)

    def mail_attempts(self) -> DataFrame:
        return self._collection("mail_attempts").read(self.spark)

    def legacy_documents(self) -> DataFrame:
        documents = self._collection("legacy_docs")
        return repartition_single_file(
            documents.read(self.spark), documents.path, ["doc_id"]
        )

    def _collection(self, table: str) -> Collection:
        return open_collection(self.address(table), TABLE_SCHEMAS[table])
