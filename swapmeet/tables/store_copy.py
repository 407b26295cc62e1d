"""Incrementally updated replicas of the last month's offers and of all users."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swapmeet.functions.times import timestamp_literal, month_before
from swapmeet.operators.offers import OFFER_FIELDS, get_latest_edits
from swapmeet.operators.records import decode_rows, latest
from swapmeet.operators.users import (
    USER_VERSION,
    versions_from_changes,
    newest_versions,
    versions_from_store,
)
from swapmeet.schemas import OFFER, STORED_OFFER, extend_schema
from swapmeet.sources.dataset import Dataset
from swapmeet.sources.outputs import AppendTable, MergeTable
from swapmeet.sources.store import Store
from swapmeet.workspace import materialize_all, materialize_counted

_REPLICA_OFFER_SCHEMA = extend_schema(STORED_OFFER, edit="boolean")


@dataclass(frozen=True)
class ChangeLogStore:
    """A store represented by collection snapshots and logs of subsequent changes.

    Both methods return the changes in ``[since, now)``. If ``since`` is None, they perform a full load.
    """

    data: Dataset

    def changed_offers(self, since: Column | None, now: Column) -> DataFrame:
        """Return changed offers. A row flagged ``edit`` supersedes all other rows with the same GUID."""
        spark = self.data.spark
        updated = (
            self.data.store().offers(spark).filter(_in_period("updated_at", since, now))
        )
        updated, count = materialize_counted(
            updated.filter(col("updated_at") >= month_before(now))
        )
        if count:
            updated = updated.join(self._edits(None, now), "offer_guid", "anti")
        return updated.withColumn("edit", lit(False)).unionByName(
            self._edits(since, now), allowMissingColumns=True
        )

    def changed_users(self, since: Column | None, now: Column) -> DataFrame:
        changes = versions_from_changes(
            self.data.user_changes().filter(_in_period("changed_at", since, now))
        )
        if since is not None:
            return changes
        return changes.unionByName(
            versions_from_store(self.data.users.read(self.data.spark))
        )

    def _edits(self, since: Column | None, now: Column) -> DataFrame:
        messages = self.data.offer_topic.read(self.data.spark).filter(
            _in_period("ts", since, now)
        )
        edits = get_latest_edits(decode_rows(messages, OFFER))
        return edits.select(
            *OFFER_FIELDS, col("ts").alias("updated_at"), lit(True).alias("edit")
        )


class StoreReplica:
    """Offer and user replicas, versioned by zero-based poll ID and persisted across runs."""

    def __init__(self, spark: SparkSession, folder: str, store: ChangeLogStore):
        self.spark = spark
        self.folder = folder
        self.store = store
        self._polls = AppendTable(spark, f"{folder}/polls", "time string")
        self._users = MergeTable(
            spark, f"{folder}/users", USER_VERSION, newest_versions
        )

    def poll(self, poll_id: int, cutoff_time: str) -> None:
        """Fetch and merge changes before an ISO timestamp. A retry resumes the poll with its original cutoff."""
        self._polls.append(
            self.spark.range(0, 1, numPartitions=1).select(
                lit(cutoff_time).alias("time")
            ),
            poll_id,
        )
        if self._users.next_batch_id() <= poll_id:
            since = timestamp_literal(self.time_of(poll_id - 1)) if poll_id else None
            now = timestamp_literal(self.time_of(poll_id))
            self._offers(now).merge(self.store.changed_offers(since, now), poll_id)
            self._users.merge(self.store.changed_users(since, now), poll_id)

    def time_of(self, poll_id: int) -> str:
        return self._polls.read_batch(poll_id).first()["time"]

    def as_of(self, poll_id: int) -> Store:
        users = self._users.read(as_of=poll_id).filter(
            ~col("deleted") & (col("user_id") > 0)
        )
        offers, users = materialize_all(
            self._offers(timestamp_literal(self.time_of(poll_id))).read(as_of=poll_id),
            users,
        )
        return Store(lambda _: offers, lambda _: users)

    def _offers(self, now: Column) -> MergeTable:
        return MergeTable(
            self.spark,
            f"{self.folder}/offers",
            _REPLICA_OFFER_SCHEMA,
            partial(_get_current_offers, now=now),
        )


def _get_current_offers(rows: DataFrame, now: Column) -> DataFrame:
    recent = rows.filter(col("updated_at") >= month_before(now))
    edits = latest(recent.filter("edit"), ["offer_guid"], ["updated_at"])
    return (
        recent.filter(~col("edit")).join(edits, "offer_guid", "anti").unionByName(edits)
    )


def _in_period(timestamp_col: str, since: Column | None, now: Column) -> Column:
    return (col(timestamp_col) < now) & (
        lit(True) if since is None else col(timestamp_col) >= since
    )
