"""A replica of the users collection, updated from its change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swapmeet.operators.users import (
    USER_VERSION,
    versions_from_changes,
    newest_versions,
    versions_from_store,
)
from swapmeet.schemas import STORED_USER
from swapmeet.sources.outputs import MergeTable


class UsersTable:
    """A table with one row per user document.

    Deletes are retained as tombstones so that older, late-arriving changes cannot undo them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, USER_VERSION, newest_versions)

    def seed(self, stored_users: DataFrame) -> "UsersTable":
        """Load the initial snapshot, unless the table is already initialized."""
        self._table.merge(versions_from_store(stored_users), batch_id=0)
        return self

    def apply(self, changes: DataFrame) -> None:
        """Merge change feed rows, which may be duplicated or out of order."""
        self._table.merge(versions_from_changes(changes))

    def read(self) -> DataFrame:
        """Return non-deleted documents; ``changed`` marks those whose values come from the change feed."""
        active_users = self._table.read().filter(~col("deleted"))
        return active_users.select(
            *STORED_USER.names, col("change_id").isNotNull().alias("changed")
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return current users with a positive ID. Matches the reader signature that ``Store`` expects."""
        return self.read().filter(col("user_id") > 0)
