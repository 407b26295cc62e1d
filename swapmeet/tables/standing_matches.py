"""Currently active matches between pairs of offers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from swapmeet.operators.records import latest
from swapmeet.sources.outputs import AppendTable, MergeTable

PAIR_KEY = ["guid_a", "guid_b"]
_CHANGE_SCHEMA = "guid_a string, guid_b string, stands boolean, batch_id long"


class ActiveMatches:
    """A table of ``guid_a, guid_b`` pairs, where the latest change to a pair determines whether it is active.

    Each sync records a hash of every input offer so that the next run can detect changed GUIDs.
    If a run fails before recording the hashes, all GUIDs must be treated as potentially changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        get_latest_changes = partial(latest, keys=PAIR_KEY, order=["batch_id"])
        self._table = MergeTable(
            spark, f"{folder}/standing", _CHANGE_SCHEMA, get_latest_changes
        )
        self._matched = AppendTable(
            spark, f"{folder}/matched_offers", "offer_guid string, digest long"
        )

    def changed_guids(self, offers: DataFrame) -> DataFrame | None:
        """Return the GUIDs added, removed or with modified text since the last batch, or None if unknown."""
        if not self._matched.has_batch(self._last_batch_id()):
            return None
        previous_hashes = self._matched.read_batch(self._last_batch_id())
        return _diff_snapshots(_hash_offers(offers), previous_hashes).select(
            "offer_guid"
        )

    def bring_to(
        self, pairs: DataFrame, offers: DataFrame, guids: DataFrame | None = None
    ) -> None:
        """Sync the table to ``pairs``, the distinct matches among ``offers``, by merging only the differences.

        If ``guids`` is given, ``pairs`` must be all matches involving those GUIDs; other matches are left unchanged.
        """
        active_pairs = self.read()
        if guids is not None:
            matches_on_a, matches_on_b = (
                active_pairs.join(guids.toDF(key), key, "semi") for key in PAIR_KEY
            )
            active_pairs = matches_on_a.unionByName(matches_on_b).distinct()
        self.apply(_diff_snapshots(pairs.select(*PAIR_KEY), active_pairs))
        self._matched.append(_hash_offers(offers), self._last_batch_id())

    def apply(self, changes: DataFrame) -> None:
        """Activate or deactivate pairs according to their ``stands`` flag."""
        batch_id = self._table.next_batch_id()
        self._table.merge(
            changes.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().filter("stands").select(*PAIR_KEY)

    def _last_batch_id(self) -> int:
        return self._table.next_batch_id() - 1


def _hash_offers(offers: DataFrame) -> DataFrame:
    return offers.select("offer_guid", xxhash64("give", "take").alias("digest"))


def _diff_snapshots(now: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``stands`` true for added rows and false for removed rows."""
    signed_rows = now.withColumn("vote", lit(1)).unionByName(
        previous.withColumn("vote", lit(-1))
    )
    diff = (
        signed_rows.groupBy(*now.columns)
        .agg(F.sum("vote").alias("vote"))
        .filter(col("vote") != 0)
    )
    return diff.select(*now.columns, (col("vote") > 0).alias("stands"))
