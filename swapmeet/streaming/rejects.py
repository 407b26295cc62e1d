"""Table of offers rejected by a matcher, with the rejection reason."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from swapmeet.operators.offers import (
    OFFER_FIELDS,
    to_store_columns,
    find_invalid_pattern_offers,
)
from swapmeet.sources.outputs import AppendTable
from swapmeet.streaming.runner import Batch

_REJECTED_OFFER_SCHEMA = """
    msg_partition long, msg_offset long, doc_id long,
    offer_guid string, user_id long, give string, take string, reason string
"""


class RejectedOffers(AppendTable):
    """Records rejected offers: incoming ones with their partition and offset, stored ones when first seen.

    The reason is ``bad_pattern`` if ``take`` is not a valid Java regex, or ``blocked_pattern`` if it is blocklisted.
    ``undecided_pattern`` means it could not be evaluated safely against some ``give`` value; the offer's
    other matches are still published.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/rejected_offers", _REJECTED_OFFER_SCHEMA)
        self._screened: tuple[DataFrame | None, DataFrame | None] = (None, None)

    def add(
        self,
        batch: Batch,
        stored: DataFrame,
        undecided: list[DataFrame],
        blocked: DataFrame | None = None,
    ) -> None:
        """Append the rejects from a batch and the ``stored`` offers.

        ``undecided`` holds the DataFrames reported through ``MatchRule.on_undecided``. Stored patterns
        are not revalidated if ``stored`` and ``blocked`` are the same objects as in the previous batch.
        """
        if self.has_batch(batch.id):
            return

        def find_rejects(offers: DataFrame, skip_validation: bool = False) -> DataFrame:
            to_validate = offers.limit(0) if skip_validation else offers
            allowed = (
                to_validate
                if blocked is None
                else to_validate.join(blocked, "take", "anti")
            )
            rejects = [("bad_pattern", find_invalid_pattern_offers(allowed))]
            rejects += [
                ("undecided_pattern", offers.join(keys_df, ["give", "take"], "semi"))
                for keys_df in undecided
            ]
            rejects += (
                []
                if blocked is None
                else [("blocked_pattern", to_validate.join(blocked, "take", "semi"))]
            )
            return reduce(
                DataFrame.unionByName,
                [df.withColumn("reason", lit(reason)) for reason, df in rejects],
            )

        # A store may not have document IDs, so identify stored offers by all of their fields.
        offer_key = struct("msg_partition", "msg_offset", "doc_id", *OFFER_FIELDS)
        existing = self.read()
        unchanged = stored is self._screened[0] and blocked is self._screened[1]
        stored_rejects = find_rejects(stored, skip_validation=unchanged).unionByName(
            existing.limit(0), allowMissingColumns=True
        )
        new_rejects = stored_rejects.join(
            existing.select(offer_key.alias("listed")),
            offer_key == col("listed"),
            "anti",
        )
        self.append(
            find_rejects(to_store_columns(batch.rows)).unionByName(
                new_rejects, allowMissingColumns=True
            ),
            batch.id,
        )
        self._screened = (stored, blocked)
