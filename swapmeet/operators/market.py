"""Market model of the stored offers: distinct takes and gives, their ids, and which takes accept which gives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id

from swapmeet.operators.channels import assign_channels, routes
from swapmeet.operators.pattern_join import PatternJoinResult, join_patterns
from swapmeet.workspace import materialize_all


def market_terms(offers: DataFrame) -> PatternJoinResult:
    """Return the distinct takes and gives of the offers, and their accepted pairs.

    ``takes`` has ``take_id, take, take_uses, valid`` and ``gives`` has ``give_id, give, give_uses``,
    where the ``*_uses`` columns count offers. Take ids are even and give ids are odd, so they never collide.
    """

    def build_terms(role: str, parity: int) -> DataFrame:
        term_counts = (
            offers.dropna(subset=role)
            .groupBy(role)
            .agg(count("*").alias(f"{role}_uses"))
        )
        # The pattern join materializes the terms before reading them, which keeps these ids stable.
        return term_counts.withColumn(
            f"{role}_id", monotonically_increasing_id() * 2 + parity
        )

    return join_patterns(build_terms("take", 0), build_terms("give", 1))


class Market:
    """Base tables for analyses of the whole offer network.

    ``takes``, ``gives`` and ``undecided`` come from ``market_terms``. ``accepted`` has the ids and usage counts of
    its pairs, from which ``assign_channels`` derives ``channels``. ``offers`` has ``doc_id, user_id, take_id,
    give_id``, with a null id for a null text, and a ``valid`` flag for the take.
    """

    def __init__(self, stored_offers: DataFrame):
        self.takes, self.gives, pairs, self.undecided = market_terms(stored_offers)
        offers_with_ids = (
            stored_offers.join(
                self.takes.select("take", "take_id", "valid"), "take", "left"
            )
            .join(self.gives.select("give", "give_id"), "give", "left")
            .select(
                "doc_id",
                "user_id",
                "take_id",
                "give_id",
                coalesce("valid", lit(False)).alias("valid"),
            )
        )
        accepted = pairs.select("take_id", "give_id", "take_uses", "give_uses")
        self.accepted, self.offers = materialize_all(accepted, offers_with_ids)
        self.channels = assign_channels(self.accepted)

    def routes(self) -> DataFrame:
        """Return ``doc_id, user_id, wants, has`` for each combination of an offer's take and give channels."""
        return routes(self.offers.drop("valid"), self.channels)
