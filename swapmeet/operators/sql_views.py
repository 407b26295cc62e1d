"""Expose offers and users to SQL statements through temporary views and a SQL function.

* ``offer_events``: decoded rows of the offer topic.
* ``db_offers`` and ``db_users``: the stored documents of real users.
* ``suiting_texts``: a bridge table of the matching ``streamGive, streamTake, dbGive, dbTake`` combinations,
  used to pair offers with equi-joins. It is computed only if the statement references it.
* ``accepts(take, give)``: like ``give RLIKE take``, but false for nulls, invalid patterns and searches that
  overflow the stack. A join on it is a nested loop, and unlike ``suiting_texts`` it does not reject slow searches.
"""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swapmeet.functions.patterns import ACCEPTS_FUNCTION
from swapmeet.operators.matching import build_offer_indexes, match_offer_groups

DEFAULT_MATCH_SQL = """
    SELECT e.offerGuid AS streamOfferGuid, e.userId AS streamUserId, e.give AS streamGive, e.take AS streamTake,
           o.offer_guid AS dbOfferGuid, o.user_id AS dbUserId, o.give AS dbGive, o.take AS dbTake
    FROM offer_events e
    JOIN suiting_texts s ON s.streamGive = e.give AND s.streamTake = e.take
    JOIN db_offers o ON o.give = s.dbGive AND o.take = s.dbTake
"""

# Temp views are session-scoped, so each statement must be resolved before another thread can replace its views.
_temp_view_lock = Lock()


def run_statement(
    statement: str, events: DataFrame, offers: DataFrame, users: DataFrame
) -> DataFrame:
    """Register the inputs as temp views and return the statement's result. The views remain in the session."""
    spark = events.sparkSession
    views = {"offer_events": events, "db_offers": offers, "db_users": users}
    if "suiting_texts" in statement.lower():
        views["suiting_texts"] = _match_text_pairs(events, offers)
    with _temp_view_lock:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        spark.sql(ACCEPTS_FUNCTION)
        return spark.sql(statement)


def _match_text_pairs(events: DataFrame, offers: DataFrame) -> DataFrame:
    return match_offer_groups(*build_offer_indexes(events, offers)).select(
        col("a.give").alias("streamGive"),
        col("a.take").alias("streamTake"),
        col("b.give").alias("dbGive"),
        col("b.take").alias("dbTake"),
    )
