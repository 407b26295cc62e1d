"""SQL interface to offers and users, for analysts."""

from pyspark.sql import DataFrame, SparkSession

from swapmeet.operators.records import decode_rows
from swapmeet.operators.sql_views import DEFAULT_MATCH_SQL, run_statement
from swapmeet.schemas import OFFER
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.workspace import materialize


def match_offers_by_sql(
    spark: SparkSession, inputs: Inputs, statement: str = DEFAULT_MATCH_SQL
) -> DataFrame:
    """Run a SQL statement over offers and users, by default the two-way match without contact details.

    The statement can use the views ``offer_events``, ``db_offers``, ``db_users`` and ``suiting_texts``
    (matching combinations of ``streamGive, streamTake, dbGive, dbTake``), and the function
    ``accepts(take, give)``. These remain registered in the session.
    """
    data = Dataset(spark, inputs)
    events = materialize(decode_rows(data.offer_topic.read(spark), OFFER))
    return run_statement(
        statement, events, data.offers.scan(spark), data.users.scan(spark)
    )
