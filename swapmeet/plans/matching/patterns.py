"""Jobs that analyze the take patterns from both the offer topic and the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    when,
)

from swapmeet.functions.hazards import detect_hazard, worst_case_steps
from swapmeet.functions.patterns import is_valid
from swapmeet.operators.market import market_terms
from swapmeet.operators.offers import to_store_columns
from swapmeet.operators.records import decode_records
from swapmeet.schemas import OFFER
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.workspace import materialize, resolve_output_folder, run_concurrently


def accepted_term_pairs(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the lookup table of distinct takes and the gives they accept, from which all matches can be derived.

    Returns the ``pairs`` table (``take, give``) and writes ``rejected_patterns`` (``take, reason``). The reason is
    ``bad_pattern`` for an invalid take, or ``undecided_pattern`` for one that could not be evaluated safely
    against some give. An undecided pattern's other pairs are still included.
    """
    terms = market_terms(_union_posted_and_stored_offers(Dataset(spark, inputs)))
    invalid = terms.takes.filter(~col("valid")).select(
        "take", lit("bad_pattern").alias("reason")
    )
    undecided = terms.undecided.select(
        "take", lit("undecided_pattern").alias("reason")
    ).distinct()
    output = resolve_output_folder(spark, output)
    pairs, _ = run_concurrently(
        spark,
        lambda: replace_table(terms.pairs.select("take", "give"), f"{output}/pairs"),
        lambda: replace_table(invalid.union(undecided), f"{output}/rejected_patterns"),
    )
    return pairs


def screen_runaway_patterns(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    step_budget: float = 1e9,
    min_length: int = 2000,
) -> DataFrame:
    """Quarantine valid patterns that could stall or crash matching, using static analysis only.

    Checks the store, the offer topic and any pending offers awaiting admission.
    Returns every distinct valid take with its offer and user counts, its worst-case step count on a
    text as long as the longest give (at least ``min_length``), and the ``hazard`` for which it is
    quarantined, if any. The ``quarantine`` table can be passed to the matcher as its blocklist of takes.
    """
    data, take = Dataset(spark, inputs), col("take")
    offers = _union_posted_and_stored_offers(data)
    if (pending := data.pending_offers()) is not None:
        offers = offers.union(pending.select(*offers.columns))
    text_length = max(offers.agg(F.max(length("give"))).first()[0] or 0, min_length)
    over_budget = when(col("worst_case_steps") > step_budget, "too_many_steps")
    screened = materialize(
        offers.groupBy("take")
        .agg(count("*").alias("offers"), count_distinct("user_id").alias("users"))
        .filter(is_valid(take))
        .withColumn("worst_case_steps", worst_case_steps(take, text_length))
        .withColumn("hazard", coalesce(detect_hazard(take), over_budget))
        .withColumn("quarantined", col("hazard").isNotNull())
    )
    replace_table(
        screened.filter("quarantined"),
        f"{resolve_output_folder(spark, output)}/quarantine",
    )
    return screened


def _union_posted_and_stored_offers(data: Dataset) -> DataFrame:
    fields = ["user_id", "give", "take"]
    posted = to_store_columns(decode_records(data.offer_topic.read(data.spark), OFFER))
    return materialize(posted.select(*fields)).union(
        data.offers.scan(data.spark).select(*fields)
    )
