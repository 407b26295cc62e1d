"""Recommend takes using neighbourhood-based collaborative filtering.

Each word in a user's takes is an interest. Users who share an interest form a neighbourhood, which
recommends its members' takes containing that word. A take gets its highest score across neighbourhoods,
so a user's best takes are among the top few unseen takes of each neighbourhood, and only those are
scored. The cost scales with the number of offers, even under skew such as one dealer holding a third of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    every,
    explode,
    isnotnull,
    least,
    lit,
    regexp_replace,
    when,
)

from swapmeet.functions.text import distinct_words
from swapmeet.operators.joins import join_summary, never_broadcast
from swapmeet.operators.offers import to_store_columns
from swapmeet.operators.ordered import first_rows, explode_sequence, with_row_number
from swapmeet.operators.records import decode_rows
from swapmeet.plans.learning.quality import report_quality
from swapmeet.schemas import OFFER, select_fields
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.workspace import (
    materialize,
    materialize_counted,
    materialize_measured,
    resolve_output_folder,
)

# Score of the most popular take. Popular takes are only a fallback when neighbourhoods yield too few candidates.
_POPULARITY_SCORE = 0.01
# A take's internal item ID is its position in the popularity ranking, most popular first.
_USER_ITEM_KEY = ["user_id", "position"]
# Candidates compress so well that Spark, which sizes tasks by shuffle bytes, would assign many millions to one task.
_CANDIDATES_PER_TASK = 500_000


def recommend_takes(
    spark: SparkSession, inputs: Inputs, output: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend new takes to each user based on the takes of similar users.

    Returns the ``recommendations`` table: for each user with a stored take, the top ``count`` takes
    they have not used, with rank and score. Trains on stored offers only. The offer topic is used to
    count hits for the model and for a popularity baseline, which are written to ``quality``.
    """
    data = Dataset(spark, inputs)
    output = resolve_output_folder(spark, output)
    user_takes = materialize(
        data.offers.scan(spark)
        .dropna(subset="take")
        .select("user_id", "take")
        .distinct()
    )
    take_ranks = _rank_by_popularity(user_takes)
    interactions, interaction_count = materialize_counted(
        user_takes.join(take_ranks, "take")
    )
    popular, popular_count = materialize_counted(
        _recommend_by_popularity(interactions, take_ranks.count(), count)
    )

    neighbourhood_recs, max_neighbourhood_rows = _recommend_from_neighbourhoods(
        interactions, count
    )
    candidates = neighbourhood_recs.union(
        popular.select(*_USER_ITEM_KEY, _POPULARITY_SCORE / col("position"))
    )
    scores = _best_unseen_scores(
        candidates,
        interactions,
        max_neighbourhood_rows + popular_count + interaction_count,
    )
    top_scores = first_rows(
        scores, ["user_id"], [desc("score"), asc("position")], count, "rec_rank"
    )
    recommendations = top_scores.join(take_ranks, "position").select(
        "user_id", "rec_rank", "take", "score"
    )
    recommendations = replace_table(recommendations, f"{output}/recommendations")

    hits = _count_hits(
        recommendations,
        popular.join(take_ranks, "position"),
        data.offer_topic.read(spark),
    )
    report_quality("take recommendations", hits, output)
    return recommendations


def _rank_by_popularity(user_takes: DataFrame) -> DataFrame:
    """Return ``take, position``, ranked by descending user count."""
    user_counts = user_takes.groupBy("take").count()
    return materialize(
        with_row_number(user_counts, [desc("count"), asc("take")], "position").drop(
            "count"
        )
    )


def _best_unseen_scores(
    candidates: DataFrame, interactions: DataFrame, rows: int
) -> DataFrame:
    """Return each unseen candidate's highest ``score``. ``rows`` is an upper bound on the combined input row count."""
    num_partitions = max(
        rows // _CANDIDATES_PER_TASK + 1,
        interactions.sparkSession.sparkContext.defaultParallelism,
    )
    combined = candidates.unionByName(
        interactions.select(*_USER_ITEM_KEY), allowMissingColumns=True
    ).repartition(num_partitions, *_USER_ITEM_KEY)
    unseen_score = when(every(isnotnull("score")), F.max("score"))
    return (
        combined.groupBy(*_USER_ITEM_KEY)
        .agg(unseen_score.alias("score"))
        .dropna(subset="score")
    )


def _recommend_from_neighbourhoods(
    interactions: DataFrame, count: int
) -> tuple[DataFrame, int]:
    """Return enough ``user_id, position, score`` candidates per user and neighbourhood for ``count`` unseen takes.

    Also returns an upper bound on the number of candidate rows.
    """
    without_escapes = regexp_replace("take", r"\\.", " ")
    tokens = materialize(
        interactions.select(
            *_USER_ITEM_KEY, explode(distinct_words(without_escapes)).alias("word")
        )
    )
    user_word_counts = tokens.groupBy("user_id", "word").agg(F.count("*").alias("own"))
    interests, max_rows = materialize_measured(
        user_word_counts, F.sum(col("own") + count)
    )
    votes = materialize(
        tokens.groupBy("word", "position").agg(F.count("*").alias("votes"))
    )
    ranked = materialize(
        with_row_number(votes, [asc("word"), desc("votes"), asc("position")], "place")
    )
    neighbourhoods = ranked.groupBy("word").agg(
        F.min("place").alias("top"),
        F.count("*").alias("takes"),
        F.sum("votes").alias("all_votes"),
    )
    depth = least(col("own") + count, "takes")
    lookups = explode_sequence(
        join_summary(interests, neighbourhoods, ["word"]), depth, "rank"
    )
    candidates = never_broadcast(
        lookups.withColumn("place", col("top") + col("rank") - 1)
    ).join(ranked, "place")
    return (
        candidates.select(
            *_USER_ITEM_KEY,
            (col("own") * col("votes") / col("all_votes")).alias("score"),
        ),
        max_rows or 0,
    )


def _recommend_by_popularity(
    interactions: DataFrame, num_takes: int, count: int
) -> DataFrame:
    """Return the positions of the ``count`` most popular takes that each user has not used."""
    # For a user with n takes, the top n + ``count`` positions contain enough unseen takes.
    depths = interactions.groupBy("user_id").agg(
        least(F.count("*") + count, lit(num_takes)).alias("depth")
    )
    unseen = (
        explode_sequence(depths, col("depth"), "position")
        .select(*_USER_ITEM_KEY)
        .join(interactions, _USER_ITEM_KEY, "anti")
    )
    return first_rows(unseen, ["user_id"], [asc("position")], count, "rank").drop(
        "rank"
    )


def _count_hits(
    model_recs: DataFrame, baseline_recs: DataFrame, offer_rows: DataFrame
) -> DataFrame:
    """Return one row counting the model and baseline recommendations that their users went on to post."""
    join_keys = ["user_id", "take"]
    posted = (
        to_store_columns(
            decode_rows(offer_rows, select_fields(OFFER, "userId", "take"))
        )
        .select(*join_keys)
        .distinct()
    )
    all_recs = model_recs.select(*join_keys, lit(True).alias("by_model")).union(
        baseline_recs.select(*join_keys, lit(False))
    )
    return all_recs.join(posted, join_keys, "semi").agg(
        count_if("by_model").alias("model_hits"),
        count_if(~col("by_model")).alias("baseline_hits"),
    )
