"""Reports on the match history: user activity, archive volume, the offer funnel and trader communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    nullif,
    sequence,
    substring_index,
    when,
)

from swapmeet.functions.codec import decode_json
from swapmeet.functions.times import utc_date
from swapmeet.operators.deliveries import MESSAGE_KEY
from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.joins import join_summary
from swapmeet.operators.notifications import explode_sides
from swapmeet.operators.records import (
    decode_match_history,
    any_null,
    decode_records,
    decode_rows,
)
from swapmeet.schemas import MATCH, MATCH_GUIDS, MATCH_USERS, OFFER, select_fields
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.workspace import materialize, resolve_output_folder

# 2**14 HyperLogLog registers give a standard error of 0.8% in 16 KiB per day.
_SKETCH_PRECISION = 14
_EMAIL_COLUMNS = ["streamEmail", "dbEmail"]


def user_match_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each user's full match history from the archive and the match topic.

    Returns, per real user, the match counts for each side, self-matches and in total, the number of
    distinct partners, and the first and last match times. A republished match is counted again.
    """
    sides = explode_sides(
        _get_matched_users(Dataset(spark, inputs)),
        user_id="{own}UserId",
        partner="{other}UserId",
    )
    is_stream_side = col("side") == "stream"
    self_match_count = count_if(is_stream_side & (col("partner") == col("user_id")))
    return (
        sides.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            count_if(is_stream_side).alias("as_stream"),
            count_if(~is_stream_side).alias("as_db"),
            self_match_count.alias("own_matches"),
            (count("*") - self_match_count).alias("matches"),
            count_distinct(nullif("partner", "user_id")).alias("partners"),
            F.min("ts").alias("first_match"),
            F.max("ts").alias("last_match"),
        )
    )


def archive_volume_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up the archive's volume by day, month and year, with a grand total.

    A match is a line with both GUIDs. Returns, per ``period`` such as "2024-01-05", "2024-01", "2024"
    or "all", the counts of lines, matches, distinct matched offer pairs and real users, and matches
    with a missing email address.
    """
    schema = select_fields(
        MATCH, *MATCH_GUIDS.names, *MATCH_USERS.names, *_EMAIL_COLUMNS
    )
    lines = materialize(
        decode_json(Dataset(spark, inputs).archive_lines(), "line_text", schema).select(
            utc_date("written_at").alias("day"),
            *MATCH_GUIDS.names,
            *MATCH_USERS.names,
            (~any_null(MATCH_GUIDS.names)).alias("is_match"),
            any_null(_EMAIL_COLUMNS).alias("lacks_email"),
        )
    )
    matches = lines.filter("is_match")
    offer_pairs = matches.select("day", *MATCH_GUIDS.names)
    traders = (
        explode_sides(matches, user_id="{own}UserId")
        .select("day", "user_id")
        .filter(col("user_id") > 0)
    )

    daily_counts = lines.groupBy("day").agg(
        count("*").alias("line_count"),
        count_if("is_match").alias("matches"),
        count_if(col("is_match") & col("lacks_email")).alias("missing_email"),
    )
    totals = (
        _explode_periods(daily_counts)
        .groupBy("period")
        .agg(*[F.sum(name).alias(name) for name in daily_counts.columns[1:]])
    )
    return (
        totals.join(
            _count_distinct_by_period(offer_pairs, "offer_pairs"), "period", "left"
        )
        .join(_count_distinct_by_period(traders, "traders"), "period", "left")
        .fillna(0, ["offer_pairs", "traders"])
        .select(
            "period", "line_count", "matches", "offer_pairs", "traders", "missing_email"
        )
    )


def daily_offer_funnel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the conversion funnel for each day's offers: posted, matched and owner notified.

    An offer's cohort is the UTC day of its first record. Returns daily counts of offers ``posted``, ever
    ``matched`` on either side and ``notified`` by a sent email, plus the ratio of notified to posted.
    """
    dataset = Dataset(spark, inputs)
    offer_events = decode_rows(
        dataset.offer_topic.read(spark), select_fields(OFFER, "offerGuid")
    ).select("offerGuid", "ts")
    sent_messages = (
        dataset.mail_attempts().filter("sent").select(*MESSAGE_KEY, "sent").distinct()
    )
    sides = explode_sides(
        decode_records(dataset.match_topic.read(spark), MATCH_GUIDS),
        offerGuid="{own}OfferGuid",
    )
    outcomes = sides.join(sent_messages, MESSAGE_KEY, "left").select(
        "offerGuid", col("sent").isNotNull().alias("told")
    )
    offers = (
        offer_events.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("offerGuid")
        .agg(utc_date(F.min("ts")).alias("offer_day"), F.max("told").alias("told"))
        .dropna(subset=["offerGuid", "offer_day"])
    )
    daily_counts = offers.groupBy("offer_day").agg(
        count("*").alias("posted"),
        count("told").alias("matched"),
        count_if("told").alias("notified"),
    )
    return daily_counts.withColumn("notified_share", col("notified") / col("posted"))


def trader_communities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group users into communities, the connected components of the all-time match graph.

    Returns each real user with their community's minimum user id, user count and number of distinct
    matched pairs. A user who was never matched with anyone else forms a singleton community.
    """
    user_columns = MATCH_USERS.names
    user_pairs = _get_matched_users(Dataset(spark, inputs)).select(
        least(*user_columns).alias("a"), greatest(*user_columns).alias("b")
    )
    # A user without a partner is retained as a self-loop.
    edges = materialize(user_pairs.dropna().distinct())
    users = (
        edges.select(col("a").alias("user_id"), (col("a") != col("b")).alias("is_link"))
        .union(edges.select("b", lit(False)))
        .groupBy("user_id")
        .agg(count_if("is_link").alias("links"))
        .join(connected_components(edges), col("user_id") == col("node"), "left")
        .select(
            "user_id", "links", coalesce("component", "user_id").alias("community_id")
        )
    )
    communities = users.groupBy("community_id").agg(
        count("*").alias("community_size"), F.sum("links").alias("community_links")
    )
    return join_summary(users.drop("links"), communities, ["community_id"])


def approx_active_traders(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Estimate distinct matched users per day and week from daily HyperLogLog sketches.

    The sketches are written to ``daily_sketches``, which ``estimate_distinct_users`` can query for any
    date range. Returns, per UTC day, the exact count of published matches and the estimated distinct
    real users for that day and for the seven-day window ending on it.
    """
    sides = explode_sides(
        _get_matched_users(Dataset(spark, inputs)), user_id="{own}UserId"
    )
    daily_aggregates = sides.groupBy(utc_date("ts").alias("match_day")).agg(
        count_if(col("side") == "stream").alias("announcements"),
        hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("traders"),
    )
    sketches = replace_table(
        daily_aggregates, f"{resolve_output_folder(spark, output)}/daily_sketches"
    )
    trailing_weeks = sketches.select(
        date_sub("match_day", 6).alias("first_day"), col("match_day").alias("last_day")
    )
    return sketches.join(
        estimate_distinct_users(sketches, trailing_weeks),
        col("match_day") == col("last_day"),
    ).select(
        "match_day",
        "announcements",
        hll_sketch_estimate("traders").alias("day_traders"),
        col("estimate").alias("week_traders"),
    )


def estimate_distinct_users(sketches: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Merge daily sketches into an ``estimate`` of distinct users for each inclusive ``first_day, last_day`` range."""
    days = date_ranges.withColumn(
        "match_day", explode(sequence("first_day", "last_day"))
    )
    distinct_estimate = hll_sketch_estimate(hll_union_agg("traders"))
    return (
        days.join(sketches, "match_day")
        .groupBy("first_day", "last_day")
        .agg(distinct_estimate.alias("estimate"))
    )


def _get_matched_users(dataset: Dataset) -> DataFrame:
    """Return the timestamp and both user ids of every published match, with non-positive ids set to null."""
    history = decode_match_history(
        dataset.archive_lines(), dataset.match_topic.read(dataset.spark), MATCH_USERS
    )
    return history.withColumns(
        {name: when(col(name) > 0, col(name)) for name in MATCH_USERS.names}
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into four, replacing ``day`` with a ``period``: the day, its month, its year and "all"."""
    day = col("day").cast("string")
    periods = array(
        day, substring_index(day, "-", 2), substring_index(day, "-", 1), lit("all")
    )
    return df.withColumn("period", explode(periods)).drop("day")


def _count_distinct_by_period(df: DataFrame, output_column: str) -> DataFrame:
    return (
        _explode_periods(df)
        .distinct()
        .groupBy("period")
        .agg(count("*").alias(output_column))
    )
