"""Matching against a store that changes as offers are upserted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftright,
    when,
)

from swapmeet.operators.matching import (
    MatchRule,
    match_batch,
    match_offers,
    match_within,
)
from swapmeet.operators.offers import (
    OFFER_FIELDS,
    to_store_columns,
    is_storable,
    get_latest_edits,
)
from swapmeet.operators.ordered import with_following_aggregates, with_row_number
from swapmeet.operators.records import decode_records, decode_rows
from swapmeet.schemas import OFFER, RECORD_ORDER
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.tables.standing_matches import PAIR_KEY, ActiveMatches
from swapmeet.workspace import (
    materialize,
    materialize_counted,
    materialize_measured,
    resolve_output_folder,
)

_VERSION_KEY = ["offer_guid", "give", "take"]
# Approximate upper bound on the versions of one guid that a record joins with, per block width.
_MAX_DIRECT_JOIN_VERSIONS = 16


def match_and_upsert_replay(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay the offer topic, matching each record against the point-in-time store, including earlier upserts.

    In time order, each record is matched against all stored versions except those of its own guid, and is
    then upserted if it has a guid and a valid user. Returns one row per record and matching version.

    This runs as a range join, not sequentially. Records are numbered, each version gets a validity interval in
    steps, and versions of a frequently updated guid join only with records in the blocks of steps they overlap.
    """
    data = Dataset(spark, inputs)
    decoded = materialize(
        to_store_columns(decode_records(data.offer_topic.read(spark), OFFER))
    )
    records, steps = materialize_counted(
        with_row_number(decoded, list(map(asc, RECORD_ORDER)), "step")
    )
    history, widths = materialize_measured(
        _build_store_history(data.offers.scan(spark), records, steps),
        collect_set("width"),
    )
    incoming = records.withColumn("width", explode(lit(widths).cast("array<long>")))
    incoming = incoming.withColumn("block", _block_id("step"))

    is_active = col("a.step").between(col("b.first_step"), col("b.last_step"))
    return (
        match_offers(incoming, history, MatchRule(same=("width", "block")))
        .filter(
            is_active & coalesce(col("a.offer_guid") != col("b.offer_guid"), lit(True))
        )
        .select(
            "a.msg_partition",
            "a.msg_offset",
            col("a.offer_guid").alias("streamOfferGuid"),
            col("b.offer_guid").alias("dbOfferGuid"),
            col("b.user_id").alias("dbUserId"),
            col("b.give").alias("dbGive"),
            col("b.take").alias("dbTake"),
        )
    )


def match_changes_after_upserts(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """List the matches gained and lost through the topic's upserts, and merge them into the active matches table.

    Compares the matching guid pairs before and after applying the latest record for each guid.
    Returns ``guid_a < guid_b`` and the ``outcome``, "gained" or "lost".

    The first run matches the whole store to populate the table. Later runs are incremental: only guids
    updated by the topic or changed since the previous run are matched against the rest.
    """
    versions = _get_flagged_versions(Dataset(spark, inputs))
    different_guid_rule = MatchRule(different=("offer_guid",))
    active_matches = ActiveMatches(spark, resolve_output_folder(spark, output))
    current = versions.filter("after")
    is_changed = col("before") != col("after")
    if (guids := active_matches.changed_guids(current)) is None:
        matches = match_within(versions, "offer_guid", different_guid_rule)
    else:
        guids = materialize(
            guids.union(versions.filter(is_changed).select("offer_guid")).distinct()
        )
        matches = match_batch(
            *materialize_counted(versions.join(guids, "offer_guid", "semi")),
            versions,
            different_guid_rule,
        )

    guid_cols = ("a.offer_guid", "b.offer_guid")
    by_pair = matches.groupBy(
        least(*guid_cols).alias("guid_a"), greatest(*guid_cols).alias("guid_b")
    )
    match_flags = [
        F.max(col("a")[state] & col("b")[state]).alias(state)
        for state in ("before", "after")
    ]
    pairs = materialize(by_pair.agg(*match_flags))
    active_matches.bring_to(pairs.filter("after"), current, guids)
    changes = pairs.filter(is_changed)
    return changes.select(
        *PAIR_KEY, when(col("after"), "gained").otherwise("lost").alias("outcome")
    )


def _build_store_history(
    stored: DataFrame, records: DataFrame, steps: int
) -> DataFrame:
    """Return every offer version, valid from ``first_step`` to ``last_step``, in one or two blocks of its ``width``."""
    edits = records.filter(is_storable()).select(*OFFER_FIELDS, "step")
    edit_stats = materialize(
        edits.groupBy("offer_guid").agg(
            F.min("step").alias("until"), count("*").alias("edits")
        )
    )
    edited = with_following_aggregates(
        edits,
        ["offer_guid"],
        shiftright("step", 16),
        ["step"],
        until=(F.min, col("step")),
    )
    edited = edited.join(edit_stats.drop("until"), "offer_guid")
    original = stored.select(*OFFER_FIELDS, lit(0).alias("step")).join(
        edit_stats.drop("edits"), "offer_guid", "left"
    )

    first_step = col("step") + 1
    last_step = coalesce("until", lit(steps + 1))
    rounded_width = F.pow(
        _MAX_DIRECT_JOIN_VERSIONS,
        ceil(log(float(_MAX_DIRECT_JOIN_VERSIONS), last_step - col("step"))),
    )
    width = when(
        col("edits") > _MAX_DIRECT_JOIN_VERSIONS, least(rounded_width, lit(steps + 2))
    ).otherwise(steps + 2)
    versions = original.unionByName(edited, allowMissingColumns=True).select(
        *OFFER_FIELDS,
        first_step.alias("first_step"),
        last_step.alias("last_step"),
        width.cast("long").alias("width"),
    )
    return versions.withColumn(
        "block", explode(sequence(_block_id("first_step"), _block_id("last_step")))
    )


def _block_id(step: str) -> Column:
    return call_function("div", col(step), col("width"))


def _get_flagged_versions(data: Dataset) -> DataFrame:
    """Return each guid's distinct versions, flagged by whether they are active ``before`` and ``after`` the upserts.

    Both states are matched in a single pass, so an unchanged offer is processed only once.
    """
    edits = materialize(
        get_latest_edits(decode_rows(data.offer_topic.read(data.spark), OFFER)).select(
            *_VERSION_KEY
        )
    )
    edited_guids = edits.select("offer_guid", lit(True).alias("edited"))
    stored = (
        data.offers.scan(data.spark)
        .filter(is_storable())
        .join(edited_guids, "offer_guid", "left")
    )
    return materialize(
        stored.select(
            *_VERSION_KEY,
            lit(True).alias("before"),
            col("edited").isNull().alias("after"),
        )
        .union(edits.select(*_VERSION_KEY, lit(False), lit(True)))
        .groupBy(*_VERSION_KEY)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
