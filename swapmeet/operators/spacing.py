"""Throttle events per key: keep the first, then each one at least a minimum interval after the last one kept.

Each decision depends on the previous one, but no single task may receive all events of a hot key.
Keys within an event count limit use a sequential fold. For hot keys, every event points to the one
that would be kept after it, and the chain from the first event is traversed by pointer jumping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    sort_array,
    when,
)

from swapmeet.functions.times import add_duration, slot
from swapmeet.operators.joins import join_summary
from swapmeet.operators.ordered import with_following_aggregates
from swapmeet.workspace import materialize, materialize_counted, materialize_measured

MAX_EVENTS_PER_FOLD = 100_000


def throttle_events(
    events: DataFrame,
    key: str,
    min_interval: int,
    max_fold_size: int = MAX_EVENTS_PER_FOLD,
) -> DataFrame:
    """Return ``key, ts`` for the events kept when each key is throttled to one per ``min_interval`` microseconds."""
    event_times = events.select(key, "ts").distinct()
    times_with_counts, max_count = materialize_measured(
        join_summary(event_times, event_times.groupBy(key).count(), [key]),
        F.max("count"),
    )
    retained_events = _throttle_by_fold(
        times_with_counts.filter(col("count") <= max_fold_size), key, min_interval
    )
    if max_count and max_count > max_fold_size:
        retained_events = retained_events.unionByName(
            _throttle_by_pointer_jumping(
                times_with_counts.filter(col("count") > max_fold_size).drop("count"),
                key,
                min_interval,
            )
        )
    return retained_events


def _throttle_by_fold(event_times: DataFrame, key: str, min_interval: int) -> DataFrame:
    def append_if_allowed(acc: Column, ts: Column) -> Column:
        return when(
            ts >= add_duration(element_at(acc, -1), min_interval), array_append(acc, ts)
        ).otherwise(acc)

    sorted_times = event_times.groupBy(key).agg(
        sort_array(collect_list("ts")).alias("times")
    )
    return sorted_times.select(
        key,
        explode(aggregate("times", F.slice("times", 1, 1), append_if_allowed)).alias(
            "ts"
        ),
    )


def _find_next_allowed_times(
    event_times: DataFrame, key: str, min_interval: int
) -> DataFrame:
    """Return ``key, ts, to``, mapping each event time to the first one at least ``min_interval`` later, if any."""
    event_markers = event_times.select(
        key, "ts", col("ts").alias("at"), lit(True).alias("arrives")
    )
    cooldown_ends = event_times.select(
        key, "ts", add_duration("ts", min_interval), lit(False)
    )
    timeline = with_following_aggregates(
        event_markers.union(cooldown_ends),
        keys=[key],
        block=slot("at", min_interval),
        order=["at", "arrives"],
        to=(F.min, when(col("arrives"), col("ts"))),
    )
    return timeline.filter(~col("arrives") & col("to").isNotNull()).select(
        key, "ts", "to"
    )


def _throttle_by_pointer_jumping(
    event_times: DataFrame, key: str, min_interval: int
) -> DataFrame:
    """Throttle hot keys by pointer jumping. Each iteration doubles the resolved chain prefix and the jump length."""
    pointers = materialize(_find_next_allowed_times(event_times, key, min_interval))
    retained_events, retained_count = materialize_counted(
        event_times.groupBy(key).agg(F.min("ts").alias("ts"))
    )
    while True:
        previous_count = retained_count
        retained_events, retained_count = materialize_counted(
            retained_events.union(
                retained_events.join(pointers, [key, "ts"]).select(key, "to")
            )
        )
        if retained_count == previous_count:
            return retained_events
        pointers = materialize(
            pointers.toDF(key, "ts", "via")
            .join(pointers.toDF(key, "via", "to"), [key, "via"])
            .drop("via")
        )
