"""Point-in-time lookups for keys that may have very many validity periods and very many lookups.

Time is divided into aligned blocks whose widths are powers of two. A period is the union of a few such
blocks, and a point lies in one block of each width. Periods can therefore be pre-aggregated per block,
so a point joins to one row per width instead of every period of its key. Keys with few periods
skip this step and are joined to their periods directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from swapmeet.operators.joins import join_summary, never_broadcast
from swapmeet.workspace import materialize

MAX_DIRECT_JOIN_PERIODS = 64
# Sentinel for unbounded periods, in microseconds: about 36,000 years from 1970.
_LEVELS = 60
_UNBOUNDED_TIME = 1 << _LEVELS
_UNSPLIT_LEVEL = -1


def max_value_as_of(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    value_col: str,
    skew_threshold: int = MAX_DIRECT_JOIN_PERIODS,
) -> DataFrame:
    """Return the maximum ``value_col`` over the periods with the same keys that contain each distinct ``ts``.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded. The result has
    the keys, ``ts`` and the value. Points outside all periods are omitted.
    """
    start = coalesce(unix_micros("valid_from"), lit(-_UNBOUNDED_TIME)).alias("start")
    end = coalesce(unix_micros("valid_to"), lit(_UNBOUNDED_TIME)).alias("end")
    intervals = periods.select(*keys, start, end, value_col)
    hot_keys = materialize(
        intervals.groupBy(*keys).count().filter(col("count") > skew_threshold)
    )
    levels = when(col("count").isNull(), lit([_UNSPLIT_LEVEL])).otherwise(
        lit(list(range(_LEVELS + 1)))
    )

    def explode_levels(rows: DataFrame) -> DataFrame:
        return (
            rows.join(hot_keys, list(keys), "left")
            .withColumn("level", explode(levels))
            .drop("count")
        )

    level = col("level")
    is_unsplit = col("level") == _UNSPLIT_LEVEL
    # The first and last fully contained blocks of each width are enough to cover a period.
    first_block = -_block_id(-col("start"))
    last_block = _block_id(col("end")) - 1
    blocks = when(is_unsplit, array(lit(0))).when(
        first_block <= last_block, array(first_block, last_block)
    )
    per_block = (
        explode_levels(intervals)
        .withColumn("block", explode(blocks))
        .groupBy(
            *keys,
            level,
            "block",
            when(is_unsplit, struct("start", "end")).alias("span")
        )
        .agg(F.max(value_col).alias(value_col))
    )

    ts_micros = unix_micros("ts")
    lookups = explode_levels(points.select(*keys, "ts")).withColumn(
        "block", when(is_unsplit, 0).otherwise(_block_id(ts_micros))
    )
    in_period = ~is_unsplit | (
        (col("span.start") <= ts_micros) & (ts_micros < col("span.end"))
    )
    matches = join_summary(
        never_broadcast(lookups), per_block, [*keys, "level", "block"]
    ).filter(in_period)
    return matches.groupBy(*keys, "ts").agg(F.max(value_col).alias(value_col))


def _block_id(ts_micros: Column) -> Column:
    return call_function("shiftright", ts_micros, col("level"))
