"""Running aggregates and ranks that never put all rows of a key into one task.

A window over a whole topic partition, or over one hot user, runs in a single task. Here the window
covers only a *block*, a contiguous range of the sort order such as a minute or a range of offsets.
The other blocks contribute through one row of partial aggregates per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    when,
)

from swapmeet.workspace import materialize

# An aggregate function (F.sum, F.min or F.max) and its input column.
RunningAggregate = tuple[Callable[[Column], Column], Column]

# Functions that merge two partial aggregates, where null means no rows.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right, lit(0)),
    F.min: least,
    F.max: greatest,
}
_SEQUENCE_CHUNK_SIZE = 10_000


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows of the same key. ``block`` must be non-decreasing in ``order``."""
    return _with_running_aggregates(rows, keys, block, order, asc, aggregates)


def with_following_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the following rows of the same key. ``block`` must be non-decreasing in ``order``."""
    return _with_running_aggregates(rows, keys, block, order, desc, aggregates)


def with_row_number(
    rows: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given order."""
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn("_sequence", monotonically_increasing_id())
    )
    block = shiftright("_sequence", 20)
    with_counts = with_preceding_aggregates(
        sorted_rows, [], block, ["_sequence"], _earlier=(F.sum, lit(1))
    )
    return with_counts.select(*rows.columns, (col("_earlier") + 1).alias(output_col))


def explode_sequence(rows: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row for the numbers 1 through ``stop``, exploding in chunks to keep the arrays small."""
    chunks = rows.withColumn(
        "_page",
        explode(when(stop > 0, sequence(lit(1), stop, lit(_SEQUENCE_CHUNK_SIZE)))),
    )
    chunk_values = sequence(
        "_page", least(stop, col("_page") + _SEQUENCE_CHUNK_SIZE - 1)
    )
    return chunks.withColumn(output_col, explode(chunk_values)).drop("_page")


def first_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key with their rank. Spark also applies the limit before the shuffle."""
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    direction: Callable[[str], Column],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    def preceding_window(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_key = [*keys, "_block"]
    within_block_aggs = {}
    summary_aggs = []
    cross_block_aggs = {}
    merged_aggs = []
    for name, (agg_func, value) in aggregates.items():
        carry_col = f"_carried_{name}"
        within_block_aggs[name] = agg_func(value).over(
            preceding_window(block_key, order)
        )
        summary_aggs.append(agg_func(value).alias(carry_col))
        cross_block_aggs[carry_col] = agg_func(carry_col).over(
            preceding_window(keys, ["_block"])
        )
        merged_aggs.append(
            _MERGE_FUNCTIONS[agg_func](col(name), col(carry_col)).alias(name)
        )

    with_block = rows.withColumn("_block", block)
    summaries = with_block.groupBy(*block_key).agg(*summary_aggs)
    carryover = summaries.withColumns(cross_block_aggs).dropna(
        "all", subset=list(cross_block_aggs)
    )
    return (
        with_block.withColumns(within_block_aggs)
        .join(carryover, block_key, "left")
        .select(*rows.columns, *merged_aggs)
    )
