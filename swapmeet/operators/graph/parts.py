"""Split a graph's connected components (*parts*) into those that fit in a task and those that do not."""

from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count_if, lit, pmod, struct, xxhash64

from swapmeet.operators.joins import join_summary
from swapmeet.workspace import materialize_measured

MAX_PART_ROWS = 100_000
# Components are batched into groups of up to about this many rows, even if the per-component limit is higher.
_GROUP_ROWS = 50_000
# Computing components costs more than a pass that breaks them up, so recompute them only after this many passes.
PASSES_BETWEEN_SPLITS = 3


class Parts(NamedTuple):
    """``small`` holds whole components in groups of bounded size. ``large`` is ``None`` if none exceeds the limit."""

    small: GroupedData
    large: DataFrame | None


def split_parts(df: DataFrame, max_part_rows: int) -> Parts:
    """Split rows into small and large components by the row count of their ``part``."""
    is_small = col("count") <= max_part_rows
    with_counts, totals = materialize_measured(
        join_summary(df, df.groupBy("part").count(), ["part"]),
        struct(count_if(is_small).alias("small"), count_if(~is_small).alias("large")),
    )
    rows_per_group = min(max_part_rows, _GROUP_ROWS)
    n_groups = max(
        totals["small"] // rows_per_group,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    small = (
        with_counts.filter(is_small)
        .withColumn("group", pmod(xxhash64("part"), lit(n_groups)))
        .groupBy("group")
    )
    return Parts(
        small, with_counts.filter(~is_small).drop("count") if totals["large"] else None
    )
