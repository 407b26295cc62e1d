"""Greedily select disjoint candidates in priority order, without a global sequential scan.

Candidates that are not connected through shared members cannot affect each other, so connected
components within the size limit are resolved inside tasks. In a larger component, every candidate that ranks
first for all of its members is selected at once; dropping the conflicting candidates splits the component.
"""

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct
from pyspark.sql.types import StructType

from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.graph.parts import (
    MAX_PART_ROWS,
    PASSES_BETWEEN_SPLITS,
    split_parts,
)
from swapmeet.workspace import materialize


def choose_disjoint(
    candidates: DataFrame,
    members: Sequence[str],
    order: Sequence[str],
    max_part_rows: int = MAX_PART_ROWS,
) -> DataFrame:
    """Select rows greedily in the given order, skipping any that share a member with an already selected row.

    ``members`` are id columns whose values differ within a row. The ``order`` columns must uniquely identify a row.
    """
    schema = candidates.schema
    remaining, selected = materialize(candidates), []
    while True:
        small, remaining = split_parts(_with_part(remaining, members), max_part_rows)
        selected.append(_select_within_parts(small, members, order, schema))
        if remaining is None:
            return materialize(reduce(DataFrame.unionByName, selected))
        remaining = remaining.drop("part")
        for _ in range(PASSES_BETWEEN_SPLITS):
            selected.append(materialize(select_top_ranked(remaining, members, order)))
            remaining = materialize(_drop_conflicting(remaining, selected[-1], members))


def select_top_ranked(
    candidates: DataFrame, members: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the candidates that rank first for all of their members."""
    candidate = struct(
        *order, *[name for name in candidates.columns if name not in order]
    ).alias("candidate")
    memberships = candidates.select(candidate, explode(array(*members)).alias("member"))
    top_per_member = (
        memberships.groupBy("member")
        .agg(F.min("candidate").alias("candidate"))
        .select("candidate.*")
    )
    return (
        top_per_member.groupBy(*candidates.columns)
        .count()
        .where(col("count") == len(members))
        .drop("count")
    )


def _with_part(candidates: DataFrame, members: Sequence[str]) -> DataFrame:
    first, *others = members
    links = candidates.select(col(first).alias("a"), explode(array(*others)).alias("b"))
    labelled = candidates.join(
        connected_components(links).withColumnRenamed("node", first), first, "left"
    )
    return labelled.select(
        *candidates.columns, coalesce("component", first).alias("part")
    )


def _drop_conflicting(
    candidates: DataFrame, selected: DataFrame, members: Sequence[str]
) -> DataFrame:
    used_ids = selected.select(explode(array(*members)))
    return reduce(
        lambda df, member: df.join(used_ids.toDF(member), member, "anti"),
        members,
        candidates,
    )


def _select_within_parts(
    parts: GroupedData, members: Sequence[str], order: Sequence[str], schema: StructType
) -> DataFrame:
    def select_greedily(candidates: pd.DataFrame) -> pd.DataFrame:
        sorted_candidates = candidates.sort_values(list(order))
        used_ids, selected_positions = set(), []
        for position, ids in enumerate(
            sorted_candidates[list(members)].itertuples(index=False)
        ):
            if used_ids.isdisjoint(ids):
                used_ids.update(ids)
                selected_positions.append(position)
        return sorted_candidates.iloc[selected_positions][schema.names]

    return parts.applyInPandas(select_greedily, schema)
