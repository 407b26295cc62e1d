"""Rebalance a sharded Parquet corpus to new shard capacities, moving as few bytes as possible.

A shard is a list of files. Spark computes their sizes, a minimum-cost flow determines how many bytes to move
between shards, and those transfers are mapped to blocks of consecutive rows. Only files with outgoing rows are
rewritten, by the tasks that read them, so no text is shuffled. The driver collects one row per file or transfer,
comparable to Spark's own file listing. Old files are never deleted, so the old layout stays readable.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from swapmeet.llm.frames import literal_table, temp_column_name, with_running_sum
from swapmeet.llm.transfers import (
    Sites,
    Transfer,
    plan_min_cost_transfers,
    overlaps,
    split_proportionally,
)
from swapmeet.workspace import materialize, resolve_output_folder

ROW_OVERHEAD_BYTES = 16
_ROWS_PER_SORT = 4096
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class ShardFile(NamedTuple):
    uri: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardedTable:
    """A table stored as an ordered list of files per shard. Empty files are omitted, and a shard can be empty."""

    schema: StructType
    shards: list[list[ShardFile]]

    @staticmethod
    def of_files(spark: SparkSession, path: str) -> "ShardedTable":
        """Build a table from a Parquet file or flat directory, with one shard per file, ordered by file name."""
        df = spark.read.parquet(path)
        return ShardedTable(df.schema, [[file] for file in _measure_files(df)])

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return ``shard, first_slot, uri, rows, size`` for each file, which a loader needs to read the shards."""
        entries = [
            (shard, first_slot, *file)
            for shard, files in enumerate(self.shards)
            for first_slot, file in zip(
                accumulate((file.rows for file in files), initial=0), files
            )
        ]
        return literal_table(
            spark,
            entries,
            "shard int, first_slot long, uri string, rows long, size long",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a contiguous zero-based row index within the shard."""
        df, position_col = _read_with_row_position(
            spark, self.schema, [file.uri for files in self.shards for file in files]
        )
        entry_col = temp_column_name()
        manifest_df = broadcast(
            self.manifest(spark).select(struct("*").alias(entry_col))
        )
        slot = col(entry_col).first_slot + col(position_col).row
        joined = df.join(manifest_df, col(position_col).uri == col(entry_col).uri)
        return joined.withColumns({"shard": col(entry_col).shard, "slot": slot}).drop(
            position_col, entry_col
        )


def row_size() -> Column:
    """Return the row size in bytes: the UTF-8 length of ``text`` (0 if null) plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def reshard(
    spark: SparkSession,
    table: ShardedTable,
    capacities: Sequence[float],
    output: str | None = None,
    sites: Sites = Sites(),
) -> ShardedTable:
    """Redistribute rows into ``len(capacities)`` shards sized in proportion to ``capacities``.

    Rows are assigned by their midpoint byte, so a shard deviates from its target size by at most half a row per
    block boundary. Rows are identified by file position, so nulls, duplicates and extra columns are all
    preserved. Unchanged files come first in their shards. New files are written to a new folder in ``output``.
    """
    sizes = [sum(file.size for file in files) for files in table.shards]
    transfers = plan_min_cost_transfers(
        sizes, split_proportionally(sum(sizes), capacities), sites
    )
    blocks = _row_blocks(
        spark,
        table,
        _filter_changed_file_blocks(table, list(_byte_blocks(table, transfers))),
    )
    blocks = _filter_changed_file_blocks(table, blocks)

    rewritten_uris = {block.uri for block in blocks}
    shards = [[] for _ in capacities]
    for new_shard, files in zip(shards, table.shards):
        new_shard += [file for file in files if file.uri not in rewritten_uris]
    if blocks:
        folder = f"{resolve_output_folder(spark, output)}/{uuid.uuid4().hex}"
        _rewrite(spark, table.schema, blocks, folder)
        for file in _measure_files(
            spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(folder)
        ):
            shards[int(re.search(r"(\d+)/[^/]+$", file.uri)[1])].append(file)
    return ShardedTable(table.schema, shards)


class _Block(NamedTuple):
    """A byte or row range ``[start, end)`` within a file, and its target shard."""

    uri: str
    start: int
    end: int
    target: int


def _byte_blocks(table: ShardedTable, transfers: list[Transfer]) -> Iterator[_Block]:
    """Split each shard into byte ranges, assigning retained bytes before outgoing ones to limit file rewrites."""
    outgoing = defaultdict(list)
    file_offsets = defaultdict(int)
    for transfer in sorted(
        transfers, key=lambda transfer: transfer.source != transfer.target
    ):
        outgoing[transfer.source].append(transfer)
    for shard, files in enumerate(table.shards):
        for file_idx, transfer_idx, size in overlaps(
            [file.size for file in files], [move.size for move in outgoing[shard]]
        ):
            uri = files[file_idx].uri
            file_offsets[uri] += size
            yield _Block(
                uri,
                file_offsets[uri] - size,
                file_offsets[uri],
                outgoing[shard][transfer_idx].target,
            )


def _filter_changed_file_blocks(
    table: ShardedTable, blocks: list[_Block]
) -> list[_Block]:
    shard_by_uri = {
        file.uri: shard for shard, files in enumerate(table.shards) for file in files
    }
    changed_uris = {
        block.uri for block in blocks if block.target != shard_by_uri[block.uri]
    }
    return [block for block in blocks if block.uri in changed_uris]


def _row_blocks(
    spark: SparkSession, table: ShardedTable, byte_blocks: list[_Block]
) -> list[_Block]:
    df, position_col = _read_with_row_position(
        spark, table.schema, [block.uri for block in byte_blocks]
    )
    row_sizes = df.select(f"{position_col}.*", row_size().alias("size"))
    row_sizes = materialize(
        row_sizes.withColumn("run", floor(col("row") / _ROWS_PER_SORT))
    )
    end_offsets = with_running_sum(row_sizes, "end", col("size"), "uri", "run", ["row"])
    midpoints = end_offsets.withColumn("middle", col("end") - ceil(col("size") / 2))
    assigned_rows = _with_target(
        midpoints, byte_blocks, col("uri"), col("middle"), "target"
    )
    ranges = assigned_rows.groupBy("uri", "target").agg(
        F.min("row").alias("start"), (F.max("row") + 1).alias("end")
    )
    return [_Block(*row) for row in ranges.select(*_Block._fields).collect()]


def _rewrite(
    spark: SparkSession, schema: StructType, blocks: list[_Block], folder: str
) -> None:
    df, position_col = _read_with_row_position(
        spark, schema, [block.uri for block in blocks]
    )
    target_col = (
        "shard" if "shard" not in map(str.lower, schema.names) else temp_column_name()
    )
    assigned_rows = _with_target(
        df, blocks, col(position_col).uri, col(position_col).row, target_col
    )
    assigned_rows.sortWithinPartitions(target_col, position_col).drop(
        position_col
    ).write.partitionBy(target_col).parquet(folder)


def _with_target(
    df: DataFrame, blocks: list[_Block], uri: Column, position: Column, target_col: str
) -> DataFrame:
    blocks_df = literal_table(
        df.sparkSession, blocks, "uri string, start long, end long, target int"
    )
    block = col(target_col)
    in_block = (uri == block.uri) & (position >= block.start) & (position < block.end)
    return df.join(
        broadcast(blocks_df.select(struct("*").alias(target_col))), in_block
    ).withColumn(target_col, block.target)


def _read_with_row_position(
    spark: SparkSession, schema: StructType, uris: list[str]
) -> tuple[DataFrame, str]:
    """Read the files with an added struct of each row's ``uri`` and ``row`` index. Return the DataFrame and column name."""
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in dict.fromkeys(uris)
    ]
    df = spark.read.schema(schema).parquet(*paths)
    position_col = temp_column_name()
    metadata = df.metadataColumn("_metadata")
    return (
        df.withColumn(
            position_col,
            struct(metadata.file_path.alias("uri"), metadata.row_index.alias("row")),
        ),
        position_col,
    )


def _measure_files(df: DataFrame) -> list[ShardFile]:
    file_stats = df.groupBy(df.metadataColumn("_metadata").file_path).agg(
        count("*"), F.sum(row_size())
    )
    return sorted(ShardFile(*row) for row in file_stats.collect())
