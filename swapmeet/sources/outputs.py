"""Parquet outputs that stay consistent when a job is stopped, replayed or rerun.

Data is written to a hidden staging folder that is then renamed into place, so readers never see a
partial write and a failed job leaves the previous output intact. Like Spark's own streaming
checkpoints, this requires a file system with atomic folder renames and a single writer per table.

Output from earlier runs is never deleted here. Replaced data is moved to a hidden sibling
``_replaced`` folder, where it can be restored, or removed by the deployment's retention policy.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swapmeet.schemas import extend_schema
from swapmeet.sources.files import Location

Transform = Callable[[DataFrame], DataFrame]


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the new table."""
    replace_folder(df.sparkSession, path, df.write.partitionBy(*partition_by).parquet)
    return _read_back(df, path)


def replace_partitions(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table at ``path``."""
    spark = df.sparkSession
    staging_path = _staging_folder(path)
    df.write.partitionBy(partition_column).parquet(staging_path)
    staging_location = Location(spark, staging_path)
    for name in staging_location.children():
        if name.startswith(f"{partition_column}="):
            _commit_staged_folder(spark, f"{staging_path}/{name}", f"{path}/{name}")
    staging_location.remove()
    return _read_back(df, path)


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging folder, then replace the folder at ``path`` with it."""
    staging_path = _staging_folder(_parent(path))
    write(staging_path)
    _commit_staged_folder(spark, staging_path, path)


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and return it. Raises ``FileExistsError`` if ``path`` already exists."""
    _write_new_table(df, path)
    return _read_back(df, path)


class AppendTable:
    """An append-only table with one ``batch_id=N`` partition per batch, readable by any Parquet reader.

    Each batch is committed atomically and never rewritten, so replaying a batch is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless it is already committed. ``batch_id`` defaults to the next id."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        if not self.has_batch(batch_id):
            _write_new_table(df.select(*self.schema.names), self._folder(batch_id))

    def has_batch(self, batch_id: int) -> bool:
        return Location(self.spark, self._folder(batch_id)).exists()

    def next_batch_id(self) -> int:
        matches = (
            re.fullmatch(r"batch_id=(\d+)", name)
            for name in Location(self.spark, self.path).children()
        )
        return max((int(match[1]) + 1 for match in matches if match), default=0)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_with_batch_id().drop("batch_id")

    def read_with_batch_id(self) -> DataFrame:
        schema = extend_schema(self.schema, batch_id="long")
        if not Location(self.spark, self.path).exists():
            return _empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        if not self.has_batch(batch_id):
            return _empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class MergeTable:
    """A keyed merge-on-read table that applies batches of changes without a full rewrite per batch.

    ``combine`` reduces rows to one per key, and must give the same result however the rows are
    split into batches; by default all rows are kept. Each batch is stored in its own folder and
    merged with the others on read. Every ``fan_in`` folders are compacted into one, level by
    level: after 19 batches the current folders are ``batches-0-7``, ``batches-8-15`` and one each
    for 16, 17 and 18. Both read amplification (folders opened) and write amplification (rewrites
    per row) therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Transform = lambda df: df,
        fan_in: int = 8,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.combine = combine
        self.fan_in = fan_in

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch unless it is already committed. ``batch_id`` defaults to the next id."""
        next_id = self.next_batch_id()
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id:
            return
        span = self._span_ending_with(batch_id)
        spans_to_compact = [
            existing
            for existing in self._current_spans()
            if existing.start >= span.start
        ]
        df = changes.select(*self.schema.names).unionByName(
            self._rows_of(spans_to_compact)
        )
        _write_new_table(self.combine(df), self._folder(span))

    def next_batch_id(self) -> int:
        return max((span.stop for span in self._stored_spans()), default=0)

    def read(
        self, narrow: Transform = lambda df: df, as_of: float = math.inf
    ) -> DataFrame:
        """Return a snapshot as of the last committed batch. Later batches do not affect the result.

        ``narrow`` can filter out unneeded keys before their rows are combined.
        ``as_of`` selects an earlier batch id, which works as long as its superseded folders are retained.
        """
        spans = self._current_spans(as_of)
        df = narrow(self._rows_of(spans))
        return self.combine(df).select(*self.schema.names) if len(spans) > 1 else df

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer open and that a retention policy may remove."""
        current = self._current_spans()
        return [
            self._folder(span) for span in self._stored_spans() if span not in current
        ]

    def _span_ending_with(self, batch_id: int) -> range:
        """Return the batch range of the folder for ``batch_id``, sized to the largest aligned power of ``fan_in``."""
        width = 1
        while (batch_id + 1) % (width * self.fan_in) == 0:
            width *= self.fan_in
        return range(batch_id + 1 - width, batch_id + 1)

    def _stored_spans(self) -> list[range]:
        matches = (
            re.fullmatch(r"batches-(\d+)-(\d+)", name)
            for name in Location(self.spark, self.path).children()
        )
        return [range(int(match[1]), int(match[2]) + 1) for match in matches if match]

    def _current_spans(self, as_of: float = math.inf) -> list[range]:
        """Return the batch ranges not superseded by a later compaction, newest first."""
        current: list[range] = []
        for span in sorted(self._stored_spans(), key=lambda span: -span.stop):
            if span.stop <= (current[-1].start if current else as_of + 1):
                current.append(span)
        return current

    def _rows_of(self, spans: list[range]) -> DataFrame:
        if not spans:
            return _empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, spans))

    def _folder(self, span: range) -> str:
        return f"{self.path}/batches-{span.start}-{span.stop - 1}"


def _parent(path: str) -> str:
    return posixpath.dirname(path.rstrip("/")) or "."


def _staging_folder(parent: str) -> str:
    return f"{parent}/_staging-{uuid.uuid4().hex}"


def _write_new_table(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    staging_path = _staging_folder(_parent(path))
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(path)
    df.write.parquet(staging_path)
    Location(spark, staging_path).rename(target)


def _commit_staged_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    parent = _parent(path)
    name = posixpath.basename(path.rstrip("/"))
    target = Location(spark, path)
    if target.exists():
        Location(spark, f"{parent}/_replaced").make_folder()
        target.rename(Location(spark, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}"))
    Location(spark, staging_path).rename(target)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and unions with it.
    return spark.createDataFrame([], schema).limit(0)
