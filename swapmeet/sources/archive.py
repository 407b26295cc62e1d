"""The match archive, an append-only streaming file sink."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    day,
    month,
    posexplode,
    regexp_replace,
    split,
    year,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructField, StructType

from swapmeet.functions.times import utc_date
from swapmeet.schemas import MATCH

# Keeps every file small enough for ``read_lines``, which numbers a file's lines in a single task.
_MAX_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Archive:
    """Matches stored as JSON Lines or Parquet, partitioned by the UTC date of ``ts`` if ``by_day`` is set.

    Spark's file sink keeps a metadata log of committed batches, and readers see only the files in that log.
    """

    path: str
    format: str = "json"
    by_day: bool = False

    @property
    def folders(self) -> list[str]:
        return ["year", "month", "day"] if self.by_day else []

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, IntegerType()) for name in self.folders] + MATCH.fields
        )

    def writer(self, matches: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of decoded matches. JSON output omits null fields."""
        date = utc_date("ts")
        with_date_parts = matches.withColumns(
            {"year": year(date), "month": month(date), "day": day(date)}
        )
        writer = (
            with_date_parts.select(*self.schema.names)
            .writeStream.format(self.format)
            .partitionBy(*self.folders)
        )
        if self.format == "json":
            writer = writer.options(
                ignoreNullFields=True, maxRecordsPerFile=_MAX_ROWS_PER_FILE
            )
        return writer.option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the archived matches. Filters on the date partition columns enable partition pruning."""
        return spark.read.load(self.path, self.format, self.schema).select(
            *self.schema.names
        )

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read a JSON archive as ``archive_lines``: raw lines with file name, line number and modification time."""
        lines = split(regexp_replace("value", r"\n\z", ""), "\n")
        return (
            spark.read.text(self.path, wholetext=True)
            .select(
                "_metadata.file_name",
                "_metadata.file_modification_time",
                posexplode(lines),
            )
            .select(
                "file_name",
                (col("pos") + 1).cast("bigint").alias("line_no"),
                col("file_modification_time").alias("written_at"),
                col("col").alias("line_text"),
            )
        )
