"""Deployment smoke test: read a rate stream and increment each value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_add
from pyspark.sql.streaming import StreamingQuery

from swapmeet.streaming.runner import RunSettings, start_console, start_writer

INCREMENTED_SCHEMA = "timestamp timestamp, value long, result long"


def read_rate_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Return a stream of ``timestamp, value`` rows from Spark's rate source."""
    return (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )


def start_incrementer(
    stream: DataFrame, settings: RunSettings, path: str | None = None
) -> StreamingQuery:
    """Write each row once with ``result = value + 1`` (null on overflow) to Parquet at ``path``, or to the console."""
    incremented = stream.select(
        "timestamp", "value", try_add("value", lit(1)).alias("result")
    )
    if path is None:
        return start_console(incremented, settings)
    return start_writer(
        incremented.writeStream.format("parquet").option("path", path), settings
    )
