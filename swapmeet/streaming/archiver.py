"""Archiver service: appends every published match to the archive exactly once."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from swapmeet.operators.records import decode_rows
from swapmeet.schemas import MATCH
from swapmeet.sources.archive import Archive
from swapmeet.sources.topics import Topic
from swapmeet.streaming.runner import RunSettings, start_writer


def start_archiver(
    spark: SparkSession, source: Topic, archive: Archive, settings: RunSettings
) -> StreamingQuery:
    """Archive each row of the match topic without a shuffle. A malformed message becomes a row of nulls."""
    matches = decode_rows(source.stream(spark, settings.fail_on_data_loss), MATCH)
    return start_writer(archive.writer(matches), settings)
