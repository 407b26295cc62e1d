"""Read only the time range of a growing table that a batch can affect.

The bounds are converted to literals so that they are pushed down to the scan and whole files are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from swapmeet.functions.times import add_duration


def min_timestamp(df: DataFrame, time_column: str) -> Column:
    """Return the minimum of a timestamp column as a literal, or null if ``df`` is empty."""
    return _time_range(df, time_column)[0]


def filter_to_batch_window(
    history: DataFrame, batch: DataFrame, margin: int
) -> DataFrame:
    """Filter ``history`` to the batch's ``ts`` range, extended by ``margin`` on both sides."""
    min_ts, max_ts = _time_range(batch, "ts")
    return history.filter(
        col("ts").between(add_duration(min_ts, -margin), add_duration(max_ts, margin))
    )


def _time_range(df: DataFrame, time_column: str) -> list[Column]:
    bounds = df.agg(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    return [timestamp_micros(lit(bound).cast("long")) for bound in bounds]
