"""Hourly offer traffic forecast for matcher and mailer capacity planning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    median,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from swapmeet.functions.times import HOUR, timestamp_literal, slot
from swapmeet.operators.records import deduplicate_records
from swapmeet.plans.learning.quality import report_quality
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.workspace import materialize, materialize_measured, resolve_output_folder


def forecast_offer_load(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    start: str = "2024-03-22",
    hours: int = 168,
    burst_factor: float = 4.0,
) -> DataFrame:
    """Forecast next week's hourly offer traffic for matcher and mailer capacity planning.

    Trains only on the hours before ``start``. Returns each of the next ``hours`` hours with its
    ``actual`` record count and the ``forecast``. The mean squared errors of the forecast and of a
    historical-mean baseline are written to ``quality``. To limit the effect of bursts, historical counts
    are capped at ``burst_factor`` times the typical load for that hour of the day.
    """
    start_hour = slot(timestamp_literal(start), HOUR)
    series = _hourly_counts(
        Dataset(spark, inputs).offer_topic.read(spark), start_hour, hours
    )
    series = series.withColumn("known", when(col("hour") < start_hour, col("actual")))
    predictions = _with_forecast(series, burst_factor).filter(col("known").isNull())

    def mean_squared_error(prediction_col: str) -> Column:
        return avg(F.pow(col(prediction_col) - col("actual"), 2)).alias(
            f"{prediction_col}_mse"
        )

    metrics = predictions.agg(
        mean_squared_error("forecast"), mean_squared_error("baseline")
    )
    report_quality("load forecast", metrics, resolve_output_folder(spark, output))
    return predictions.select(
        timestamp_micros(col("hour") * HOUR).alias("hour_start"), "actual", "forecast"
    )


def _hourly_counts(topic_rows: DataFrame, start_hour: Column, hours: int) -> DataFrame:
    """Return ``hour, actual`` from the first record to the end of the forecast horizon, filling gaps with zero."""
    records = deduplicate_records(topic_rows.drop("payload"))
    counts = materialize(
        records.groupBy(slot("ts", HOUR).alias("hour")).agg(count("*").alias("actual"))
    )
    hour_range = sequence(least(F.min("hour"), start_hour), start_hour + hours - 1)
    return (
        counts.agg(explode(hour_range).alias("hour"))
        .join(counts, "hour", "left")
        .fillna(0, ["actual"])
    )


def _with_forecast(series: DataFrame, burst_factor: float) -> DataFrame:
    """Add ``forecast`` (the hour-of-day mean scaled by a day-of-week factor) and ``baseline`` (the overall mean)."""
    observed = col("known")
    hour_window = Window.partitionBy(pmod("hour", lit(24)))
    weekday_window = Window.partitionBy(pmod(floor(col("hour") / 24), lit(7)))
    cap = burst_factor * (median(observed).over(hour_window) + 1)
    capped = series.withColumn("calm", when(observed > cap, cap).otherwise(observed))
    capped, (observed_mean, capped_mean) = materialize_measured(
        capped, struct(avg("known"), avg("calm"))
    )

    baseline = lit(observed_mean or 0.0)
    weekday_factor = coalesce(
        try_divide(avg("calm").over(weekday_window), lit(capped_mean or 0.0)), lit(1.0)
    )
    forecast = coalesce(avg("calm").over(hour_window) * weekday_factor, baseline)
    return capped.withColumns({"baseline": baseline, "forecast": forecast})
