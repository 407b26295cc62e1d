"""Model quality reporting for the machine learning jobs."""

import logging

from pyspark.sql import DataFrame

from swapmeet.sources.outputs import replace_table

log = logging.getLogger(__name__)


def report_quality(model_name: str, metrics: DataFrame, output: str) -> None:
    """Write a model's single row of metrics to the ``quality`` table and log it."""
    log.info(
        "%s: %s",
        model_name,
        replace_table(metrics, f"{output}/quality").first().asDict(),
    )
