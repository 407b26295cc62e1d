"""Two-sided offer matching on Spark: streaming services and supporting data jobs."""
