"""The Spark settings that the jobs are tuned for. Results do not depend on any of them."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single high-volume user or popular item can account for a large share of all rows, so split
    # skewed join partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pattern matching and JSON decoding are CPU-intensive, so preserve parallelism for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Redeliveries are deduplicated however late they arrive, so keep that unbounded state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A matcher micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "swapmeet") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The deployment sets the master, memory and directories."""
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_SETTINGS)
