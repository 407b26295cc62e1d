"""Intermediate tables in the cluster's shared directory.

Results that are reused or that feed the next iteration of a loop are written as Parquet
under ``spark.checkpoint.dir``. This truncates lineage, tolerates executor loss, and gives
the optimizer accurate size statistics for choosing join strategies.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from swapmeet.sources.files import Location

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="swapmeet-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope or the shared directory."""
    return f"{_active_scope.get() or shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared directory."""
    return output_dir or new_scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new directory that is deleted on exit.

    DataFrames created inside the block may read those tables, so they must be consumed before it exits.
    """
    scratch_path = new_scratch_path(spark, "scratch")
    scratch_dir = Location(spark, scratch_path)
    scratch_dir.make_folder()
    token = _active_scope.set(scratch_path)
    try:
        yield
    finally:
        _active_scope.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to an intermediate table and read it back, optionally in another session."""
    spark = session or rows.sparkSession
    path = new_scratch_path(spark, "table")
    # Dictionary encoding is slow for IDs and hashes, and makes Spark underestimate tables with repeated text.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, metric: Column, session: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate metric observed during the write."""
    observation = Observation()
    table = materialize(rows.observe(observation, metric.alias("measure")), session)
    return table, observation.get["measure"]


def materialize_counted(
    rows: DataFrame, session: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    return materialize_measured(rows, count("*"), session)


def materialize_on_demand(rows: DataFrame) -> Callable[[], DataFrame]:
    """Return a memoized function that materializes ``rows`` on first call, in the scratch scope it was created in."""
    return cache(partial(copy_context().run, materialize, rows))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, in the caller's job group and scratch scope."""
    # A local session creates its shared directory lazily, so initialize it here to avoid a race between threads.
    shared_root(spark)

    def run_in_session(action: Callable[[], Any]) -> Any:
        # Spark resolves Python data sources through the thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(run_in_session), action)
            for action in actions
        ]
        return [future.result() for future in futures]
