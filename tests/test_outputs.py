"""Test write visibility and data retention for output tables and scratch directories."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from swapmeet.sources.outputs import (
    AppendTable,
    MergeTable,
    create_table,
    replace_partitions,
    replace_table,
)
from swapmeet.workspace import materialize, materialize_all, scratch_scope, shared_root


def values(df) -> list:
    return sorted(row[0] for row in df.collect())


def make_failing_df(spark):
    return spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("broken")).alias("id")
    )


def test_replace_table_backs_up_previous_version(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    assert values(replace_table(spark.range(5, 7), path)) == [5, 6]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert values(spark.read.parquet(str(backup_dir))) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    with pytest.raises(PySparkException, match="broken"):
        replace_table(make_failing_df(spark), path)
    assert values(spark.read.parquet(path)) == [0, 1]


def test_only_partitions_with_new_rows_are_replaced(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "id long, part long"
    replace_partitions(spark.createDataFrame([(1, 1), (2, 2)], schema), path, "part")
    assert values(
        replace_partitions(
            spark.createDataFrame([(3, 2), (4, 3)], schema), path, "part"
        )
    ) == [1, 3, 4]


def test_create_table_fails_if_path_exists(spark, tmp_path):
    create_table(spark.range(2), str(tmp_path / "table"))
    with pytest.raises(FileExistsError):
        create_table(spark.range(3), str(tmp_path / "table"))


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id long")
    assert values(table.read()) == []
    table.append(spark.range(2), batch_id=0)
    table.append(spark.range(9), batch_id=0)
    with pytest.raises(PySparkException, match="broken"):
        table.append(make_failing_df(spark))
    table.append(spark.range(5, 6))
    assert sorted(table.read_with_batch_id().collect()) == [(0, 0), (1, 0), (5, 1)]


def test_merge_table_compacts_batches_and_ignores_replays(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    def make_batch(batch_id):
        return spark.createDataFrame(
            [("all", batch_id), (f"only {batch_id}", 1)], table.schema
        ).coalesce(1)

    table = MergeTable(
        spark, str(tmp_path), "key string, total long", sum_by_key, fan_in=2
    )
    table.merge(make_batch(0))
    snapshot_df = table.read()
    for batch_id in range(1, 11):
        table.merge(make_batch(batch_id), batch_id)
        table.merge(make_batch(batch_id), batch_id)
    assert dict(table.read().collect()) == {"all": 55} | {
        f"only {batch_id}": 1 for batch_id in range(11)
    }
    assert dict(snapshot_df.collect()) == {"all": 0, "only 0": 1}
    active_folders = {
        folder.name
        for folder in tmp_path.iterdir()
        if str(folder) not in table.superseded_folders()
    }
    assert active_folders == {"batches-0-7", "batches-8-9", "batches-10-10"}


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = [
            get_first_file(df) for df in materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in scoped_files
        )
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(spark)
