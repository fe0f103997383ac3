import os
import shutil
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import deliver, rows_of, table
from wardbook.scratch import materialize, scratch_path, scratch_scope
from wardbook.session import run_in_parallel
from wardbook.sources.tables import MAX_FOLDERS, ConcurrentWriteError, Table

JAN = date(2026, 1, 1)
FEB = date(2026, 2, 1)
LONG_AGO = date(1, 1, 1)


def make_monthly_df(spark, *rows):
    return table(spark, "month date, id bigint", rows)


def test_read_fails_for_missing_table_but_not_empty_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()
    empty_df = Table(spark, tmp_path).reset("id bigint, cost decimal(12,2)").read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("id", "bigint"), ("cost", "decimal(12,2)")],
        0,
    )


def test_self_overwrite_preserves_earlier_snapshot(spark, tmp_path):
    target = Table(spark, tmp_path).replace(spark.range(3))
    snapshot = target.read()
    target.replace(snapshot.filter("id > 1"))
    assert rows_of(Table(spark, tmp_path).read()) == [(2,)]
    assert snapshot.count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    target = Table(spark, tmp_path).replace(spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, 7).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        target.append(failing_df.toDF("id"))
    assert Table(spark, tmp_path).read().count() == 3


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    stale_writer = Table(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(5))
    assert Table(spark, tmp_path).read().count() == 1
    assert len(first_writer.unused_folders()) == 1


def test_staged_write_is_not_visible_or_listed_as_unused(spark, tmp_path):
    staged = Table(spark, tmp_path).replace(spark.range(1)).stage(spark.range(5))
    reader = Table(spark, tmp_path)
    assert (reader.read().count(), reader.unused_folders()) == (1, [])
    assert staged.publish().unused_folders() == reader.folders


def test_replayed_batch_is_skipped_after_compaction(spark, tmp_path):
    target = (
        Table(spark, tmp_path)
        .append(spark.range(1), 0)
        .append(spark.range(2), 1)
        .compact()
    )
    assert len(target.folders) == 1
    assert Table(spark, tmp_path).append(spark.range(2), 1).read().count() == 3


def test_only_specified_partitions_are_replaced(spark, tmp_path):
    facts = Table(spark, tmp_path, "month").replace(
        make_monthly_df(spark, (JAN, 1), (FEB, 2), (LONG_AGO, 3))
    )
    unchanged_files = facts.read(["0001-01-01"]).inputFiles()
    facts.replace_partitions(
        make_monthly_df(spark, (JAN, 4)), ["2026-01-01", "2026-02-01"]
    )
    reopened = Table(spark, tmp_path)
    assert rows_of(reopened.read()) == [(LONG_AGO, 3), (JAN, 4)]
    assert reopened.read(["0001-01-01"]).inputFiles() == unchanged_files
    assert [folder[-10:] for folder in reopened.unused_folders()] == [
        "2026-01-01",
        "2026-02-01",
    ]


def test_vacuum_deletes_only_unused_folders_written_by_this_process(spark, tmp_path):
    Table(spark, tmp_path / "earlier run", "month").replace(
        make_monthly_df(spark, (JAN, 1))
    )
    table_dir = shutil.copytree(tmp_path / "earlier run", tmp_path / "facts")
    deliver(table_dir, {"notes.txt": "mine", "data/write=mine/notes.txt": "mine"})
    facts = Table(spark, table_dir)
    preexisting_folders = facts.folders
    facts.replace(make_monthly_df(spark, (JAN, 2), (FEB, 3)))
    facts.replace_partitions(make_monthly_df(spark, (JAN, 4)), ["2026-01-01"])
    assert len(facts.vacuum(keep=1).unused_folders()) == 2
    assert facts.vacuum().unused_folders() == preexisting_folders
    assert rows_of(facts.read()) == [(JAN, 4), (FEB, 3)]

    facts.reset("month date, id bigint").vacuum()
    assert (
        len(list(table_dir.glob("data/*")))
        == len(list(table_dir.rglob("notes.txt")))
        == 2
    )
    with pytest.raises(PermissionError):
        facts.path.free()


def test_small_appends_are_compacted_without_rewriting_large_folder(spark, tmp_path):
    target = Table(spark, tmp_path).append(spark.range(100_000))
    [large_folder] = target.folders
    for batch_id in range(MAX_FOLDERS):
        target.append(spark.range(1, numPartitions=1), batch_id).gather_small_folders()
    assert len(target.folders) == 2 and large_folder in target.folders
    assert target.append(spark.range(5), 0).read().count() == 100_000 + MAX_FOLDERS


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "test").startswith(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_local_paths(df):
        return [uri.removeprefix("file://") for uri in df.inputFiles()]

    unscoped_paths = get_local_paths(materialize(spark.range(1), "test"))
    with scratch_scope(spark):
        [scoped_paths] = run_in_parallel(
            spark, [lambda: get_local_paths(materialize(spark.range(1), "test"))]
        )
        assert all(map(os.path.exists, scoped_paths))
    assert all(map(os.path.exists, unscoped_paths)) and not any(
        map(os.path.exists, scoped_paths)
    )
