"""Tests for published tables, append-only tables and staging directories."""

from operator import not_
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from barspark.runtime import workspace
from barspark.runtime.task_files import resolve_task_folder
from barspark.sources.append_only import append_missing, read_appended
from barspark.sources.layouts import BY_DAY, Layout
from barspark.sources.published import (
    is_published,
    publish,
    read_published,
    list_superseded_folders,
    upsert,
)
from tests.builders import bars
from tests.compare import assert_same_rows


def rows(spark, *values):
    return spark.createDataFrame(list(values), "key string, rank int, value string")


def test_publish_replaces_content_without_deleting_files(spark, tmp_path):
    previous_df = publish(rows(spark, ("a", 1, "old")), str(tmp_path))
    publish(rows(spark, ("b", 1, "new")), str(tmp_path))
    assert_same_rows(read_published(spark, str(tmp_path)), [("b", 1, "new")])
    assert_same_rows(previous_df, [("a", 1, "old")])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    valid_df = rows(spark, ("a", 1, "good"))
    failing_df = valid_df.withColumn("value", F.raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        publish(failing_df, str(tmp_path))
    assert not is_published(spark, str(tmp_path))
    publish(valid_df, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        upsert(failing_df, str(tmp_path), ["key"])
    assert_same_rows(read_published(spark, str(tmp_path)), valid_df)


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    publish(rows(spark), str(tmp_path), Layout(folders=("key",)))
    assert read_published(spark, str(tmp_path)).columns == ["key", "rank", "value"]


def test_upsert_keeps_latest_write_per_key(spark, tmp_path):
    path = str(tmp_path)
    publish(rows(spark, ("a", 1, "base"), ("b", 1, "base")), path)
    upsert(rows(spark, ("b", 9, "first"), ("c", 1, "first")), path, ["key"])
    upsert(rows(spark, ("b", 0, None)), path, ["key"])
    assert_same_rows(
        read_published(spark, path),
        [("a", 1, "base"), ("b", 0, None), ("c", 1, "first")],
    )
    keys_df = spark.createDataFrame([("b",)], "key string")
    assert_same_rows(read_published(spark, path, matching=keys_df), [("b", 0, None)])


def test_upsert_precedence_is_preserved_across_compaction(spark, tmp_path):
    path = str(tmp_path)
    for i, rank in enumerate([3, 7, None, 5, 7, 1, 2]):
        updates_df = rows(spark, ("a", rank, f"write {i}"))
        upsert(updates_df, path, ["key"], precedence=["rank"], max_parts=2)
    table_df = read_published(spark, path)
    assert_same_rows(table_df, [("a", 7, "write 4")])
    assert len({Path(file).parent for file in table_df.inputFiles()}) <= 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    def make_versioned_df(count, version):
        return (
            spark.range(count).select("id", F.lit(version).alias("version")).coalesce(1)
        )

    path = str(tmp_path)
    base_df = publish(make_versioned_df(50_000, 0), path)
    for version in range(1, 6):
        upsert(make_versioned_df(6 - version, version), path, ["id"], max_parts=3)
    table_df = read_published(spark, path)
    assert_same_rows(table_df.filter("version > 0"), [(i, 5 - i) for i in range(5)])
    assert table_df.count() == 50_000
    assert set(base_df.inputFiles()) <= set(table_df.inputFiles())
    active_dirs = {Path(file).parent.name for file in table_df.inputFiles()}
    superseded_dirs = {
        Path(folder).name for folder in list_superseded_folders(spark, path)
    }
    assert len(active_dirs) <= 3
    assert (
        superseded_dirs == {folder.name for folder in tmp_path.iterdir()} - active_dirs
    )


def test_append_missing_adds_each_key_once(spark, tmp_path):
    path = str(tmp_path / "table")
    key_columns = ["symbol", "trade_date"]
    bars_df = bars(spark, {"A": [1.0, 2.0, 3.0], "B": [4.0]})
    for batch_df in (bars_df.filter("close_price = 2"), bars_df, bars_df):
        append_missing(batch_df, path, key_columns, BY_DAY)
    assert_same_rows(read_appended(spark, path, bars_df.schema), bars_df)


def test_staging_uses_shared_directory_and_cleans_up(spark):
    with workspace.staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert staged_df.count() == 3
    assert not file.parent.exists()


def test_cluster_does_not_fall_back_to_local_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(mock_spark)


def test_cluster_rejects_local_directory_not_visible_to_executors(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert workspace.get_shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
    # Tasks receive this stub, so the directory appears missing, as it would on another host.
    monkeypatch.setattr(
        workspace, "os", SimpleNamespace(path=SimpleNamespace(isdir=not_))
    )
    workspace.is_shared.cache_clear()
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.get_shared_root(spark)


def test_tasks_receive_session_storage_settings(spark, tmp_path, set_conf):
    # Dummy secret key, used only in this test.
    set_conf("fs.s3a.secret.key", "hunter2")
    task_folder = resolve_task_folder(spark, str(tmp_path))
    assert task_folder.settings["fs.s3a.secret.key"] == "hunter2"
    assert "hunter2" not in repr(task_folder)
