"""Tests for loading the Parquet and SQL bar stores."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barspark.operators.bars import with_calendar_fields
from barspark.sources.bar_store import ParquetBarStore
from barspark.sources.layouts import BY_MONTH
from barspark.sources.tables import table_path
from tests.builders import make_bar, bars, day, make_dataframe
from tests.compare import assert_same_rows


@pytest.fixture
def parquet_store(spark, tmp_path):
    return ParquetBarStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["parquet_store", "sql_store"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def weekly(spark):
    return bars(
        spark, {"A": [1.0, None, *map(float, range(10))], "B": [5.0] * 7}, step=7
    )


def list_data_files(store):
    return sorted(Path(store.path).glob("bar_year=*/bar_month=*/*.parquet"))


def test_files_are_partitioned_by_month_and_sorted_by_date_descending(
    parquet_store, weekly
):
    parquet_store.load(weekly.repartition(4))
    assert len(list_data_files(parquet_store)) == 3
    for file in list_data_files(parquet_store):
        dates = pq.ParquetFile(file).read()["trade_date"].to_pylist()
        assert dates == sorted(dates, reverse=True)
        assert {f"bar_month={trade_date.month}" for trade_date in dates} == {
            file.parent.name
        }


def test_large_month_partition_is_written_by_multiple_tasks(
    spark, parquet_store, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    bar_columns = (
        F.lit(value).alias(name) for name, value in make_bar("A", day(0), 1.0).items()
    )
    parquet_store.append(spark.range(0, 40_000, numPartitions=4).select(*bar_columns))
    assert len(list_data_files(parquet_store)) == 4
    assert parquet_store.read().count() == 40_000


def test_load_preserves_existing_files_and_writes_plain_parquet(
    spark, parquet_store, weekly
):
    parquet_store.load(weekly.filter(weekly.trade_date < day(40)))
    original_contents = {
        file: file.read_bytes() for file in list_data_files(parquet_store)
    }
    parquet_store.load(weekly)
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert spark.read.parquet(parquet_store.path).count() == 19


@pytest.mark.parametrize(
    "written", ["false", "bar_month = 3", "bar_day > 10", "symbol = 'B'", "true"]
)
def test_interrupted_load_recovers_from_any_partial_write(
    spark, parquet_store, weekly, written
):
    parquet_store.load(weekly.filter(weekly.trade_date < day(10)))
    parquet_store.append(parquet_store.begin_load(weekly).filter(written))
    reopened_store = ParquetBarStore(spark, parquet_store.path)
    for _ in range(2):
        reopened_store.load(weekly)
        assert_same_rows(reopened_store.read(), with_calendar_fields(weekly))


def test_uncommitted_task_output_does_not_create_duplicates(parquet_store, weekly):
    # This is where Spark keeps the files of finished tasks until their whole job commits.
    task_output_dir = (
        f"{parquet_store.path}/_temporary/0/task_20240101000000_0001_m_000000"
    )
    BY_MONTH.write(
        parquet_store.begin_load(weekly).filter("bar_month = 3"), task_output_dir
    )
    parquet_store.load(weekly)
    assert_same_rows(parquet_store.read(), with_calendar_fields(weekly))


def test_interrupted_load_is_recovered_when_loading_different_bars(
    parquet_store, weekly
):
    parquet_store.append(
        parquet_store.begin_load(weekly.filter("symbol = 'A'")).filter("bar_month = 3")
    )
    parquet_store.load(weekly.filter("symbol = 'B'"))
    assert_same_rows(parquet_store.read(), with_calendar_fields(weekly))


def test_load_fails_on_corrupt_store(parquet_store, weekly, set_conf):
    parquet_store.load(weekly.filter("symbol = 'A'"))
    # Simulate corruption with a file that is not valid Parquet.
    (list_data_files(parquet_store)[-1].parent / "damaged.parquet").write_text(
        "not a table"
    )
    file_count = len(list_data_files(parquet_store))
    set_conf("spark.sql.files.ignoreCorruptFiles", "true")
    with pytest.raises(Exception, match="damaged.parquet"):
        parquet_store.load(weekly)
    assert len(list_data_files(parquet_store)) == file_count


@pytest.mark.parametrize("folders", [[], ["bar_year", "bar_month"]])
def test_load_rejects_target_with_mismatched_schema(parquet_store, weekly, folders):
    mismatched_df = with_calendar_fields(weekly).withColumnRenamed(
        "trade_date", "other"
    )
    mismatched_df.write.partitionBy(folders).parquet(parquet_store.path)
    with pytest.raises(ValueError, match="store"):
        parquet_store.load(weekly)


def test_initial_load_accepts_empty_table_written_by_spark(
    spark, parquet_store, weekly
):
    make_dataframe(spark, "stored_bars", []).write.parquet(parquet_store.path)
    assert [parquet_store.load(weekly).count() for _ in range(2)] == [19, 0]
    assert_same_rows(parquet_store.read(), with_calendar_fields(weekly))


def test_load_rejects_nonempty_unpartitioned_target(parquet_store, weekly):
    with_calendar_fields(weekly).write.parquet(parquet_store.path)
    with pytest.raises(ValueError, match="take it over"):
        parquet_store.load(weekly)


def test_interrupted_migration_blocks_loads_until_rerun(
    spark, parquet_store, awkward_dir, weekly
):
    source_path = table_path(awkward_dir, "stored_bars")
    original_append = ParquetBarStore.append

    def fail_after_partial_append(store, df):
        original_append(store, df.filter("bar_month = 3").distinct())
        raise ConnectionError("lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetBarStore, "append", fail_after_partial_append)
        parquet_store.take_over(source_path)
    with pytest.raises(ValueError, match="not finished"):
        parquet_store.load(weekly)
    parquet_store.take_over(source_path)
    parquet_store.load(weekly)
    parquet_store.take_over(source_path)
    expected = with_calendar_fields(
        spark.read.parquet(source_path).unionByName(weekly, True)
    )
    assert_same_rows(parquet_store.read(), expected)


def test_migration_fails_verification_when_rows_are_lost(
    parquet_store, awkward_dir, monkeypatch
):
    original_append = ParquetBarStore.append
    monkeypatch.setattr(
        ParquetBarStore, "append", lambda self, df: original_append(self, df.distinct())
    )
    with pytest.raises(ValueError, match="exactly the rows"):
        parquet_store.take_over(table_path(awkward_dir, "stored_bars"))


def test_migration_rejects_mismatched_schema_or_corrupt_source(
    parquet_store, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="columns"):
        parquet_store.take_over(table_path(awkward_dir, "bar_feed"))
    # Simulate corruption with a file that is not valid Parquet.
    (tmp_path / "damaged.parquet").write_text("not a table")
    with pytest.raises(Exception, match="damaged.parquet"):
        parquet_store.take_over(f"{tmp_path}/damaged.parquet")
    assert not parquet_store.exists()
