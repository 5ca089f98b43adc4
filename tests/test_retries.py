"""Test that results are unchanged when tasks fail after processing, as on executor loss."""

from pathlib import Path

from pyspark import TaskContext

from barspark.operators import trades
from barspark.operators.bars import with_calendar_fields
from barspark.plans import indicators_sql
from barspark.sources.bar_store import ParquetBarStore
from barspark.sources.published import publish
from barspark.sources.tables import read_table
from barspark.sources.text_files import with_files_written
from tests.builders import bars
from tests.compare import assert_same_rows, run_sql


def with_first_attempt_failure(df):
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retry_does_not_duplicate_loaded_bars(spark, tmp_path):
    history_df = bars(spark, {"A": [1.0] * 50, "B": [2.0] * 40})
    store = ParquetBarStore(spark, f"{tmp_path}/store")
    store.load(with_first_attempt_failure(history_df))
    assert_same_rows(store.read(), with_calendar_fields(history_df))


def test_block_splitting_is_deterministic_across_task_retries(spark, awkward_dir):
    expected = run_sql(indicators_sql.TICK_INDICATORS, awkward_dir)
    ticks_df = with_first_attempt_failure(read_table(spark, awkward_dir, "trade_ticks"))
    actual = with_first_attempt_failure(
        trades.compute_trade_indicators(ticks_df, block_rows=100)
    )
    assert_same_rows(actual.select(expected.column_names), expected)


def test_task_retry_does_not_duplicate_text_files(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [("a", "1"), ("b", "22")], "file_name string, content string"
    )
    written_df = with_first_attempt_failure(
        with_files_written(texts_df, f"{tmp_path}/files")
    )
    assert_same_rows(publish(written_df, f"{tmp_path}/index"), [("a", 1), ("b", 2)])
    file_contents = {
        file.name: file.read_text() for file in Path(tmp_path, "files").iterdir()
    }
    assert file_contents == {"a": "1", "b": "22"}
