"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from barspark.operators import bars, skew, trades
from barspark.plans import bars_sql, indicators_sql, signals_sql
from barspark.plans.inputs import read_feed_bars
from barspark.runtime.workspace import stage
from barspark.sources.tables import read_table
from tests.builders import FETCHED_AT, make_bar, day, write_tables
from tests.compare import assert_same_rows, run_sql


def test_find_hot_keys_requires_at_least_two_full_blocks(spark):
    df = spark.range(100).select(
        F.greatest(F.floor(F.col("id") / 10), F.lit(2)).alias("key")
    )
    assert_same_rows(skew.find_hot_keys(df, ["key"], block_rows=10), [(2, 3)])
    assert skew.find_hot_keys(df, ["key"], block_rows=1_000).isEmpty()


@pytest.mark.parametrize("block_rows", [99, 150])
def test_tick_indicators_across_blocks(spark, data_dir, block_rows):
    expected = run_sql(indicators_sql.TICK_INDICATORS, data_dir)
    actual = trades.compute_trade_indicators(
        read_table(spark, data_dir, "trade_ticks"), block_rows
    )
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize("block_rows", [1, 2])
def test_revisions_across_blocks(spark, awkward_dir, block_rows):
    actual = bars.find_revisions(read_table(spark, awkward_dir, "bar_feed"), block_rows)
    assert_same_rows(actual, run_sql(bars_sql.BAR_REVISIONS, awkward_dir))


def test_revisions_with_feed_skewed_to_one_bar(spark, tmp_path):
    deliveries = [make_bar("HOT", day(0), float(i * i // 900 % 3)) for i in range(600)]
    deliveries += [make_bar("COLD", day(i // 2), float(i % 3)) for i in range(40)]
    feed = [
        row | {"entry_id": i, "fetched_at": FETCHED_AT}
        for i, row in enumerate(deliveries)
    ]
    input_dir = write_tables(tmp_path, {"bar_feed": feed + feed[:1] * 300})
    actual = bars.find_revisions(
        read_table(spark, input_dir, "bar_feed").repartition(5), block_rows=20
    )
    assert_same_rows(actual, run_sql(bars_sql.BAR_REVISIONS, input_dir))


def test_salted_join_to_the_bands(spark, data_dir):
    bands = trades.compute_daily_bands(read_feed_bars(spark, data_dir))
    ticks_with_side = trades.with_band_side(
        read_table(spark, data_dir, "trade_ticks"), bands, block_rows=7
    )
    expected = run_sql(signals_sql.TRADES_AGAINST_BANDS, data_dir)
    assert_same_rows(trades.count_outside_bands(ticks_with_side), expected)


def test_block_size_is_bounded_with_tied_timestamps_and_heavily_duplicated_row(spark):
    row_id = F.greatest("id", F.lit(0))
    key = F.when(row_id < 60_000, -1).otherwise(row_id % 500).alias("key")
    df = spark.range(-45_000, 90_000).select(
        key, F.lit(0).alias("time"), row_id.alias("id")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "_without_copies", lambda shuffled, *_: shuffled)
        blocks = skew.split_into_blocks(
            df, ["key"], ["time", "id"], lookback=99, block_rows=1_000
        )
    assert blocks.groupBy("key", "block").count().agg(F.max("count")).first()[0] < 1_400
    assert blocks.filter("NOT is_context").count() == 90_000


def test_salted_join_preserves_rows_when_hot_keys_exceed_broadcast_limit(
    spark, market_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_FREQUENT_KEYS", 1)
    test_salted_join_to_the_bands(spark, market_dir)


def test_sample_limit_produces_larger_blocks_without_changing_results(
    spark, market_dir, monkeypatch
):
    ticks = read_table(spark, market_dir, "trade_ticks")

    def count_blocks():
        valid_ticks = trades.filter_valid_ticks(ticks)
        blocks = skew.split_into_blocks(
            valid_ticks, ["symbol"], trades.TRADE_ORDER, 99, block_rows=100
        )
        return blocks.select("block").distinct().count()

    baseline_block_count = count_blocks()
    monkeypatch.setattr(skew, "MAX_SAMPLE_ROWS", ticks.count() // 2)
    assert 2 < count_blocks() < baseline_block_count
    test_tick_indicators_across_blocks(spark, market_dir, block_rows=100)


def test_global_index_follows_sort_order_across_partitions(spark):
    df = spark.range(400_000).select(
        ((F.col("id") * 7919) % 400_000).alias("rank"), F.sha1(F.bin("id")).alias("pad")
    )
    assert (
        skew.with_global_index(df, ["rank"], stage).filter("position != rank").isEmpty()
    )
