"""Tests for the physical plan properties that the jobs rely on at scale."""

import io
import os
import re
from contextlib import redirect_stdout

import pytest
from barspark.operators import trades
from barspark.operators.bars import BAR_KEY, with_calendar_fields
from barspark.operators.skew import split_into_blocks
from barspark.plans.catalog import get_queries
from barspark.sources.layouts import BY_MONTH
from barspark.sources.published import publish, read_published, upsert
from barspark.sources.tables import read_table
from barspark.streaming.documents import start_fetch_health, start_ingest
from barspark.streaming.replay import replayed_landing
from tests.builders import bars

QUERIES = get_queries()

# Queries in which every step after bar deduplication is partitioned by symbol.
PER_SYMBOL_QUERIES = (
    "technical_indicators",
    "smoothed_indicators",
    "feature_means",
    "filled_features",
    "feature_preview",
    "feature_drift",
    "time_split",
    "close_forecasts",
    "next_close_forecasts",
    "trend_forecasts",
    "walk_forward_metrics",
    "ridge_selection",
    "feature_ablation",
    "average_crossovers",
    "band_breakouts",
)


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_plan_details(df, label: str) -> list[str]:
    return re.findall(rf"^{label}: (.*)$", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", PER_SYMBOL_QUERIES)
def test_per_symbol_query_shuffles_once_to_deduplicate_and_once_by_symbol(
    spark, market_dir, name
):
    df = QUERIES[name](spark, market_dir)
    operators = get_plan_operators(df)
    assert operators.count("Scan") == 1
    assert operators.count("Exchange") == 2
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert "SinglePartition" not in get_physical_plan(df)
    assert "BatchEvalPython" not in operators


@pytest.mark.parametrize("name", ["price_jumps", "split_adjusted_indicators"])
def test_combining_bars_and_notices_uses_two_scans_and_three_shuffles(
    spark, market_dir, name
):
    operators = get_plan_operators(QUERIES[name](spark, market_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (2, 3)


def test_feature_windows_share_one_sort(spark, market_dir):
    operators = get_plan_operators(QUERIES["close_forecasts"](spark, market_dir))
    assert "Sort" not in operators[operators.index("Window") :]


def test_query_prunes_columns_and_pushes_down_filters(spark, market_dir):
    df = QUERIES["moving_averages"](spark, market_dir)
    (read_schema,), (filters,) = get_plan_details(df, "ReadSchema"), get_plan_details(
        df, "PushedFilters"
    )
    required_columns = {
        "entry_id",
        "symbol",
        "trade_date",
        "close_price",
        "last_refreshed",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns
    assert "IsNotNull(trade_date)" in filters
    assert "stddev" not in get_physical_plan(df)


def test_momentum_leaders_applies_window_group_limit_before_shuffle(spark, market_dir):
    operators = get_plan_operators(QUERIES["momentum_leaders"](spark, market_dir))[::-1]
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


@pytest.mark.parametrize("name", ["document_bars", "rejected_values", "schema_drift"])
def test_only_one_operator_parses_documents(spark, market_dir, name):
    descriptions = get_physical_plan(QUERIES[name](spark, market_dir)).split("\n\n")
    assert sum("from_json" in description for description in descriptions) == 1


@pytest.mark.parametrize("name", ["document_bars", "rejected_values"])
def test_payloads_without_duplicates_are_not_shuffled(
    spark, market_dir, set_conf, name
):
    def sum_shuffle_bytes(node):
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    set_conf("spark.sql.adaptive.enabled", "false")
    df = QUERIES[name](spark, market_dir)
    df.collect()
    payload_size_df = read_table(spark, market_dir, "quote_responses").selectExpr(
        "sum(length(payload))"
    )
    assert (
        sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
        < payload_size_df.first()[0] / 10
    )


def test_document_stream_parses_payloads_before_shuffle_and_arrow_transfer(
    spark, awkward_dir, tmp_path
):
    with replayed_landing(
        read_table(spark, awkward_dir, "quote_responses"), batches=1
    ) as stream:
        query = start_ingest(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        query.awaitTermination()
    downstream_plan = query._jsq.explainInternal(False).partition("from_json")[0]
    transfer_operators = [
        line
        for line in downstream_plan.splitlines()
        if re.search("Exchange|Arrow", line)
    ]
    assert len(transfer_operators) == 2
    assert not any("payload" in line for line in transfer_operators)


@pytest.mark.parametrize("name", ["watchlist_snapshot", "trades_against_bands"])
def test_joins_do_not_force_broadcast_of_unbounded_tables(
    spark, market_dir, set_conf, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    operators = get_plan_operators(QUERIES[name](spark, market_dir))
    assert "SortMergeJoin" in operators
    assert not {"BroadcastExchange", "CartesianProduct"} & set(operators)


@pytest.mark.parametrize("partitions", [8, 200])
def test_trades_are_shuffled_once_and_hot_symbol_is_split_into_blocks(
    spark, set_conf, partitions
):
    set_conf("spark.sql.shuffle.partitions", partitions)
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    operators = get_plan_operators(QUERIES["tick_indicators"](spark, data_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    valid_ticks_df = trades.filter_valid_ticks(
        read_table(spark, data_dir, "trade_ticks")
    )
    blocks_df = split_into_blocks(
        valid_ticks_df, ["symbol"], trades.TRADE_ORDER, lookback=99
    )
    assert blocks_df.filter("symbol = 'QZINDX'").select("block").distinct().count() >= 4


def test_month_filter_prunes_partitions_after_upsert(spark, tmp_path):
    path = str(tmp_path)
    history_df = with_calendar_fields(bars(spark, {"A": [1.0] * 9}, step=10))
    march_df = history_df.filter("bar_month = 3")
    publish(history_df, path, BY_MONTH)
    upsert(march_df, path, BAR_KEY, layout=BY_MONTH)
    df = BY_MONTH.in_folders_of(march_df, read_published(spark, path))
    assert any(
        "2024/3" in filters for filters in get_plan_details(df, "PartitionFilters")
    )
    assert df.count() == 3
