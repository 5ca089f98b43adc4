"""Test bad closes, splits and returns on synthetic price series with injected errors."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from barspark.operators import peers
from barspark.operators.adjustments import adjust_for_splits, detect_jumps
from barspark.operators.returns import (
    get_latest_corporate_actions,
    compute_total_returns,
)
from barspark.plans import forecasts
from tests.builders import FETCHED_AT, make_bar, day, make_dataframe, write_tables
from tests.compare import assert_same_rows


def make_bar_feed(**prices_by_symbol):
    """Build bar feed rows from each symbol's closes, or (open, close) pairs where they differ."""
    rows = [
        make_bar(symbol, day(i), close) | {"open_price": open_price}
        for symbol, prices in prices_by_symbol.items()
        for i, price in enumerate(prices)
        for open_price, close in [price if isinstance(price, tuple) else (price, price)]
    ]
    return [
        row | {"entry_id": i, "fetched_at": FETCHED_AT} for i, row in enumerate(rows)
    ]


def make_corporate_action_notices(*rows):
    return [
        dict(zip(("symbol", "effective_date", "split_ratio", "dividend"), row))
        | {"notice_id": i, "announced_at": datetime(2023, 1, 1)}
        for i, row in enumerate(rows)
    ]


def make_input_dfs(spark, feed, notices=()):
    actions_df = get_latest_corporate_actions(
        make_dataframe(spark, "corporate_actions", list(notices))
    )
    return make_dataframe(spark, "bar_feed", feed), actions_df


def test_classifies_each_jump_type(spark):
    feed = make_bar_feed(
        CALM=[10.0, 13.0, None, 0.0, -4.0, 10.0],
        SPIKE=[10.0, (None, 101.0), None, 10.2],
        SPLIT=[90.0, 91.0, None, 30.0, 31.0],
        REVERSE=[1.0, 5.1, 5.0],
        THREEFORTWO=[90.0, (60.0, 56.0), 57.0],
        ANNOUNCED=[70.0, 10.0],
        CRASH=[101.0, 18.7, 18.0],
        MOVE=[10.0, 25.0, 24.0],
        BADFIRST=[(10.0, 100.0), 10.0, 10.0],
        BADTWICE=[10.0, (10.0, 100.0), (10.0, 100.0), 10.0, 10.0],
        FRESH=[10.0, 10.0, 20.0],
        ALONE=[3.0],
    )
    expected = [
        ("SPIKE", day(1), "spike", 10.0, 101.0, None),
        ("SPLIT", day(3), "suspected_split", 91.0, 30.0, 3.0),
        ("REVERSE", day(1), "suspected_split", 1.0, 5.1, 0.2),
        ("THREEFORTWO", day(1), "suspected_split", 90.0, 56.0, 1.5),
        ("ANNOUNCED", day(1), "split", 70.0, 10.0, 7.0),
        ("CRASH", day(1), "move", 101.0, 18.7, None),
        ("MOVE", day(1), "move", 10.0, 25.0, None),
        ("BADFIRST", day(0), "bad_close", None, 100.0, None),
        ("BADTWICE", day(1), "bad_close", None, 100.0, None),
        ("BADTWICE", day(2), "bad_close", None, 100.0, None),
        ("FRESH", day(2), "unconfirmed", 10.0, 20.0, None),
    ]
    assert_same_rows(
        detect_jumps(
            *make_input_dfs(
                spark, feed, make_corporate_action_notices(("ANNOUNCED", day(1), 7.0))
            )
        ),
        expected,
    )


def test_split_adjustment_restores_original_series(spark):
    true_closes = [40 + math.sin(i) for i in range(30)]
    factors = [6.0] * 10 + [2.0] * 10 + [1.0] * 10
    quoted_closes = [
        close * factor for close, factor in zip(true_closes, factors, strict=True)
    ]
    quoted_closes[15], true_closes[15] = quoted_closes[15] * 10, None
    expected = [
        ("A", day(i), true_closes[i], 100 * factors[i], factors[i]) for i in range(30)
    ]
    assert_same_rows(
        adjust_for_splits(*make_input_dfs(spark, make_bar_feed(A=quoted_closes))),
        expected,
    )


def test_corporate_actions_between_valid_closes_compound_in_order(spark):
    notices = make_corporate_action_notices(
        ("A", day(0), 5.0, 9.0),
        ("a ", day(1), None, 1.0),
        ("A", day(2), 4.0, None),
        ("A", day(2), 2.0, 0.5),
        ("A", day(3), math.inf, -1.0),
    )
    feed = make_bar_feed(A=[100.0, None, (50.0, 500.0), 54.0, 27.0])
    expected = [
        ("A", day(0), 100.0, None, None, None, None, 1.0),
        ("A", day(3), 54.0, 100.0, 2.0, 2.0, 1.1, 1.1),
        ("A", day(4), 27.0, 54.0, 1.0, 0.0, 0.5, 0.55),
    ]
    assert_same_rows(
        compute_total_returns(*make_input_dfs(spark, feed, notices)), expected
    )


def test_backtest_does_not_count_bad_closes_or_splits_as_returns(spark, tmp_path):
    closes = [50 + math.sin(i * 0.3) + i * 7 % 5 / 10 for i in range(100)]
    feed = make_bar_feed(
        PLAIN=closes,
        SPLIT=[close * 3 for close in closes[:90]] + closes[90:],
        TENFOLD=[*closes[:99], (closes[99], closes[99] * 10)],
    )
    actual_df = forecasts.forecast_backtest(
        spark, write_tables(tmp_path, {"bar_feed": feed})
    )
    baseline, split, tenfold = actual_df.orderBy("symbol").collect()
    assert baseline.holding_return == pytest.approx(closes[99] / closes[80] - 1)
    assert split[1:] == pytest.approx(baseline[1:])
    assert tenfold.holding_return == pytest.approx(closes[98] / closes[80] - 1)
    assert abs(tenfold.strategy_return) < 0.2


def test_peers_across_blocks_with_gaps_ties_and_nearly_constant_returns(spark):
    rng = np.random.default_rng(1)
    wide_pdf = pd.DataFrame(
        rng.normal(size=(90, 20)), columns=[f"S{n:02}" for n in range(20)]
    )
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.17)
    wide_pdf = wide_pdf.assign(
        TWIN=wide_pdf.S01 * 2, FLAT=0.01, STEADY=0.01 + wide_pdf.S02 * 1e-5
    )
    rows = [
        (symbol, day(i), value, 2024)
        for (i, symbol), value in wide_pdf.stack().dropna().items()
    ]
    schema = "symbol string, trade_date date, daily_return double, bar_year int"
    returns_df = spark.createDataFrame(rows, schema)
    corr_matrix = wide_pdf.drop(columns="FLAT").corr(min_periods=60)
    expected = [
        (symbol, rank, peer, correlation)
        for symbol in corr_matrix
        for candidates in [corr_matrix[symbol].drop(symbol).dropna().items()]
        for ranked in [
            sorted(candidates, key=lambda item: (-round(item[1], 9), item[0]))
        ]
        for rank, (peer, correlation) in enumerate(ranked[:5], start=1)
    ]
    actual_df = peers.find_closest_peers(
        peers.yearly_series(returns_df), block_symbols=4
    )
    assert_same_rows(
        actual_df.select("symbol", "place", "peer", "correlation"), expected
    )


def make_yearly_series(spark, returns):
    """Build yearly series from returns keyed by (symbol, year), on consecutive days from day 1."""
    rows = [
        (*key, [*range(1, len(values) + 1)], values.tolist())
        for key, values in returns.items()
    ]
    schema = "symbol string, bar_year int, days array<int>, returns array<double>"
    return spark.createDataFrame(rows, schema)


def test_peer_shuffle_size_scales_at_most_linearly_with_symbol_count(spark):
    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle_bytes(n_symbols):
        returns = np.random.default_rng(1).normal(size=(n_symbols, 60))
        series_df = make_yearly_series(
            spark, {(f"S{n:04}", 2024): values for n, values in enumerate(returns)}
        )
        bytes_before = get_total_shuffle_bytes()
        actual = peers.find_closest_peers(series_df, block_symbols=16).collect()
        expected_peers = np.argsort(-np.corrcoef(returns), axis=1)[:, 1:6]
        assert [
            int(row.peer[1:]) for row in sorted(actual)
        ] == expected_peers.ravel().tolist()
        return get_total_shuffle_bytes() - bytes_before

    assert measure_shuffle_bytes(1200) < 3.5 * measure_shuffle_bytes(400)


def test_peer_ties_break_by_ascending_symbol_within_year(spark):
    returns = np.random.default_rng(1).normal(size=70)
    symbols_by_year = {
        2023: [*"ZaÄ😀～bcdefghij"],
        2024: [*"ABCDEFGHIJKLMNOPQRSTUVWXYZ"],
        2022: ["A"],
    }
    series_df = make_yearly_series(
        spark,
        {
            (symbol, year): returns
            for year in symbols_by_year
            for symbol in symbols_by_year[year]
        },
    )
    expected = [
        (symbol, year, rank, peer, 70, 1.0)
        for year in symbols_by_year
        for symbol in symbols_by_year[year]
        for rank, peer in enumerate(
            sorted(set(symbols_by_year[year]) - {symbol})[:5], start=1
        )
    ]
    for block_symbols in (2, 100):
        assert_same_rows(
            peers.find_closest_peers(series_df, block_symbols=block_symbols), expected
        )
