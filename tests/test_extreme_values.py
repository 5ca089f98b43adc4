"""Test that synthetic values at the limits of their data types are never silently dropped."""

import math
from datetime import datetime

import pytest

from barspark.operators import pooled
from barspark.plans import documents, forecasts, signals, signals_sql
from barspark.plans.inputs import load_feed_examples
from tests.builders import (
    FETCHED_AT,
    make_bar,
    day,
    make_quote_response,
    make_trade,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql

OSCILLATING_PRICES = {i: 50 + 9 * math.sin(i * 0.3) + i * 7 % 5 for i in range(60)}
SYMBOLS = ("SOUND", "L" * 300, ".hidden", "é" * 100)


def feed(**closes_by_symbol):
    rows = [
        make_bar(symbol, day(i), close)
        for symbol, closes in closes_by_symbol.items()
        for i, close in enumerate(closes)
    ]
    return [
        row | {"entry_id": i, "fetched_at": FETCHED_AT} for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module", params=[1e-150, 1e-250])
def tiny_close_dir(tmp_path_factory, request):
    tables = {
        "bar_feed": feed(TINY=(OSCILLATING_PRICES | {20: request.param}).values())
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    timestamps = (datetime.min, datetime(2024, 2, 1, 10), datetime.max)
    tables = {
        "bar_feed": feed(
            SOUND=OSCILLATING_PRICES.values(), HUGE=[1e-200, 1e300, 1e308, 2.0] * 15
        ),
        "trade_ticks": [
            make_trade(i, "SOUND", ts, 1e3) for i, ts in enumerate(timestamps)
        ],
        "quote_responses": [
            make_quote_response(i, symbol, OSCILLATING_PRICES)
            for i, symbol in enumerate(SYMBOLS)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("extreme"), tables)


def test_handles_trades_at_min_and_max_timestamps(spark, extreme_dir):
    expected = run_sql(signals_sql.TRADES_AGAINST_BANDS, extreme_dir)
    assert_same_rows(signals.trades_against_bands(spark, extreme_dir), expected)


def test_chart_file_names_are_unique_and_not_hidden(spark, extreme_dir):
    file_names = {
        row.file_name
        for row in documents.symbol_chart_files(spark, extreme_dir).collect()
    }
    assert len(file_names) == len(SYMBOLS)
    assert not any(name.startswith(".") for name in file_names)


def test_robust_fit_includes_rows_around_near_zero_close(spark, tiny_close_dir):
    (fit,) = forecasts.robust_pooled_fit(spark, tiny_close_dir).collect()
    assert fit.n_rows == 45
    assert all(map(math.isfinite, [fit.mean_loss, fit.intercept, *fit.coefficients]))


def test_regressions_include_rows_around_near_zero_close(spark, tiny_close_dir):
    examples_df = load_feed_examples(spark, tiny_close_dir)
    assert pooled.fit_pooled(examples_df).first().n_train == 48
    assert pooled.fit_spark_ml(examples_df).stages[-1].summary.numInstances == 48
    per_symbol_df = forecasts.close_forecasts(spark, tiny_close_dir)
    assert per_symbol_df.filter("abs(prediction - close_price) < 100").count() == 12
    assert_same_rows(
        forecasts.pooled_forecasts(spark, tiny_close_dir), per_symbol_df, 1e-6
    )


@pytest.mark.parametrize(
    ("query", "message"),
    [
        (forecasts.close_forecasts, "symbol HUGE: the fit is not finite"),
        (forecasts.pooled_forecasts, "the fit is not finite"),
        (forecasts.robust_pooled_fit, "the fit is not finite"),
    ],
)
def test_fit_raises_on_indicator_overflow(spark, extreme_dir, query, message):
    with pytest.raises(Exception, match=message):
        query(spark, extreme_dir).collect()
