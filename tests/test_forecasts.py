"""Test the model queries against single-machine reference implementations."""

import math
from collections import Counter
from functools import cmp_to_key

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from barspark.functions import lasso
from barspark.operators import metrics, pooled, regression
from barspark.operators.features import build_next_close_examples
from barspark.plans import (
    documents,
    documents_sql,
    forecasts,
    forecasts_sql,
    indicators_sql,
    inputs_sql,
    loads_sql,
    streams,
)
from barspark.plans.inputs import load_feed_examples
from tests import brute_force as plain
from tests.brute_force import FEATURES
from tests.builders import bars, day
from tests.compare import assert_same_rows, run_sql

TOLERANCE = 1e-7
FORECAST_COLUMNS = ["symbol", "trade_date", "close_price", "prediction"]


@pytest.fixture(scope="module")
def examples(data_dir):
    return plain.examples(data_dir)


@pytest.fixture(scope="module")
def predicted(examples):
    return plain.forecasts(examples)


@pytest.fixture(scope="module")
def relative(predicted):
    rows = predicted[predicted.close_price > 0]
    return rows.assign(error=(rows.close_price - rows.prediction) / rows.close_price)


@pytest.fixture(scope="module")
def pooled_predicted(examples):
    model = plain.fit(examples[~examples.is_test].dropna(subset="close_price"))
    test = examples[examples.is_test]
    return test.assign(prediction=plain.predict(model, test))


def reference_next_predictions(bars_sql, data_dir):
    predictions = []
    indicators_query = inputs_sql.build_daily_indicators_sql(bars_sql)
    for _, series in plain.load_split_bars(indicators_query, data_dir).groupby(
        "symbol"
    ):
        rows = series.assign(next_close=series.close_price.shift(-1))
        rows = rows.fillna(rows[~rows.is_test][FEATURES].mean()).dropna(subset=FEATURES)
        train = rows[~rows.is_test][:-1].dropna(subset="next_close")
        test = rows[rows.is_test]
        if len(train) >= 10:
            model = plain.fit(train, label="next_close")
            predictions.append(test.assign(prediction=plain.predict(model, test)))
    return pd.concat(predictions)


def test_close_forecasts(spark, data_dir, predicted):
    assert_same_rows(
        forecasts.close_forecasts(spark, data_dir),
        predicted[FORECAST_COLUMNS],
        TOLERANCE,
    )


def test_series_can_span_multiple_arrow_batches(spark, data_dir, predicted, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    assert_same_rows(
        forecasts.close_forecasts(spark, data_dir),
        predicted[FORECAST_COLUMNS],
        TOLERANCE,
    )


def test_forecast_metrics(spark, data_dir, predicted):
    expected = [
        (symbol, *score) for symbol, score in plain.compute_metrics(predicted).items()
    ]
    assert_same_rows(forecasts.forecast_metrics(spark, data_dir), expected, TOLERANCE)


def test_model_coefficients(spark, data_dir, examples):
    expected = [
        (symbol, term, coefficient, len(train))
        for symbol, train, _ in plain.split_by_symbol(examples)
        for term, coefficient in plain.fit(train).items()
    ]
    assert_same_rows(forecasts.model_coefficients(spark, data_dir), expected, TOLERANCE)


def test_feature_importance(spark, data_dir, examples):
    @cmp_to_key
    def by_importance_desc(left, right):
        return (
            0 if math.isclose(left[1], right[1], rel_tol=1e-6) else right[1] - left[1]
        )

    expected = [
        (symbol, feature, importance, rank, importance * train[feature].std())
        for symbol, train, _ in plain.split_by_symbol(examples)
        for ranked in [
            sorted(plain.fit(train)[FEATURES].abs().items(), key=by_importance_desc)
        ]
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    assert_same_rows(forecasts.feature_importance(spark, data_dir), expected, TOLERANCE)


def test_pooled_forecasts(spark, data_dir, pooled_predicted):
    assert_same_rows(
        forecasts.pooled_forecasts(spark, data_dir),
        pooled_predicted[FORECAST_COLUMNS],
        TOLERANCE,
    )


def test_pooled_model_does_not_depend_on_partitioning(spark, awkward_dir):
    examples_df = load_feed_examples(spark, awkward_dir)
    assert_same_rows(
        pooled.fit_pooled(examples_df.repartition(40)),
        pooled.fit_pooled(examples_df.coalesce(1)),
    )


def test_spark_ml_metrics(spark, data_dir, pooled_predicted):
    expected = [
        (symbol, *score)
        for symbol, score in plain.compute_metrics(pooled_predicted).items()
    ]
    assert_same_rows(forecasts.spark_ml_metrics(spark, data_dir), expected, 1e-5)


def test_single_symbol_metrics_match_spark_ml(spark, awkward_dir):
    examples_df = load_feed_examples(spark, awkward_dir).where("symbol = 'SPLIT'")
    predictions_df = pooled.fit_spark_ml(examples_df).transform(
        examples_df.where("is_test")
    )
    actual = metrics.regression_metrics(regression.forecast(examples_df)).first()
    for metric_name in ("rmse", "r2"):
        evaluator = RegressionEvaluator(labelCol="close_price", metricName=metric_name)
        assert actual[metric_name] == pytest.approx(
            evaluator.evaluate(predictions_df), rel=1e-6
        )


def test_baseline_comparison(spark, data_dir, predicted):
    trend = run_sql(forecasts_sql.TREND_FORECASTS, data_dir).to_pandas()
    rows = predicted.merge(trend, on=["symbol", "trade_date"], suffixes=("", "_trend"))
    prediction_columns = {
        "regression": "prediction",
        "trend": "prediction_trend",
        "previous_close": "prev_close",
    }
    expected = [
        (symbol, forecaster, *score)
        for forecaster, column in prediction_columns.items()
        for symbol, score in plain.compute_metrics(rows, column).items()
    ]
    assert_same_rows(
        forecasts.baseline_comparison(spark, data_dir), expected, TOLERANCE
    )


def test_next_close_forecasts(spark, data_dir):
    actual_df = forecasts.next_close_forecasts(spark, data_dir)
    expected = reference_next_predictions(inputs_sql.FEED_BARS, data_dir)
    assert_same_rows(actual_df, expected[actual_df.columns], TOLERANCE)


def test_forecast_backtest(spark, data_dir):
    expected = []
    predictions = reference_next_predictions(indicators_sql.ADJUSTED_BARS, data_dir)
    tradable = predictions.query("close_price > 0 and next_close > 0")
    for symbol, rows in tradable.groupby("symbol"):
        is_long = rows.prediction > rows.close_price
        growth = rows.next_close / rows.close_price
        equity, peak, max_drawdown = 1.0, 1.0, 0.0
        for factor in growth[is_long]:
            equity *= factor
            peak = max(peak, equity)
            max_drawdown = max(max_drawdown, 1 - equity / peak)
        stats = (len(rows), is_long.sum(), (is_long == (growth > 1)).mean())
        expected.append((symbol, *stats, equity - 1, growth.prod() - 1, max_drawdown))
    assert_same_rows(forecasts.forecast_backtest(spark, data_dir), expected, TOLERANCE)


def test_next_close_forecasts_have_no_lookahead(spark):
    closes = [50 + 10 * math.sin(i) + i * 7 % 5 for i in range(100)]

    def predict_next_close(series):
        forecast_df = regression.forecast(
            build_next_close_examples(bars(spark, {"A": series})), "next_close"
        )
        return forecast_df.where(forecast_df.trade_date <= day(89)).drop("next_close")

    assert_same_rows(
        predict_next_close(closes), predict_next_close(closes[:90] + [999.0] * 10)
    )


def test_walk_forward_metrics(spark, data_dir):
    rows = plain.load_split_bars(inputs_sql.FEED_INDICATORS, data_dir).dropna(
        subset=[*FEATURES, "close_price"]
    )
    quarters = pd.to_datetime(rows.trade_date).dt.to_period("Q").dt.start_time.dt.date
    expected = [
        (symbol, start, len(train), len(test), plain.rmse(plain.fit(train), test))
        for symbol, series in rows.groupby("symbol")
        for start, test in series.groupby(quarters)
        if len(train := series[series.trade_date < start]) >= 30
    ]
    assert_same_rows(
        forecasts.walk_forward_metrics(spark, data_dir), expected, TOLERANCE
    )


@pytest.mark.parametrize(
    "query", [forecasts.score_new_bars, streams.stream_forecast_scoring]
)
def test_scores_new_bars(spark, data_dir, query):
    history = plain.load_split_bars(
        inputs_sql.build_daily_indicators_sql(inputs_sql.STORED_HISTORY), data_dir
    )
    new_bars = plain.load_split_bars(loads_sql.INDICATOR_REFRESH, data_dir)
    expected = []
    for symbol, series in history.groupby("symbol"):
        means = series[FEATURES].mean()
        train = series.fillna(means).dropna(subset=[*FEATURES, "close_price"])
        rows = new_bars[new_bars.symbol == symbol].fillna(means)
        if len(train) >= 10 and len(rows):
            expected.append(
                rows.assign(prediction=plain.predict(plain.fit(train), rows))
            )
    assert_same_rows(
        query(spark, data_dir), pd.concat(expected)[FORECAST_COLUMNS], TOLERANCE
    )


def test_ridge_selection(spark, data_dir, examples):
    expected = []
    for symbol, train, _ in plain.split_by_symbol(examples, min_rows=30):
        inner_train, validation = (
            train[: len(train) * 4 // 5],
            train[len(train) * 4 // 5 :],
        )
        errors = {
            e: plain.rmse(plain.fit(inner_train, penalty=10.0**e), validation)
            for e in range(-4, 1)
        }
        best_exponent = max(
            e
            for e, error in errors.items()
            if error <= min(errors.values()) * (1 + 1e-6)
        )
        expected += [
            (symbol, e, error, e == best_exponent) for e, error in errors.items()
        ]
    assert_same_rows(forecasts.ridge_selection(spark, data_dir), expected, TOLERANCE)


def test_feature_ablation(spark, data_dir, examples):
    feature_groups = {
        "lags": ["prev_close", "prev_volume"],
        "averages": ["moving_avg_20", "moving_avg_100"],
        "bands": ["upper_bb", "lower_bb"],
        "momentum": ["momentum_14"],
        "rsi": ["rsi"],
        "time": ["days_since_epoch"],
    }
    expected = [
        (
            symbol,
            group,
            plain.rmse(plain.fit(train, remaining_features), test),
            plain.rmse(plain.fit(train), test),
        )
        for symbol, train, test in plain.split_by_symbol(examples)
        for group, dropped_features in feature_groups.items()
        for remaining_features in [
            [name for name in FEATURES if name not in dropped_features]
        ]
        if test.close_price.notna().any()
    ]
    assert_same_rows(forecasts.feature_ablation(spark, data_dir), expected, TOLERANCE)


def test_lasso_weights_satisfy_kkt_conditions(spark, data_dir, examples):
    actual = {
        row.symbol: row
        for row in forecasts.sparse_feature_selection(spark, data_dir).collect()
    }
    train_by_symbol = {
        symbol: train
        for symbol, train, _ in plain.split_by_symbol(examples)
        if train.close_price.nunique() > 1
    }
    assert actual.keys() == train_by_symbol.keys()
    for symbol, train in train_by_symbol.items():
        row, weights = actual[symbol], np.array(actual[symbol].weights)
        scaled, _ = plain.standardise(train[[*FEATURES, "close_price"]].to_numpy(float))
        residuals = scaled[:, -1] - scaled[:, :-1] @ weights
        neg_gradient = scaled[:, :-1].T @ residuals / len(train)
        assert (row.n_train, row.n_selected) == (len(train), np.count_nonzero(weights))
        assert row.objective == pytest.approx(
            (residuals**2).mean() / 2 + 0.01 * np.abs(weights).sum()
        )
        assert np.abs(neg_gradient).max() <= 0.01 + 1e-6
        assert neg_gradient @ weights == pytest.approx(
            0.01 * np.abs(weights).sum(), abs=1e-6
        )


def test_lasso_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(lasso, "_MAX_CHECKS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        lasso.solve_lasso(
            np.array([[[1, 0.99, 0.9], [0.99, 1, 0.85], [0.9, 0.85, 1]]]), 0.01
        )


def test_robust_fit_loss_matches_irls_reference(spark, data_dir):
    rows = plain.load_split_bars(inputs_sql.FEED_INDICATORS, data_dir)
    close = rows.close_price
    columns = [
        close * 0 + 1,
        close / rows.moving_avg_20 - 1,
        close / rows.moving_avg_100 - 1,
    ]
    columns += [
        rows.momentum_14,
        rows.rsi / 100,
        close.groupby(rows.symbol).shift(-1) / close - 1,
    ]
    matrix = np.column_stack(columns)
    features, target = np.hsplit(matrix[np.isfinite(matrix).all(axis=1)], [5])

    def compute_abs_residuals(weights):
        return np.abs(target[:, 0] - features @ weights)

    def compute_huber_loss(weights):
        abs_residuals = compute_abs_residuals(weights)
        return np.where(
            abs_residuals <= 0.02, abs_residuals**2 / 2, 0.02 * (abs_residuals - 0.01)
        ).mean()

    reference_weights = np.zeros(5)
    for _ in range(500):
        sqrt_sample_weights = np.sqrt(
            0.02 / np.maximum(compute_abs_residuals(reference_weights), 0.02)
        )[:, None]
        reference_weights = np.linalg.lstsq(
            features * sqrt_sample_weights, target * sqrt_sample_weights
        )[0][:, 0]
    (fit,) = forecasts.robust_pooled_fit(spark, data_dir).collect()
    assert fit.n_rows == len(features)
    assert fit.mean_loss == pytest.approx(
        compute_huber_loss([fit.intercept, *fit.coefficients]), rel=1e-9
    )
    assert fit.mean_loss == pytest.approx(
        compute_huber_loss(reference_weights), rel=1e-7
    )


def test_forecast_error_quantiles(spark, data_dir, relative):
    errors_by_month = relative.error.abs().groupby(
        relative.trade_date.map(lambda date: date.replace(day=1))
    )
    actual = forecasts.forecast_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (m, pct) for m in errors_by_month.groups for pct in (50, 90, 99)
    ]
    for month, pct, count, value in actual:
        low, high = plain.percentile_bounds(
            errors_by_month.get_group(month), pct, slack=0.5
        )
        assert count == len(errors_by_month.get_group(month))
        assert low - 1e-6 <= value <= high + 1e-6


def test_plot_market_errors(spark, data_dir, relative):
    expected = [
        (
            trade_date,
            len(rows),
            rows.error.mean(),
            np.sqrt((rows.error**2).mean()),
            worst_symbol,
        )
        for trade_date, rows in relative.groupby("trade_date")
        for _, worst_symbol in [min(zip(-rows.error.abs(), rows.symbol))]
    ]
    assert_same_rows(forecasts.plot_market_errors(spark, data_dir), expected, TOLERANCE)


def test_plot_scatter_grid(spark, data_dir, predicted):
    expected = []
    for symbol, rows in predicted.dropna(subset="close_price").groupby("symbol"):
        points = rows[["close_price", "prediction"]].to_numpy()
        low, high = points.min(), points.max()
        cells = np.minimum(10 * (points - low) / (high - low or 1) + 1e-6, 9).astype(
            int
        )
        counts = Counter(map(tuple, cells))
        expected += [
            (symbol, *cell, count, low, high) for cell, count in counts.items()
        ]
    assert_same_rows(forecasts.plot_scatter_grid(spark, data_dir), expected, TOLERANCE)


def test_forecast_plot_export(spark, data_dir):
    expected = plain.forecasts(plain.examples(data_dir, documents_sql.INGEST_DOCUMENTS))
    expected["prediction_error"] = expected.close_price - expected.prediction
    actual_df = documents.forecast_plot_export(spark, data_dir)
    assert_same_rows(actual_df, expected[actual_df.columns], TOLERANCE)


def test_daily_analysis_run(spark, data_dir):
    ingest_sql = documents_sql.INGEST_DOCUMENTS
    scores = plain.compute_metrics(
        plain.forecasts(plain.examples(data_dir, ingest_sql))
    )
    appended_counts = Counter(
        run_sql(inputs_sql.build_after_watermarks_sql(ingest_sql), data_dir)[
            "symbol"
        ].to_pylist()
    )
    expected = [
        (
            symbol,
            len(rows),
            rows.cutoff_date.iloc[0],
            *scores.get(symbol, (0, None, None)),
            appended_counts[symbol],
        )
        for symbol, rows in plain.load_split_bars(ingest_sql, data_dir).groupby(
            "symbol"
        )
    ]
    assert_same_rows(documents.daily_analysis_run(spark, data_dir), expected, TOLERANCE)
