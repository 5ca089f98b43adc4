"""Naive single-node reference implementations of the regressions, using SQL-computed features."""

from functools import cache

import numpy as np
import pandas as pd

from barspark.plans import inputs_sql
from tests.compare import run_sql

FEATURES = list(inputs_sql.FEATURE_NAMES)


@cache
def _query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas().sort_values(["symbol", "trade_date"])


def load_split_bars(query: str, data_dir: str) -> pd.DataFrame:
    """Return the query's sorted bars with each symbol's train/test cutoff and ``is_test`` flag."""
    df = _query_to_pandas(query, data_dir).reset_index(drop=True)
    dates = pd.to_datetime(df.trade_date)
    min_date, max_date = (
        dates.groupby(df.symbol).transform(agg) for agg in ("min", "max")
    )
    cutoff = min_date + pd.to_timedelta(
        (max_date - min_date).dt.days * 4 // 5, unit="D"
    )
    return df.assign(cutoff_date=cutoff.dt.date, is_test=dates > cutoff)


def examples(data_dir: str, bars_sql: str = inputs_sql.FEED_BARS) -> pd.DataFrame:
    return load_split_bars(
        inputs_sql.build_filled_features_sql(bars_sql), data_dir
    ).dropna(subset=FEATURES)


def standardise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return z-scored columns and their scaling divisors. Constant columns become 0."""
    is_constant = np.ptp(values, axis=0) <= 1e-9 * np.abs(values).max(axis=0)
    scale = np.where(is_constant, np.inf, values.std(axis=0))
    return (values - values.mean(axis=0)) / scale, scale


def fit(
    train: pd.DataFrame, features=FEATURES, label="close_price", penalty=0.0
) -> pd.Series:
    """Return the least-squares intercept and coefficients (minimum-norm if not unique)."""
    inputs = train[features].to_numpy(float)
    target = train[label].to_numpy()
    scaled, scale = standardise(inputs)
    design = np.vstack([scaled, np.sqrt(penalty * len(train)) * np.eye(len(features))])
    rhs = np.append(target - target.mean(), np.zeros(len(features))) * (
        np.ptp(target) > 0
    )
    coefficients = np.linalg.lstsq(design, rhs, rcond=1e-10)[0] / scale
    intercept = target.mean() - inputs.mean(axis=0) @ coefficients
    return pd.Series([intercept, *coefficients], ["intercept", *features])


def predict(model: pd.Series, df: pd.DataFrame) -> pd.Series:
    return df[model.index[1:]].astype(float) @ model.iloc[1:] + model["intercept"]


def rmse(model: pd.Series, df: pd.DataFrame) -> float:
    return np.sqrt(((df.close_price - predict(model, df)) ** 2).mean())


def split_by_symbol(df: pd.DataFrame, label="close_price", min_rows=10):
    """Yield ``(symbol, train, test)`` for each symbol with at least ``min_rows`` training rows."""
    for symbol, group in df.groupby("symbol"):
        train = group[~group.is_test].dropna(subset=label)
        if len(train) >= min_rows:
            yield symbol, train, group[group.is_test]


def forecasts(df: pd.DataFrame, label="close_price") -> pd.DataFrame:
    return pd.concat(
        test.assign(prediction=predict(fit(train, label=label), test))
        for _, train, test in split_by_symbol(df, label)
    )


def compute_metrics(df: pd.DataFrame, prediction_col="prediction") -> dict[str, tuple]:
    """Return the row count, RMSE and R-squared for each symbol."""
    metrics = {}
    for symbol, scored in df.dropna(subset="close_price").groupby("symbol"):
        actual = scored.close_price
        squared_errors = (actual - scored[prediction_col]) ** 2
        ss_total = ((actual - actual.mean()) ** 2).sum()
        r2 = 1 - squared_errors.sum() / ss_total if actual.nunique() > 1 else None
        metrics[symbol] = (len(scored), np.sqrt(squared_errors.mean()), r2)
    return metrics


def percentile_bounds(values: pd.Series, pct: int, slack: float) -> tuple[float, float]:
    """Return bounds for percentile ``pct`` with a rank tolerance of ``slack`` percentage points."""
    sorted_values = np.sort(values)
    lower_rank = np.floor(len(values) * (pct - slack) / 100)
    upper_rank = np.ceil(len(values) * (pct + slack) / 100)
    return (
        sorted_values[max(int(lower_rank), 1) - 1],
        sorted_values[int(upper_rank) - 1],
    )
