"""Recursive indicators, which depend on their previous value and cannot use a window frame."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barspark.functions.formulas import LONG_PERIOD, RSI_PERIOD, SHORT_PERIOD
from barspark.operators.per_symbol import SymbolRows, apply_per_symbol


def compute_smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI for bars with a non-null close."""
    closes = bars.select("symbol", "trade_date", "close_price").dropna(
        subset="close_price"
    )
    schema = "trade_date date, ema_20 double, ema_100 double, smoothed_rsi double"
    return apply_per_symbol(closes, _smooth_series, schema)


def _smooth_series(series: SymbolRows) -> dict:
    closes = series["close_price"]
    changes = np.diff(closes)
    gains = _wilder_mean(np.maximum(changes, 0))
    losses = _wilder_mean(np.maximum(-changes, 0))
    return {
        "trade_date": series["trade_date"],
        "ema_20": _exponential_mean(closes, 2 / (SHORT_PERIOD + 1)),
        "ema_100": _exponential_mean(closes, 2 / (LONG_PERIOD + 1)),
        "smoothed_rsi": 100 * gains / np.where(losses > 0, gains + losses, np.nan),
    }


def _exponential_mean(values: np.ndarray, alpha: float) -> np.ndarray:
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _wilder_mean(changes: np.ndarray) -> np.ndarray:
    """Return Wilder's moving average of the changes at each bar, or 0 during the warm-up period."""
    means = np.zeros(len(changes) + 1)
    if len(changes) >= RSI_PERIOD:
        seeded = np.append(changes[:RSI_PERIOD].mean(), changes[RSI_PERIOD:])
        means[RSI_PERIOD:] = _exponential_mean(seeded, 1 / RSI_PERIOD)
    return means
