"""Queries for total returns, risk metrics and peer correlations."""

from pyspark.sql import DataFrame, SparkSession

from barspark.operators import peers, risk
from barspark.operators.returns import compute_total_returns
from barspark.plans.inputs import read_bars_and_actions
from barspark.runtime.workspace import new_folder_path, staging
from barspark.sources.published import publish
from barspark.sources.tables import read_table

INDEX_FUND = "QZINDX"


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each symbol's close-to-close total returns, adjusted for splits and dividends."""
    return publish(
        compute_total_returns(*read_bars_and_actions(spark, data_dir)),
        new_folder_path(spark, "returns"),
    )


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each symbol's yearly volatility, tail risk and beta against the index fund."""
    report = risk.compute_yearly_risk(_load_daily_returns(spark, data_dir), INDEX_FUND)
    return publish(report, new_folder_path(spark, "risk"))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top five peers by daily return correlation for each symbol and year."""
    with staging(spark) as stage:
        series = stage(peers.yearly_series(_load_daily_returns(spark, data_dir)))
        return publish(
            peers.find_closest_peers(series, hold=stage),
            new_folder_path(spark, "peers"),
        )


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_table(spark, data_dir, "market_sessions")
    return risk.compute_daily_returns(*read_bars_and_actions(spark, data_dir), sessions)
