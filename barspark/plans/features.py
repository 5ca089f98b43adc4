"""Queries that prepare and profile model features."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from barspark.jobs.models import write_training_sets
from barspark.operators import features
from barspark.operators.bars import BAR_KEY, clean_bar_rows
from barspark.operators.features import FEATURES
from barspark.operators.model_studies import correlations
from barspark.plans.inputs import (
    read_feed_bars,
    load_feed_examples,
    load_feed_indicators,
)
from barspark.runtime.workspace import new_folder_path
from barspark.sources.tables import read_table


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and the mean used for imputation, per symbol and feature."""
    return features.feature_profile(load_feed_indicators(spark, data_dir))


def filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features for each bar, imputing nulls with per-symbol means."""
    features_df = features.with_imputed_features(read_feed_bars(spark, data_dir))
    return features_df.select(*BAR_KEY, "close_price", *FEATURES)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five earliest feature rows, where imputed values are most common."""
    preview_df = features.get_earliest_rows(filled_features(spark, data_dir))
    return preview_df.select(
        "symbol", "bar_number", "trade_date", "close_price", *FEATURES
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's date range and the cutoff that assigns its first 80% to training."""
    return features.split_summary(
        clean_bar_rows(read_table(spark, data_dir, "bar_feed")).distinct()
    )


def train_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set and the test set as feature vectors, and return both."""
    train_test_df = write_training_sets(
        read_feed_bars(spark, data_dir), new_folder_path(spark, "sets")
    )
    return train_test_df.withColumn("features", vector_to_array("features"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between training and test sets to show where a model extrapolates."""
    return features.compute_feature_drift(load_feed_examples(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the features and close in each symbol's training set to find redundant features."""
    return correlations(load_feed_examples(spark, data_dir))
