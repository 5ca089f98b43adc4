"""Pooled linear regression: a single model fitted across all symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MaxAbsScaler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.least_squares import (
    SufficientStats,
    merge,
    require_finite,
    solve_least_squares,
    compute_sufficient_stats,
)
from barspark.operators.features import FEATURES, feature_assembler
from barspark.operators.per_symbol import to_matrix
from barspark.operators.regression import (
    MODEL_COLUMNS,
    can_fit,
    build_model_row,
    prediction_expr,
)

_SUMMARY_COLUMNS = (
    "n_rows bigint, mean array<double>, low array<double>, high array<double>, "
    "root array<array<double>>"
)

# Number of intermediate tasks that merge partition statistics (about 1 KB each) before the solve.
_MERGE_TASKS = 16


def select_training_rows(examples: DataFrame) -> DataFrame:
    """Select the features and close price of the labelled training examples."""
    is_training_row = ~F.col("is_test") & F.col("close_price").isNotNull()
    return examples.filter(is_training_row).select(*FEATURES, "close_price")


def fit_pooled(examples: DataFrame) -> DataFrame:
    """Fit the pooled model and return it as one row, or no rows if training data is insufficient.

    Each partition is reduced to fixed-size sufficient statistics, which are combined in a
    two-level tree aggregation.
    """
    return (
        select_training_rows(examples)
        .mapInArrow(_summarise_rows, _SUMMARY_COLUMNS)
        .repartition(_MERGE_TASKS)
        .mapInArrow(_merge_summaries, _SUMMARY_COLUMNS)
        .repartition(1)
        .mapInArrow(_solve_summaries, MODEL_COLUMNS)
    )


def predict_pooled(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the pooled model's ``prediction`` column, or return no rows if ``model`` is empty."""
    model_row = model.first()
    if model_row is None:
        return empty_predictions(df)
    model_cols = {
        name: F.lit(model_row[name]) for name in ("intercept", "coefficients")
    }
    return df.withColumns(model_cols).select(
        *df.columns, prediction_expr().alias("prediction")
    )


def empty_predictions(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the input schema plus a ``prediction`` column."""
    return df.withColumn("prediction", F.lit(None).cast("double")).filter(F.lit(False))


def fit_spark_ml(examples: DataFrame) -> PipelineModel:
    """Fit the pooled regression as a Spark ML pipeline, for use with tuning and serving tools.

    Matches ``fit_pooled`` when the least-squares solution is unique, but may differ otherwise.
    Features are scaled first because the solver squares them.
    """
    stages = [
        feature_assembler(),
        MaxAbsScaler(inputCol="features", outputCol="scaled_features"),
        LinearRegression(featuresCol="scaled_features", labelCol="close_price"),
    ]
    model = Pipeline(stages=stages).fit(select_training_rows(examples))
    require_finite([model.stages[-1].intercept, *model.stages[-1].coefficients])
    return model


def _summarise_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_stats = [
        compute_sufficient_stats(to_matrix(batch, batch.schema.names))
        for batch in batches
        if len(batch)
    ]
    return _merge_and_encode(partial_stats)


def _merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_and_encode(_decode_summaries(batches))


def _solve_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_stats = _decode_summaries(batches)
    if partial_stats and can_fit(stats := merge(partial_stats)):
        yield pa.record_batch(build_model_row(solve_least_squares(stats), stats))


def _merge_and_encode(partial_stats: list[SufficientStats]) -> Iterator[pa.RecordBatch]:
    if partial_stats:
        fields = merge(partial_stats)._asdict()
        yield pa.record_batch(
            {name: [np.asarray(value).tolist()] for name, value in fields.items()}
        )


def _decode_summaries(batches: Iterator[pa.RecordBatch]) -> list[SufficientStats]:
    rows = (row.values() for batch in batches for row in batch.to_pylist())
    return [SufficientStats(n_rows, *map(np.array, arrays)) for n_rows, *arrays in rows]
