"""Per-symbol model diagnostics: feature redundancy, regularisation and walk-forward validation."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.lasso import solve_lasso
from barspark.functions.least_squares import (
    merge,
    solve_least_squares,
    compute_sufficient_stats,
)
from barspark.operators.features import FEATURES, TRAIN_PERCENT
from barspark.operators.per_symbol import SymbolRows, apply_per_symbol, to_matrix
from barspark.operators.regression import (
    can_fit,
    select_model_inputs,
    split_train_test,
    summarise_training_rows,
)

VARIABLES = (*FEATURES, "close_price")

FEATURE_GROUPS = {
    "lags": ("prev_close", "prev_volume"),
    "averages": ("moving_avg_20", "moving_avg_100"),
    "bands": ("upper_bb", "lower_bb"),
    "momentum": ("momentum_14",),
    "rsi": ("rsi",),
    "time": ("days_since_epoch",),
}

# Penalty tuning and walk-forward validation need more rows than a basic fit.
MIN_STUDY_ROWS = 30
PENALTY_EXPONENTS = (-4, -3, -2, -1, 0)
LASSO_PENALTY = 0.01

# Relative tolerance for treating validation errors as tied. Ties select the stronger penalty.
_ERROR_TOLERANCE = 1e-6


def correlation_matrices(examples: DataFrame) -> DataFrame:
    """Return the training correlations of ``VARIABLES`` as a row-major array per modelled symbol."""

    def compute_correlations(series: SymbolRows) -> dict | None:
        stats = summarise_training_rows(split_train_test(series)[0])
        if stats is None:
            return None
        return {"n_train": [stats.n_rows], "matrix": [stats.correlations.ravel()]}

    inputs = select_model_inputs(examples, "close_price")
    return apply_per_symbol(
        inputs, compute_correlations, "n_train bigint, matrix array<double>"
    )


def correlations(examples: DataFrame) -> DataFrame:
    """Return the correlation per modelled symbol and variable pair; null if either is constant."""
    variable_pairs = [
        F.struct(
            F.lit(variable_a).alias("variable_a"),
            F.lit(variable_b).alias("variable_b"),
            F.lit(row * len(VARIABLES) + column).alias("cell"),
        )
        for (row, variable_a), (column, variable_b) in combinations(
            enumerate(VARIABLES), 2
        )
    ]
    correlation = F.get("matrix", F.col("cell"))
    return (
        correlation_matrices(examples)
        .select("symbol", "matrix", F.inline(F.array(*variable_pairs)))
        .select("symbol", "variable_a", "variable_b", correlation.alias("correlation"))
    )


def lasso_weights(examples: DataFrame, penalty: float = LASSO_PENALTY) -> DataFrame:
    """Fit a lasso on standardised features for each modelled symbol with a non-constant close."""
    n_vars = len(VARIABLES)

    @F.arrow_udf("objective double, weights array<double>")
    def fit_lasso(matrices: pa.Array) -> pa.Array:
        stacked = np.nan_to_num(np.asarray(matrices.flatten())).reshape(
            -1, n_vars, n_vars
        )
        weights, objective = solve_lasso(stacked, penalty)
        columns = [pa.array(objective), pa.array(list(weights), pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["objective", "weights"])

    close_varies = F.element_at("matrix", -1).isNotNull()
    return (
        correlation_matrices(examples)
        .filter(close_varies)
        .withColumn("fit", fit_lasso("matrix"))
        .select("symbol", "n_train", "fit.*")
        .withColumn("n_selected", F.size(F.array_remove("weights", 0.0)))
    )


def run_ablation(examples: DataFrame) -> DataFrame:
    """Compute each symbol's test RMSE with and without each feature group."""
    group_indices = [
        [FEATURES.index(name) for name in group] for group in FEATURE_GROUPS.values()
    ]

    def ablate_features(series: SymbolRows) -> dict | None:
        train, test = split_train_test(series)
        stats = summarise_training_rows(train)
        labelled_test = test[~np.isnan(test[:, -1])]
        if stats is None or not len(labelled_test):
            return None
        return {
            "dropped_group": list(FEATURE_GROUPS),
            "rmse_without": [
                solve_least_squares(stats, without=group).rmse(labelled_test)
                for group in group_indices
            ],
            "rmse_full": [solve_least_squares(stats).rmse(labelled_test)]
            * len(group_indices),
        }

    output_ddl = "dropped_group string, rmse_without double, rmse_full double"
    return apply_per_symbol(
        select_model_inputs(examples, "close_price"), ablate_features, output_ddl
    )


def validate_ridge_penalties(examples: DataFrame) -> DataFrame:
    """Compute the RMSE per symbol and ridge penalty, holding out the last 20% of training rows."""

    def evaluate_penalties(series: SymbolRows) -> dict | None:
        train, _ = split_train_test(series)
        fit_rows, validation_rows = np.split(train, [len(train) * TRAIN_PERCENT // 100])
        stats = summarise_training_rows(fit_rows)
        if len(train) < MIN_STUDY_ROWS or stats is None:
            return None
        exponents = np.array(PENALTY_EXPONENTS)
        errors = np.array(
            [
                solve_least_squares(stats, penalty).rmse(validation_rows)
                for penalty in 10.0**exponents
            ]
        )
        is_worse = errors > errors.min() * (1 + _ERROR_TOLERANCE)
        is_best = exponents == exponents[~is_worse].max()
        return {
            "penalty_exponent": exponents,
            "validation_rmse": errors,
            "is_best": is_best,
        }

    train_df = select_model_inputs(examples, "close_price").filter(~F.col("is_test"))
    output_ddl = "penalty_exponent int, validation_rmse double, is_best boolean"
    return apply_per_symbol(train_df, evaluate_penalties, output_ddl)


def validate_walk_forward(indicators: DataFrame) -> DataFrame:
    """Compute the RMSE per symbol and quarter of a model trained on all earlier complete rows.

    Sufficient statistics are merged incrementally, so a row is read once rather than once per refit.
    """

    def refit_quarterly(series: SymbolRows) -> dict | None:
        start_dates, start_indices = np.unique(
            series["quarter_start"], return_index=True
        )
        quarters = np.split(to_matrix(series, VARIABLES), start_indices[1:])
        train_stats = compute_sufficient_stats(quarters[0])
        scores = []
        for start_date, rows in zip(start_dates[1:].tolist(), quarters[1:]):
            if can_fit(train_stats, MIN_STUDY_ROWS):
                scores.append(
                    (
                        start_date,
                        train_stats.n_rows,
                        len(rows),
                        solve_least_squares(train_stats).rmse(rows),
                    )
                )
            train_stats = merge([train_stats, compute_sufficient_stats(rows)])
        return (
            dict(zip(("quarter_start", "n_train", "n_test", "rmse"), zip(*scores)))
            or None
        )

    quarter_start = F.trunc("trade_date", "quarter").alias("quarter_start")
    complete_df = indicators.select(
        "symbol", "trade_date", quarter_start, *VARIABLES
    ).dropna()
    output_ddl = "quarter_start date, n_train bigint, n_test bigint, rmse double"
    return apply_per_symbol(complete_df, refit_quarterly, output_ddl)
