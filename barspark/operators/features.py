"""Profiling, imputation and time-based train/test splitting for the nine model features."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.dates import split_cutoff
from barspark.functions.values import exceeds
from barspark.operators.indicators import DAILY_SERIES, with_indicators

# Model inputs. All feature vectors and coefficient lists use this order.
FEATURES = (
    "prev_close",
    "prev_volume",
    "moving_avg_20",
    "moving_avg_100",
    "upper_bb",
    "lower_bb",
    "momentum_14",
    "rsi",
    "days_since_epoch",
)

# Unlike ``dropna``, this filter keeps NaNs caused by overflow, so that model fitting reports them.
HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)

# Percentage of each symbol's date range used for training.
TRAIN_PERCENT = 80


def feature_profile(indicators: DataFrame) -> DataFrame:
    """Return the non-null count, null count and mean for each symbol and feature."""
    profiles = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            (F.count("*") - F.count(name)).alias("n_missing"),
            F.avg(name).alias("mean_value"),
        )
        for name in FEATURES
    ]
    symbol_profiles = indicators.groupBy("symbol").agg(
        F.array(*profiles).alias("profiles")
    )
    return symbol_profiles.select("symbol", F.inline("profiles"))


def impute_features(df: DataFrame, means: Sequence[Column]) -> DataFrame:
    """Replace null features with ``means``, one per feature, keeping each column's type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.coalesce(name, mean.cast(dtypes[name]))
            for name, mean in zip(FEATURES, means, strict=True)
        }
    )


def symbol_means(among: Column | None = None) -> list[Column]:
    """Return each feature's per-symbol mean, using only rows that match ``among`` if given."""
    symbol_window = Window.partitionBy("symbol")
    values = (
        F.col(name) if among is None else F.when(among, F.col(name))
        for name in FEATURES
    )
    return [F.avg(value).over(symbol_window) for value in values]


def with_imputed_features(bars: DataFrame) -> DataFrame:
    """Add the features to daily bars, imputing nulls with the mean over the symbol's full series.

    An all-null feature stays null, and imputed values are never used to compute other features.
    """
    return impute_features(with_indicators(bars), symbol_means())


def get_earliest_rows(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of each symbol, numbered from 1 in ``bar_number``."""
    numbered = df.withColumn("bar_number", F.row_number().over(DAILY_SERIES.window))
    return numbered.filter(F.col("bar_number") <= count)


def with_split(bars: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add each symbol's train/test ``cutoff_date`` and flag later bars as ``is_test``."""
    symbol_window = Window.partitionBy("symbol")
    first_date = F.min("trade_date").over(symbol_window)
    last_date = F.max("trade_date").over(symbol_window)
    return bars.withColumn(
        "cutoff_date", split_cutoff(first_date, last_date, train_percent)
    ).withColumn("is_test", F.col("trade_date") > F.col("cutoff_date"))


def split_summary(bars: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Return each symbol's date range, cutoff date, and train and test row counts."""
    return (
        with_split(bars, train_percent)
        .groupBy("symbol")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.datediff(F.max("trade_date"), F.min("trade_date")).alias("total_days"),
            F.max("cutoff_date").alias("cutoff_date"),
            F.count_if(~F.col("is_test")).alias("n_train"),
            F.count_if("is_test").alias("n_test"),
        )
    )


def compute_feature_drift(examples: DataFrame) -> DataFrame:
    """Compute each feature's train-to-test mean shift for every symbol with test rows.

    ``shift`` is measured in training standard deviations, and is null if the training values are
    constant.
    """

    def build_drift_struct(name: str) -> Column:
        train = F.when(~F.col("is_test"), F.col(name))
        test = F.when(F.col("is_test"), F.col(name))
        shift = F.try_divide(F.avg(test) - F.avg(train), F.stddev_samp(train))
        return F.struct(
            F.lit(name).alias("feature"),
            F.avg(train).alias("train_mean"),
            F.avg(test).alias("test_mean"),
            F.when(exceeds(F.max(train), F.min(train)), shift).alias("shift"),
        )

    symbol_drifts = examples.groupBy("symbol").agg(
        F.bool_or("is_test").alias("is_tested"),
        F.array(*map(build_drift_struct, FEATURES)).alias("drifts"),
    )
    return symbol_drifts.filter("is_tested").select("symbol", F.inline("drifts"))


def build_close_examples(
    bars: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    fill_from_training: bool = False,
) -> DataFrame:
    """Build examples, flagged ``is_test``, to predict a bar's close from its own imputed features.

    Several features leak the target close, and imputation also uses the test period unless
    ``fill_from_training`` is set. Use ``build_next_close_examples`` to avoid look-ahead bias.
    """
    means = symbol_means(among=~F.col("is_test") if fill_from_training else None)
    examples = with_split(with_indicators(bars), train_percent)
    return impute_features(examples, means).filter(HAS_FEATURES)


def build_next_close_examples(
    bars: DataFrame, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Build examples to predict ``next_close``, without leaking post-cutoff data into training."""
    examples = with_split(with_indicators(bars), train_percent)
    next_is_test = F.lead("is_test").over(DAILY_SERIES.window)
    labelled = examples.withColumn(
        "next_close",
        F.when(F.col("is_test") == next_is_test, DAILY_SERIES.later_price(1)),
    )
    return impute_features(labelled, symbol_means(among=~F.col("is_test"))).filter(
        HAS_FEATURES
    )


def feature_assembler() -> VectorAssembler:
    """Return the Spark ML stage that assembles the features into the ``features`` vector column."""
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid="skip"
    )
