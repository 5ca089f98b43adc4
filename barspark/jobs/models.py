"""Jobs that write training sets, train and save models, and run batch scoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.operators import pooled, scoring
from barspark.operators.bars import BAR_KEY, compact_history
from barspark.operators.features import build_close_examples, feature_assembler
from barspark.operators.incremental import compute_new_indicators
from barspark.operators.regression import select_model_inputs
from barspark.runtime import files
from barspark.runtime.workspace import staged
from barspark.sources.layouts import BY_BUCKET, Layout, with_symbol_bucket
from barspark.sources.published import publish, publish_all, read_published

FORECAST_COLUMNS = (*BAR_KEY, "close_price", "prediction")


def write_training_sets(bars: DataFrame, path: str) -> DataFrame:
    """Publish Spark ML feature vectors and close prices, partitioned by ``split_name``."""

    def sort_latest_first(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("split_name", "symbol", F.desc("trade_date"))

    split_name = F.when(F.col("is_test"), "test").otherwise("train").alias("split_name")
    assembled = feature_assembler().transform(build_close_examples(bars))
    examples = assembled.select(*BAR_KEY, split_name, "features", "close_price")
    return publish(examples, path, Layout(("split_name",), sort_latest_first))


def forecast_pooled(bars: DataFrame, output_dir: str) -> DataFrame:
    """Publish one pooled ``model`` for all symbols, then its ``forecasts`` for the test set."""
    with staged(_build_examples(bars)) as examples:
        publish(pooled.fit_pooled(examples), f"{output_dir}/model")
        model = read_published(bars.sparkSession, f"{output_dir}/model")
        forecasts = pooled.predict_pooled(examples.filter("is_test"), model)
        return publish(forecasts.select(*FORECAST_COLUMNS), f"{output_dir}/forecasts")


def forecast_with_spark_ml(bars: DataFrame, output_dir: str) -> DataFrame:
    """Like ``forecast_pooled``, but save a Spark ML model in a new folder under ``ml_models``."""
    with staged(_build_examples(bars)) as examples:
        test_rows = examples.filter("is_test")
        if pooled.select_training_rows(examples).isEmpty():
            forecasts = pooled.empty_predictions(test_rows)
        else:
            model_dir = files.next_numbered_folder(
                bars.sparkSession, f"{output_dir}/ml_models"
            )
            pooled.fit_spark_ml(examples).save(model_dir)
            forecasts = PipelineModel.load(model_dir).transform(test_rows)
        return publish(forecasts.select(*FORECAST_COLUMNS), f"{output_dir}/forecasts")


def train_on_history(stored_bars: DataFrame, model_dir: str) -> None:
    """Publish each symbol's model and imputation means, plus the lookback bars for scoring."""
    with staged(compact_history(stored_bars)) as history:
        tables = {
            "models": with_symbol_bucket(scoring.fit_on_history(history)),
            "history_tail": with_symbol_bucket(scoring.history_tail(history)),
        }
        publish_all(tables, model_dir, BY_BUCKET)


def read_model_artifacts(
    spark: SparkSession, model_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the models and history tail saved by ``train_on_history``."""
    models = read_published(spark, f"{model_dir}/models")
    return models, read_published(spark, f"{model_dir}/history_tail")


def score_bars(bars: DataFrame, model_dir: str, path: str) -> DataFrame:
    """Publish the saved models' predictions for bars newer than their training data."""
    models, history_tail = read_model_artifacts(bars.sparkSession, model_dir)
    new_bars = scoring.filter_after_training(bars, models)
    scored = scoring.score(
        compute_new_indicators(history_tail.drop("symbol_bucket"), new_bars), models
    )
    return publish(scored.select(*FORECAST_COLUMNS), path)


def _build_examples(bars: DataFrame) -> DataFrame:
    return select_model_inputs(build_close_examples(bars), "close_price")
