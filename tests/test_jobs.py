"""Tests for batch job outputs and idempotent reruns."""

import math
from collections import Counter
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import VectorUDT

from barspark.jobs import analysis, ingest, models
from barspark.operators import incremental
from barspark.plans import loads_sql
from barspark.plans.inputs import read_feed_bars
from barspark.sources.landing import write_landing
from barspark.sources.published import read_published
from barspark.sources.tables import read_table
from tests.builders import (
    document,
    make_entry,
    make_dataframe,
    make_quote_response,
    make_response,
)
from tests.compare import assert_same_rows, run_sql

PLOTS = ("actual_vs_predicted", "prediction_error", "scatter", "price_and_bands")


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    def make_closes(length, frequency):
        return {i: 50 + 9 * math.sin(i * frequency) + i * 7 % 5 for i in range(length)}

    # Three valid documents, plus synthetic failures of each type.
    rows = [
        make_quote_response(1, "AAA", make_closes(100, 0.3)),
        make_quote_response(2, "b/<b>", make_closes(60, 0.7)),
        make_quote_response(3, "TINY", {0: 1}),
    ]
    rows += [
        make_response(4, None, 500),
        make_response(4, None, 500),
        make_response(5, '{"Meta'),
        make_response(6, "{}"),
    ]
    rows += [
        make_response(7, document("AAA", {})),
        make_response(8, document("AAA", {"soon": make_entry("1")})),
    ]
    rows += [
        make_response(9, document(None, {"2024-01-01": make_entry("1")}), asked=" ")
    ]
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    write_landing(make_dataframe(spark, "quote_responses", rows), landing_dir)
    return landing_dir


def test_ingest_quarantines_with_reasons_and_is_idempotent(spark, landing, tmp_path):
    first_run_df = ingest.ingest(spark, landing, str(tmp_path))
    ingest.ingest(spark, landing, str(tmp_path))
    assert first_run_df.count() == 161
    assert_same_rows(read_published(spark, f"{tmp_path}/bars"), first_run_df)
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    reasons = [
        "http_error",
        "malformed",
        "no_series",
        "empty_series",
        "bad_date",
        "no_symbol",
    ]
    assert_same_rows(
        quarantine_df.select("response_id", "reason"), list(enumerate(reasons, start=4))
    )
    assert quarantine_df.where("reason = 'malformed'").first().content == '{"Meta'
    assert quarantine_df.where("reason = 'bad_date'").first().entry_key == "soon"


def test_rerun_overwrites_feature_table(spark, landing, tmp_path):
    for _ in range(2):
        analysis.build_features(spark, landing, str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 161


def test_plot_exports_are_sorted_by_date_and_include_axis_bounds(
    spark, landing, tmp_path
):
    rows = (
        analysis.export_plots(spark, landing, str(tmp_path))
        .where("symbol = 'AAA'")
        .collect()
    )
    for name in PLOTS:
        for file in (tmp_path / "plots" / name).glob("*/*.parquet"):
            keys = [
                (row["symbol"], row["trade_date"])
                for row in pq.read_table(file).to_pylist()
            ]
            assert keys == sorted(keys)
    values = [value for row in rows for value in (row.close_price, row.prediction)]
    scatter_df = read_published(spark, f"{tmp_path}/plots/scatter").where(
        "symbol = 'AAA'"
    )
    assert_same_rows(
        scatter_df.select("axis_min", "axis_max"), [(min(values), max(values))] * 20
    )


def test_draws_four_panel_chart_per_modelled_symbol(spark, landing, tmp_path):
    chart_index = analysis.draw_charts(
        spark, landing, f"{tmp_path}/two words"
    ).collect()
    assert {row.symbol: row.n_points for row in chart_index} == {"AAA": 20, "B/<B>": 12}
    assert {file.name for file in Path(chart_index[0].folder).iterdir()} == {
        "AAA.svg",
        "B%2F%3CB%3E.svg",
    }
    for row in chart_index:
        file = Path(row.folder, row.file_name)
        figure = ElementTree.parse(file).getroot()
        assert file.stat().st_size == row.n_bytes
        assert figure.find("{*}text").text == row.symbol
        assert len(figure.findall("{*}g")) == 4
        for panel in figure.findall("{*}g"):
            command_counts = [
                Counter(path.get("d")) for path in panel.findall("{*}path")
            ]
            assert row.n_points in {
                counts["M"] + counts["L"] for counts in command_counts
            }
            assert {"Date", "Actual close"} & {
                text.text for text in panel.findall("{*}text")
            }
            assert len(panel.findall("{*}text[@transform]")) == 1


def test_triage_quarantines_failed_responses_with_payloads(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, "quote_responses")
    failed_df = ingest.triage_responses(responses_df, str(tmp_path)).where(
        "outcome != 'ok'"
    )
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    expected = responses_df.distinct().join(failed_df.drop("fetched_at"), "response_id")
    assert_same_rows(quarantine_df, expected.select(quarantine_df.columns))


def test_validation_routes_each_entry_to_exactly_one_partition(
    spark, awkward_dir, tmp_path
):
    feed_df, sessions_df = (
        read_table(spark, awkward_dir, name) for name in ("bar_feed", "market_sessions")
    )
    ingest.validate_feed(feed_df, sessions_df, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(str(partition_dir))
        for partition_dir in sorted(tmp_path.glob("*/status=*"))
    )
    assert_same_rows(
        clean_df.union(quarantine_df).select(feed_df.columns), feed_df.distinct()
    )
    assert clean_df.where("size(problems) > 0").isEmpty()
    assert quarantine_df.where("size(problems) = 0").isEmpty()


def test_train_and_test_sets_are_separate_partitions_with_feature_vectors(
    spark, awkward_dir, tmp_path
):
    models.write_training_sets(read_feed_bars(spark, awkward_dir), str(tmp_path))
    split_dirs = sorted(tmp_path.glob("*/split_name=*"))
    assert [split_dir.name for split_dir in split_dirs] == [
        "split_name=test",
        "split_name=train",
    ]
    assert (
        spark.read.parquet(str(split_dirs[0])).schema["features"].dataType
        == VectorUDT()
    )
    for file in tmp_path.glob("*/split_name=*/*.parquet"):
        by_symbol = (
            pq.ParquetFile(file)
            .read(["symbol", "trade_date"])
            .to_pandas()
            .groupby("symbol")
        )
        assert by_symbol.trade_date.is_monotonic_decreasing.all()


@pytest.mark.parametrize("broadcast_marks", [2, 1_000])
def test_incremental_refresh_selects_only_new_and_lookback_bars(
    spark, market_dir, monkeypatch, broadcast_marks
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_MARKS", broadcast_marks)
    stored_df, feed_df = (
        read_table(spark, market_dir, name) for name in ("stored_bars", "bar_feed")
    )
    new_df, lookback_df = incremental.get_new_bars_and_lookback(
        stored_df, feed_df, incremental.get_history_bounds(stored_df)
    )
    expected = run_sql(loads_sql.INDICATOR_REFRESH, market_dir)
    assert_same_rows(
        incremental.compute_new_indicators(lookback_df, new_df)[expected.column_names],
        expected,
    )
    lookback_counts = Counter(row.symbol for row in lookback_df.collect())
    assert max(lookback_counts.values()) == 99
    assert lookback_counts.keys() <= set(expected["symbol"].to_pylist())
