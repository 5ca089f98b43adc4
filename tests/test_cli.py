"""End-to-end tests that run the CLI commands in typical workflow order."""

import math
import os

import pytest

from barspark import cli
from barspark.sources.landing import write_landing, read_landing
from tests.builders import (
    make_bar,
    day,
    document,
    make_entry,
    make_dataframe,
    make_quote_response,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, replacing ``{}`` with the test's temp directory, and return its stdout."""

    def run_command(command: str) -> str:
        cli.main([arg.format(tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def deliver(spark, tmp_path):
    def write_response(
        response_id: int, symbol: str, days: range, base_price: float = 50
    ) -> None:
        closes = {i: base_price + 9 * math.sin(i * 0.3) + i * 7 % 5 for i in days}
        responses_df = make_dataframe(
            spark, "quote_responses", [make_quote_response(response_id, symbol, closes)]
        )
        write_landing(responses_df, f"{tmp_path}/landing")

    return write_response


def test_analyse_and_load_workflow(spark, run, deliver, tmp_path):
    path_args = "--landing {}/landing --store {}/store"
    deliver(1, "AAA", range(100))
    deliver(2, "BBB", range(61))
    assert "|AAA" in run(f"daily {path_args} --output {{}}/run --symbols aaa")
    assert "prev_close" in run("show {}/run/feature_ranking")
    assert "AAA.svg" in run("charts --output {}/run")
    assert run(f"load {path_args}") == "appended 61 bars\n"
    deliver(3, "BBB", range(58, 65))
    run(f"watch {path_args} --checkpoint {{}}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/store").count() == 165


def test_train_score_merge_and_compact_workflow(run, deliver, tmp_path):
    deliver(1, "AAA", range(60))
    run("load --landing {}/landing --store {}/store")
    run("train --store {}/store --models {}/models")
    deliver(2, "AAA", range(57, 65), base_price=51)
    score_output = run(
        "score --landing {}/landing --models {}/models --output {}/predictions"
    )
    assert score_output == "scored 5 bars\n"
    merge_output = run(
        "merge --landing {}/landing --store {}/store --history {}/history"
    )
    assert {"|kept|57|", "|updated|3|", "|inserted|5|"} <= set(
        merge_output.replace(" ", "").split()
    )
    for _ in range(2):
        assert run("compact --store {}/store --output {}/compact") == "kept 60 bars\n"
    assert run("superseded {}/compact/bars") == f"{tmp_path}/compact/bars/0000000001\n"


def test_migrates_flat_table_then_loads_incrementally(spark, run, deliver, tmp_path):
    make_dataframe(
        spark, "stored_bars", [make_bar("aaa", day(2), 1.0)] * 2
    ).write.parquet(f"{tmp_path}/flat")
    deliver(1, "AAA", range(5))
    assert run("take-over --flat {}/flat --store {}/store") == "took over 2 rows\n"
    assert run("load --landing {}/landing --store {}/store") == "appended 2 bars\n"


def test_missing_store_is_not_treated_as_empty(run):
    with pytest.raises(SystemExit, match="no bar store"):
        run("train --store {}/absent --models {}/models")


def test_imports_saved_documents(spark, run, tmp_path):
    saved_files = {
        "z.json": ("A", "1"),
        "a.json": ("A", "2"),
        "b.c.json": (None, "3"),
        "x": ("X", "4"),
    }
    source_dir = tmp_path / "saved" / "january"
    source_dir.mkdir(parents=True)
    for mtime, (name, (symbol, close)) in enumerate(
        saved_files.items(), start=1_700_000_000
    ):
        text = document(symbol, {"2024-01-02": make_entry(close)})
        (source_dir / name).write_text(text.replace("{", "{\n"))
        os.utime(source_dir / name, (mtime, mtime))
    run("import --documents {}/saved --landing {}/landing")
    run("load --landing {}/landing --store {}/store")
    stored_df = spark.read.parquet(f"{tmp_path}/store")
    assert_same_rows(
        stored_df.select("symbol", "close_price"), [("A", 2.0), ("B.C", 3.0)]
    )


def test_named_queries(spark, run, awkward_dir, tmp_path):
    assert "bollinger_bands" in run("list")
    run(f"query time_split --data {awkward_dir} --output {{}}/split")
    assert spark.read.parquet(f"{tmp_path}/split").count() == 12


def test_fetch_requires_api_key_and_records_failed_requests(
    spark, run, tmp_path, monkeypatch
):
    # Use a dummy API key and an endpoint that points to a missing file.
    command = "fetch --endpoint file://{}/absent --symbols AAA --landing {}/landing"
    monkeypatch.delenv(cli.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_ENV_VAR):
        run(command)
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "k3y")
    run(f"{command} --retry-after")
    (response,) = read_landing(spark, f"{tmp_path}/landing").collect()
    assert (response.requested_symbol, response.status_code) == ("AAA", None)
