"""Test that streaming output is consistent across restarts, replayed batches and late data."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barspark.jobs.models import FORECAST_COLUMNS, score_bars, train_on_history
from barspark.plans import documents_sql, inputs_sql, streams, streams_sql
from barspark.plans.inputs import read_feed_bars, create_store_copy
from barspark.sources.bar_store import ParquetBarStore
from barspark.sources.landing import write_landing, read_landing_stream
from barspark.sources.published import publish, read_published
from barspark.sources.tables import read_table
from barspark.streaming import bars, documents, trades
from barspark.streaming.replay import replayed
from barspark.streaming.runner import start_foreach_batch
from tests.builders import (
    make_bar,
    day,
    document,
    make_entry,
    make_dataframe,
    make_quote_response,
    make_response,
    make_trade,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path):
    """Return a function that streams a table in overlapping batches, simulating a crash after each.

    Deleting the last checkpoint commit makes the restarted job replay a batch it already wrote.
    """

    def run_with_restarts(table_name, start_query):
        source_df = read_table(spark, awkward_dir, table_name)
        input_dir = f"{tmp_path}/arrivals"
        checkpoint = tmp_path / "checkpoint"
        bucket_col = F.pmod(F.hash(source_df.columns[0]), F.lit(5))
        for bucket_ids in ([3, 4], [0, 3], [1, 2, 4]):
            batch_df = source_df.filter(bucket_col.isin(bucket_ids))
            if table_name == "quote_responses":
                write_landing(batch_df, input_dir)
                stream = read_landing_stream(spark, input_dir)
            else:
                batch_df.write.parquet(input_dir, mode="append")
                stream = spark.readStream.schema(source_df.schema).parquet(input_dir)
            start_query(stream, str(checkpoint)).awaitTermination()
            last_commit = max(
                (checkpoint / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
            )
            for file in last_commit.parent.glob(f"*{last_commit.name}*"):
                file.unlink()

    return run_with_restarts


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/table"


def assert_equals_sql(df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert_same_rows(df.select(expected.column_names), expected)


def test_document_ingest(spark, run_roughly, path, awkward_dir):
    run_roughly(
        "quote_responses",
        lambda stream, checkpoint: documents.start_ingest(stream, path, checkpoint),
    )
    ingested_df, quarantine_df = documents.read_ingested(spark, path)
    assert_equals_sql(ingested_df, streams_sql.STREAM_DOCUMENT_INGEST, awkward_dir)
    failed_df = quarantine_df.filter("reason NOT IN ('bad_date', 'no_symbol')")
    outcomes_sql = f"SELECT response_id, outcome AS reason FROM ({documents_sql.RESPONSE_OUTCOMES})"
    assert_equals_sql(failed_df, f"{outcomes_sql} WHERE outcome <> 'ok'", awkward_dir)


def test_incremental_load(spark, run_roughly, awkward_dir):
    store = create_store_copy(spark, awkward_dir)
    run_roughly(
        "quote_responses",
        lambda stream, checkpoint: documents.start_load(stream, store, checkpoint),
    )
    stored_df = store.read("response_id bigint")
    history_df = stored_df.filter("response_id IS NULL").drop("response_id")
    assert_same_rows(history_df, read_table(spark, awkward_dir, "stored_bars"))
    assert_new_bars_ingested_once(
        stored_df.filter("response_id IS NOT NULL"), awkward_dir
    )


def test_replayed_incremental_load(spark, market_dir):
    assert_new_bars_ingested_once(
        streams.stream_incremental_load(spark, market_dir), market_dir
    )


def assert_new_bars_ingested_once(ingested_df, data_dir):
    columns = "symbol, trade_date, close_price, volume, response_id"
    from_clause = (
        f"FROM ({inputs_sql.build_after_watermarks_sql(documents_sql.DELIVERED_BARS)})"
    )
    assert_equals_sql(
        ingested_df,
        f"SELECT DISTINCT symbol, trade_date, {inputs_sql.CALENDAR} {from_clause}",
        data_dir,
    )
    source_rows = {
        tuple(row.values())
        for row in run_sql(f"SELECT {columns} {from_clause}", data_dir).to_pylist()
    }
    assert (
        set(map(tuple, ingested_df.select(columns.split(", ")).collect()))
        <= source_rows
    )


@pytest.fixture
def store(spark, path):
    """Return a store with A's watermark on day 1, plus null-key rows that set no watermark."""
    store = ParquetBarStore(spark, path)
    rows = [
        make_bar("A", day(0), 1.0),
        make_bar(" a", day(1), 1.0),
        make_bar("B", None, 1.0),
    ]
    store.append(
        make_dataframe(spark, "stored_bars", [*rows, make_bar(None, day(1), 1.0)])
    )
    return store


@pytest.fixture
def load(spark, store, tmp_path):
    """Return a function that lands test responses, then starts or resumes the load and waits."""

    def run_load(*responses):
        write_landing(
            make_dataframe(spark, "quote_responses", list(responses)),
            f"{tmp_path}/landing",
        )
        stream = read_landing_stream(spark, f"{tmp_path}/landing")
        documents.start_load(stream, store, f"{tmp_path}/checkpoint").awaitTermination()

    return run_load


def read_ingested_closes(store):
    return (
        store.read()
        .filter("close_price > 1")
        .select("symbol", "trade_date", "close_price")
    )


def test_batch_skips_files_already_covered_by_watermarks(store, load):
    original_contents = {
        file: file.read_bytes() for file in Path(store.path).rglob("*.parquet")
    }
    assert original_contents
    load(make_quote_response(1, "A", {1: 2.0, 2: 2.0}))
    for file in original_contents:
        # Corrupt the file so that any batch that reads it fails.
        file.write_text("not a table")
    load(make_quote_response(2, "A", {0: 3.0, 2: 3.0, 3: 3.0}))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_same_rows(
        read_ingested_closes(store), [("A", day(2), 2.0), ("A", day(3), 3.0)]
    )


def test_ingested_rows_are_read_without_scanning_history(spark, awkward_dir):
    ingested_df = streams.stream_incremental_load(spark, awkward_dir)
    ingested_count = len(ingested_df.collect())
    scan = ingested_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == ingested_count > 0


@pytest.mark.parametrize("other_name", [None, "bars.parquet"])
def test_bars_appended_by_another_writer_are_not_duplicated(
    spark, store, load, other_name
):
    load(make_quote_response(1, "A", {2: 2.0}))
    existing_files = set(Path(store.path).rglob("*.parquet"))
    store.append(make_dataframe(spark, "stored_bars", [make_bar("A", day(4), 9.0)]))
    (new_file,) = set(Path(store.path).rglob("*.parquet")) - existing_files
    if other_name:
        new_file.rename(new_file.with_name(other_name))
    load(make_quote_response(2, "A", {3: 3.0, 4: 3.0}))
    expected = [("A", day(2), 2.0), ("A", day(3), 3.0), ("A", day(4), 9.0)]
    assert_same_rows(read_ingested_closes(store), expected)


@pytest.mark.parametrize("has_only_watermarks", [False, True])
def test_edge_case_responses_store_each_bar_once(
    store, load, tmp_path, has_only_watermarks
):
    if has_only_watermarks:
        publish(store.watermarks(), f"{tmp_path}/checkpoint/watermarks")
    null_id_response = make_quote_response(1, "A", {2: 2.0}) | {"response_id": None}
    duplicate_response = make_quote_response(2, "B", {0: 3.0})
    load(make_response(3, None), make_quote_response(4, "A", {}))
    load(null_id_response, duplicate_response, duplicate_response)
    load(duplicate_response, make_quote_response(5, "a", {1: 4.0, 2: 4.0}))
    assert_same_rows(
        read_ingested_closes(store), [("A", day(2), 2.0), ("B", day(0), 3.0)]
    )


def test_fetch_health(spark, run_roughly, path, awkward_dir):
    run_roughly(
        "quote_responses",
        lambda stream, checkpoint: documents.start_fetch_health(
            stream, path, checkpoint
        ),
    )
    assert_equals_sql(
        read_published(spark, path), streams_sql.STREAM_FETCH_HEALTH, awkward_dir
    )


def test_fetch_health_detects_malformed_json_inside_bar(spark, path, tmp_path):
    # Synthetic documents, most of them deliberately corrupted.
    valid_payload = document("A", {"2024-01-02": make_entry("7")})
    malformed_payloads = [
        valid_payload.replace('"7"', text)
        for text in (r'"\x"', '"\t"', "07", "NaN", "[1,]", '"7')
    ]
    edge_case_payloads = [
        document("A", {"2024-01-02": value})
        for value in (None, 5, {}, make_entry({"a": [1]}))
    ]
    payloads = [
        valid_payload,
        *edge_case_payloads,
        *malformed_payloads,
        None,
        "",
        document("A", {}),
    ]
    rows = [make_response(*id_and_payload) for id_and_payload in enumerate(payloads)]
    rows += [rows[0], make_response(30, valid_payload, None) | {"response_id": None}]
    write_landing(make_dataframe(spark, "quote_responses", rows), f"{tmp_path}/landing")
    stream = read_landing_stream(spark, f"{tmp_path}/landing")
    documents.start_fetch_health(
        stream, path, f"{tmp_path}/checkpoint"
    ).awaitTermination()
    expected = [("ok", 5), ("malformed", 8), ("empty_series", 1), ("http_error", 1)]
    assert_same_rows(
        read_published(spark, path).select("outcome", "n_responses"), expected
    )


def test_latest_bars(spark, run_roughly, path, awkward_dir):
    run_roughly(
        "bar_feed",
        lambda stream, checkpoint: bars.start_latest_bars(stream, path, checkpoint),
    )
    assert_equals_sql(
        read_published(spark, path), streams_sql.STREAM_LATEST_BARS, awkward_dir
    )


def test_indicator_snapshot(spark, run_roughly, path, awkward_dir):
    run_roughly(
        "bar_feed",
        lambda stream, checkpoint: bars.start_indicator_snapshot(
            stream, path, checkpoint
        ),
    )
    snapshot_df = read_published(spark, path)
    assert_equals_sql(snapshot_df, streams_sql.STREAM_INDICATOR_SNAPSHOT, awkward_dir)
    assert snapshot_df.agg(F.max(F.size("recent_bars"))).first()[0] == 100


def test_scoring(spark, run_roughly, path, awkward_dir, tmp_path):
    model_dir = f"{tmp_path}/models"
    train_on_history(read_table(spark, awkward_dir, "stored_bars"), model_dir)
    run_roughly(
        "bar_feed",
        lambda stream, checkpoint: bars.start_scoring(
            stream, model_dir, path, checkpoint
        ),
    )
    batch_forecasts_df = score_bars(
        read_feed_bars(spark, awkward_dir), model_dir, f"{tmp_path}/at_once"
    )
    assert_same_rows(
        read_published(spark, path).select(*FORECAST_COLUMNS), batch_forecasts_df
    )


@pytest.mark.parametrize("job", ["snapshot", "scoring"])
def test_single_symbol_batch_reads_only_its_bucket(
    spark, awkward_dir, tmp_path, path, job
):
    feed_df = read_table(spark, awkward_dir, "bar_feed")
    model_dir = f"{tmp_path}/models"
    start_query = bars.start_indicator_snapshot
    if job == "scoring":
        train_on_history(read_table(spark, awkward_dir, "stored_bars"), model_dir)
        start_query = partial(bars.start_scoring, model_dir=model_dir)

    def run_batch(batch_df):
        batch_df.write.parquet(f"{tmp_path}/arrivals", mode="append")
        stream = spark.readStream.schema(feed_df.schema).parquet(f"{tmp_path}/arrivals")
        start_query(
            stream, path=path, checkpoint=f"{tmp_path}/checkpoint"
        ).awaitTermination()

    run_batch(feed_df)
    bucket = read_published(spark, path).filter("symbol = 'WALK'").first().symbol_bucket
    files = Path(path).glob("*/symbol_bucket=*/*.parquet")
    other_bucket_files = [
        file for file in files if file.parent.name != f"symbol_bucket={bucket}"
    ]
    assert other_bucket_files
    for file in other_bucket_files:
        # Corrupt the file so that any batch that reads it fails.
        file.write_text("not a table")
    run_batch(
        make_dataframe(
            spark, "bar_feed", [make_bar("WALK", day(999), 7.0) | {"entry_id": 10**6}]
        )
    )
    updated_df = read_published(spark, path).filter(
        f"symbol_bucket = {bucket} AND close_price = 7"
    )
    assert updated_df.first().trade_date == day(999)


def test_trade_bars(spark, run_roughly, path, awkward_dir):
    run_roughly(
        "trade_ticks",
        lambda stream, checkpoint: trades.start_trade_bars(stream, path, checkpoint),
    )
    assert_equals_sql(
        read_published(spark, path), streams_sql.STREAM_TRADE_BARS, awkward_dir
    )


@pytest.mark.parametrize(("remember", "counted"), [("1 day", 1), ("0 seconds", 2)])
def test_deduplication_state_expires_without_dropping_late_trades(
    spark, path, tmp_path, remember, counted
):
    current_trade, late_trade = (
        make_trade(year, "A", datetime(year, 1, 2), float(year))
        for year in (2024, 2001)
    )
    input_dir = f"{tmp_path}/arrivals"
    checkpoint = f"{tmp_path}/checkpoint"
    for rows in ([current_trade], [current_trade, late_trade]):
        ticks_df = make_dataframe(spark, "trade_ticks", rows)
        ticks_df.write.parquet(input_dir, mode="append")
        stream = spark.readStream.schema(ticks_df.schema).parquet(input_dir)
        trades.start_trade_bars(
            stream, path, checkpoint, remember=remember
        ).awaitTermination()
    actual = read_published(spark, path).select("close_price", "n_trades")
    assert_same_rows(actual, [(2024.0, counted), (2001.0, 1)])


def test_band_alerts(spark, run_roughly, path, awkward_dir, tmp_path):
    bands = trades.publish_bands(
        read_feed_bars(spark, awkward_dir), f"{tmp_path}/bands"
    )
    run_roughly(
        "trade_ticks",
        lambda stream, checkpoint: trades.start_band_alerts(
            stream, bands, path, checkpoint
        ),
    )
    assert_equals_sql(
        trades.read_alerts(spark, path), streams_sql.STREAM_BAND_ALERTS, awkward_dir
    )


def test_replay_emits_all_rows_in_batches_and_preserves_session_conf(spark, tmp_path):
    batch_sizes, original_conf = [], spark.conf.getAll
    with replayed(spark.range(0, 100, numPartitions=1)) as stream:
        query = start_foreach_batch(
            stream,
            lambda batch_df: batch_sizes.append(batch_df.count()),
            str(tmp_path),
            None,
        )
        query.awaitTermination()
    assert sorted(batch_sizes) == [32, 34, 34]
    assert spark.conf.getAll == original_conf
