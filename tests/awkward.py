"""Generate small synthetic input tables with many edge cases and corrupt records."""

import math
import random
from datetime import datetime, time, timedelta

from tests.builders import (
    make_bar,
    day,
    document,
    make_entry,
    make_response,
    make_trade,
)

DAYS = 330
NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_VALUES = (
    None,
    "",
    "n/a",
    "NaN",
    "-Infinity",
    "1,200",
    "1d",
    "0x1p3",
    " 7.5 ",
    "+1e1",
    ".5",
    12,
    3.25,
)
MALFORMED_DATE_KEYS = (
    "",
    "soon",
    "2024-02-30",
    "2024-1-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "2024-01-05T00:00",
)


def generate_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    closes = _generate_closes(rng)
    return {
        "bar_feed": _with_duplicates(rng, _generate_feed(rng, closes)),
        "stored_bars": _with_duplicates(rng, _generate_stored_bars(rng, closes)),
        "quote_responses": _with_duplicates(rng, _generate_responses(rng, closes)),
        "trade_ticks": _with_duplicates(rng, _generate_trades(rng, closes)),
        "watchlist": _generate_watchlist(closes),
        "market_sessions": _generate_sessions(),
        "corporate_actions": _with_duplicates(rng, _generate_notices(rng, closes)),
    }


def _generate_closes(rng: random.Random) -> dict[str, dict[int, float | None]]:
    def random_walk(day_offsets) -> dict[int, float]:
        price = rng.uniform(20, 200)
        return {
            offset: (price := price * rng.lognormvariate(0, 0.03))
            for offset in day_offsets
        }

    return {
        "WALK": random_walk(range(DAYS)),
        "GAPS": random_walk(sorted(rng.sample(range(DAYS), 150))),
        "SPLIT": {
            offset: close / (1 if offset < 90 else 5)
            for offset, close in random_walk(range(220)).items()
        },
        "A/B&É": random_walk(range(40, 120)),
        "SHORT": random_walk(range(19)),
        "TOOSHORT": random_walk(range(9)),
        "ONE": {50: 5.0},
        "FLAT": dict.fromkeys(range(130), 10.1),
        "LATEMOVE": dict.fromkeys(range(90), 10.1) | random_walk(range(90, 100)),
        "RISE": {offset: 10 + offset**1.5 / 7 for offset in range(60)},
        "FALL": {offset: 500 - offset - rng.random() for offset in range(60)},
        "NOCLOSE": dict.fromkeys(range(40)),
    }


def _random_symbol_variant(rng: random.Random, symbol: str) -> str:
    return rng.choice(
        [symbol, symbol, symbol.lower(), f" {symbol}", f"{symbol.title()}  "]
    )


def _maybe_corrupt(
    rng: random.Random, symbol: str, value: float | None
) -> float | None:
    if symbol in ("WALK", "GAPS") and rng.random() < 0.06:
        return rng.choice([*NULL_AND_NON_FINITE, 0.0, -1.0, value * 10, value + 1])
    return value


def _generate_volume(day_offset: int) -> float:
    return 1000.0 + day_offset * 7919 % 613


def _generate_feed(rng: random.Random, closes: dict) -> list[dict]:
    rows = []
    for symbol, series in closes.items():
        for offset, close in series.items():
            for _ in range(rng.choice([1, 1, 2, 4])):
                refresh_offset = offset + rng.choice([0, 0, 3, 40])
                prices = {
                    name: _maybe_corrupt(rng, symbol, (close or 1.0) * factor)
                    for name, factor in (
                        ("open_price", 1),
                        ("high_price", 1.1),
                        ("low_price", 0.9),
                    )
                }
                values = (
                    _maybe_corrupt(rng, symbol, close),
                    _maybe_corrupt(rng, symbol, _generate_volume(offset)),
                )
                fetch_date = day(refresh_offset + rng.choice([0, 0, 0, 150]))
                metadata = {
                    "last_refreshed": (
                        day(refresh_offset) if rng.random() < 0.9 else None
                    ),
                    "fetched_at": datetime.combine(
                        fetch_date, time(rng.choice([11, 16, 20]))
                    ),
                }
                rows.append(
                    make_bar(_random_symbol_variant(rng, symbol), day(offset), *values)
                    | prices
                    | metadata
                )
    rows += [rows[0] | {"symbol": symbol} for symbol in (None, "", "  ")]
    rows += [
        rows[0] | {"trade_date": None},
        rows[0] | {"symbol": "NODATE", "trade_date": None},
    ]
    rng.shuffle(rows)
    return [row | {"entry_id": i - 50} for i, row in enumerate(rows)]


def _generate_stored_bars(rng: random.Random, closes: dict) -> list[dict]:
    stored_days = {
        "WALK": 300,
        "GAPS": 170,
        "SPLIT": 500,
        "SHORT": 5,
        "FLAT": 100,
        "FALL": 45,
    }
    rows = [
        make_bar(_random_symbol_variant(rng, symbol), day(offset), *values)
        for symbol, limit in stored_days.items()
        for offset, close in closes[symbol].items()
        for _ in range(
            rng.choice([0, 1, 1, 1, 2]) if symbol != "SPLIT" or offset < 5 else 1
        )
        for values in [
            (
                _maybe_corrupt(rng, symbol, close),
                _maybe_corrupt(rng, symbol, _generate_volume(offset)),
            )
        ]
        if offset < limit
    ]
    wrong_partition_bar = make_bar("WALK", day(3), 1.0) | {
        "bar_year": 1999,
        "bar_month": None,
    }
    edge_case_bars = [
        make_bar("RISE", None, 1.0),
        make_bar(" ", day(1), 1.0),
        make_bar("GONE", day(-9), 1.0),
    ]
    return [
        *rows,
        wrong_partition_bar,
        *edge_case_bars,
        make_bar("AHEAD", day(DAYS + 9), 1.0),
    ]


def _generate_responses(rng: random.Random, closes: dict) -> list[dict]:
    def generate_entry(close, offset):
        if rng.random() < 0.02:
            return rng.choice(
                [None, {}, 5, "text", [1], '{"4. close": "1"}', {"4. Close": "1"}]
            )
        raw_close = (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.05 or close is None
            else f"{close:.4f}"
        )
        return make_entry(raw_close, str(_generate_volume(offset)))

    payloads = []
    for symbol, series in closes.items():
        for _ in range(4):
            end_offset = rng.choice(list(series))
            window = {
                str(day(n)): generate_entry(c, n)
                for n, c in series.items()
                if end_offset - 100 < n <= end_offset
            }
            last_refreshed = rng.choice(
                [str(day(end_offset)), f"{day(end_offset)} 16:00:01", None, "today"]
            )
            entries = window | {rng.choice(MALFORMED_DATE_KEYS): make_entry("1")}
            payloads.append(
                document(_random_symbol_variant(rng, symbol), entries, last_refreshed)
            )
    valid_json = document(
        "ONE", {"2024-02-01": make_entry("1"), "2024-02-02": make_entry("2")}
    )
    payloads += [
        valid_json.replace("2024-02-02", "2024-02-01"),
        valid_json.replace('"1. Information"', '"6. Remark": null, "1. information"'),
        valid_json.replace("Time Series (Daily)", "time series (daily)"),
        valid_json.replace('"Meta Data": {', '"Meta Data": 5, "Old": {'),
        *(
            valid_json + suffix
            for suffix in (" ", "x", "}", valid_json, f",{valid_json}")
        ),
        *(document(symbol, {"2024-02-01": make_entry("3")}) for symbol in (None, " ")),
        *(document("ONE", series) for series in (None, {}, [], "text", {"soon": None})),
        *(
            valid_json[:-1],
            valid_json[:150],
            valid_json.replace('"', "'"),
            f"[{valid_json}]",
        ),
        *(None, "", "null", "7", "{}", '{"Notice": "later"}', "<html></html>"),
    ]
    rng.shuffle(payloads)
    rows = [make_response(i, payload) for i, payload in enumerate(payloads)]
    rows += [
        make_response(900 + i, valid_json, status)
        for i, status in enumerate((None, 203, 500))
    ]
    rows.append(
        make_response(990, document(None, {"2024-02-01": make_entry("x")}), asked=" ")
    )
    fetch_times = [rng.choice(rows)["fetched_at"] for _ in rows]
    return [
        row | {"fetched_at": fetched_at} for row, fetched_at in zip(rows, fetch_times)
    ]


def _generate_trades(rng: random.Random, closes: dict) -> list[dict]:
    rows = []
    for trade_id in rng.sample(range(-500, 5000), 900):
        symbol = rng.choice(["WALK"] * 5 + ["GAPS", "FLAT", "ONE", "UNKNOWN"])
        # Day 69 is 10 March 2024, when DST starts in New York and clocks skip from 02:00 to 03:00.
        offset = rng.choice([0, 1, 50, 51, 69, 200, DAYS + 30])
        traded_at = datetime.combine(day(offset), time(2)) + timedelta(
            seconds=rng.choice(range(0, 9000, 150))
        )
        price = (closes.get(symbol, {}).get(offset) or 50.0) * rng.choice(
            [1, 1, 0.8, 1.01, 1.3]
        )
        raw_price = (
            rng.choice([*NULL_AND_NON_FINITE, 0.0, -2.0])
            if rng.random() < 0.05
            else price
        )
        raw_symbol = (
            rng.choice([None, "", " "])
            if rng.random() < 0.02
            else _random_symbol_variant(rng, symbol)
        )
        rows.append(
            make_trade(
                trade_id,
                raw_symbol,
                traded_at,
                raw_price,
                rng.choice([None, 0, -5, *range(1, 60)]),
            )
        )
    return rows


def _generate_watchlist(closes: dict) -> list[dict]:
    symbols = [*closes, "walk ", " ", "UNKNOWN", "GONE", "AHEAD"]
    entries = [{"symbol": symbol} for symbol in symbols if symbol != "FALL"]
    entries += [{"symbol": symbol, "removed_on": day(9)} for symbol in ("FALL", "WALK")]
    return [row | {"watch_id": i} for i, row in enumerate(entries)]


def _generate_notices(rng: random.Random, closes: dict) -> list[dict]:
    return [
        {
            "notice_id": notice_id,
            "symbol": rng.choice(
                [None, "", "UNKNOWN", *["WALK", " walk", "GAPS"] * 6, *closes]
            ),
            "effective_date": rng.choice([None, *map(day, range(-9, DAYS + 9, 3))]),
            "split_ratio": rng.choice(
                [*NULL_AND_NON_FINITE * 3, 0.0, 1.0, 1.02, 1.02, 2.0, 0.5]
            ),
            "dividend": rng.choice([*NULL_AND_NON_FINITE, -1.0, 0.25, 0.5]),
            "announced_at": datetime(2023, 12, rng.choice([1, 2])),
        }
        for notice_id in rng.sample(range(1000), 150)
    ]


def _generate_sessions() -> list[dict]:
    dates = (day(offset) for offset in range(3, DAYS - 4) if day(offset).weekday() < 5)
    return [
        {
            "session_date": session_date,
            "opens_at": datetime.combine(session_date, time(9, 30)),
            "closes_at": datetime.combine(session_date, time(16)),
        }
        for session_date in dates
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
