"""Test price document parsing. The malformed documents are synthetic test data."""

from datetime import date

import pytest
from barspark.sources.landing import write_landing, read_landing
from barspark.sources.tables import read_table
from tests.builders import document, make_entry, make_dataframe, make_response
from tests.compare import assert_same_rows

VALID_DOCUMENT = document(
    "abc ", {"2024-01-02": make_entry("1.5"), "2024-01-03": make_entry("2.5")}
)


def make_responses_df(spark, *payloads):
    return make_dataframe(
        spark,
        "quote_responses",
        [make_response(*id_and_payload) for id_and_payload in enumerate(payloads)],
    )


def test_landing_round_trip_preserves_responses(spark, tmp_path):
    responses_df = make_responses_df(
        spark, VALID_DOCUMENT, None, "", 'lines\r\nand "quotes" \\ \u2028 \x00 é'
    )
    write_landing(responses_df, str(tmp_path))
    assert_same_rows(read_landing(spark, str(tmp_path)), responses_df)
