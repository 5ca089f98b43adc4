"""Test positional license matching, which tolerates rewording but requires key phrases."""

import pytest

from barspark.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from barspark.llm.licenses import Template, scan_licenses
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_duplicates_and_null_ids,
)

# Synthetic license used only in tests.
LICENSE_TEMPLATES = [
    (
        "test",
        "anyone may [freely copy] this little work if [credit is given] to the makers",
    )
]


def find_license_matches(spark, texts, templates):
    matches = collect_by_id(
        scan_licenses(documents(spark, texts), templates).select(
            "doc_id", "matches.word"
        )
    )
    return [matches[doc_id][0] for doc_id in range(len(texts))]


def test_every_template_matches_its_own_text(spark):
    templates = LICENSE_NAMES + LICENSE_NOTICES
    texts = [
        f"{generate_text(1, 30)}\n{text.upper()}\n{generate_text(2, 30)}"
        for _, text in templates
    ]
    matches = collect_by_id(
        scan_licenses(documents(spark, texts)).select("doc_id", "matches.template")
    )
    assert all(i in matches[i][0] for i in range(len(templates)))


def test_rewording_is_tolerated_outside_key_phrases(spark):
    cases = {
        "so anyone may freely copy this little work if credit is given to the makers": [
            3
        ],
        "anyone may freely copy this very fine little work if credit is given to its makers": [
            2
        ],
        "anyone may freely copy this little work if credit is not given to the makers": [],
        "anyone may copy freely this little work if credit is given to the makers": [],
        "x x freely copy x x x x credit is given x x x": [],
        "anyone may freely copy this little work x x x x x x x x if credit is given to": [],
        "anyone may freely copy this little work if": [],
        "credit is given to the makers": [],
    }
    assert find_license_matches(spark, list(cases), LICENSE_TEMPLATES) == list(
        cases.values()
    )


def test_reports_adjacent_and_overlapping_matches(spark):
    texts = ["la la la la", "la", "la", "la, LA é la"]
    assert find_license_matches(spark, texts, [("la", "[la la]")]) == [
        [0, 1, 2],
        [],
        [],
        [0],
    ]


def test_detects_license_version_from_key_phrase(spark):
    notice = next(text for label, text in LICENSE_NOTICES[::-1] if label == "gpl-2.0")
    assert scan_licenses(documents(spark, [notice])).first().labels == [
        "gpl",
        "gpl-2.0",
    ]


def test_preserves_rows_with_duplicate_or_null_ids(spark):
    texts = [None, "", f"{generate_text(1, 200_000)} mit license"]
    result_df = scan_licenses(
        with_duplicates_and_null_ids(documents(spark, texts))
    ).select("n_words", "labels", "score")
    assert (
        sorted(result_df.collect())
        == [(0, [], 0.0)] * 6 + [(200_002, ["mit"], 0.75)] * 3
    )


@pytest.mark.parametrize("wording", ["no key phrase", "an empty [] one"])
def test_template_requires_key_phrases(wording):
    with pytest.raises(ValueError, match="key phrases"):
        Template.parse("test", wording)
