"""Tests for license detection against a brute-force scan that tries every rule and compares all detection pairs."""

import random
import re
from importlib import resources

from tachoflow.llm.jobs import license_report
from tachoflow.llm.licenses import built_in_signatures, scan_licenses
from tests.compare import assert_rows_equal, normalized_column_types, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    documents,
    lower_ascii,
)

SIGNATURES = built_in_signatures()

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "GNU Affero General Public License, version 3 or later": ["agpl-3.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Photo: CC BY-NC-SA 4.0\nCode: BSD 3-Clause": ["bsd-3-clause", "cc-by-nc-sa"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "This file is not licensed under the MIT license.": ["denied"],
    "Copyright (c) 2031 Nobody. All rights reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Licensed under the Teapot Terms": ["unknown-license"],
    "Please submit licenses, or permit license plates. MİT license": [],
}


def example(pattern: str, rng: random.Random) -> str:
    """Generate a string that matches `pattern`, expanding the innermost regex groups first."""
    text = pattern.replace(r"\S+", "word").replace(r"\d", "1")
    text = re.sub(r"\[(.)[^]]*]", r"\1", text)
    group_regex = re.compile(r"\(\?:([^()]*)\)(\?|\{\d,\d}\??)?")
    while group_regex.search(text):
        text = group_regex.sub(
            lambda match: rng.choice(match[1].split("|") + [""] * (match[2] == "?")),
            text,
        )
    return re.sub(r"(.)\?", lambda match: rng.choice([match[1], ""]), text)


def brute_force_matches(text):
    normalized = " ".join(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    )
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rank,
            rule,
        )
        for rank, rule in enumerate(SIGNATURES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(left, right):
        if left[3].priority != right[3].priority:
            return (
                left[3].priority > right[3].priority
                and left[0] <= right[1]
                and right[0] <= left[1]
            )
        return (
            left[2] < right[2]
            if left[:2] == right[:2]
            else left[0] <= right[0] and right[1] <= left[1]
        )

    return [
        (
            *match[:2],
            match[3].pattern,
            any(suppresses(other, match) for other in matches),
        )
        for match in matches
    ]


def test_signatures_are_unique_and_matches_contain_their_keyword():
    rng = random.Random(0)
    assert len({rule.pattern for rule in SIGNATURES}) == len(SIGNATURES) > 250
    for rule in SIGNATURES:
        for text in {example(rule.pattern, rng) for _ in range(40)}:
            assert re.fullmatch(rule.pattern, text) and rule.keyword in text.split(), (
                rule,
                text,
            )


def test_notices_get_their_most_specific_labels(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert_rows_equal(
        scanned_df.select("doc_id", "labels"), enumerate(NOTICES.values())
    )


def test_detections_match_brute_force(spark):
    rng = random.Random(1)
    examples = [example(rule.pattern, rng) for rule in SIGNATURES] + [
        "licensed under the",
        "gnu lesser",
        "2.0",
    ] * 20
    texts = examples + [
        rng.choice([" ", ",\n"]).join(rng.sample(examples, 6)).title()
        for _ in range(200)
    ]
    detections_df = scan_licenses(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(detections)"
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in brute_force_matches(text)
    ]
    assert_rows_equal(detections_df.drop("label", "priority"), expected)


def test_handles_edge_cases_and_many_notices_in_one_document(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (20, "MIT license; " * 20_000),
        (21, "wtfpl"),
        (21, "wtfpl"),
    ]
    scanned_df = scan_licenses(documents(spark, docs)).selectExpr(
        "doc_id", "size(detections)", "labels", "score"
    )
    unmatched_rows = [(doc_id, 0, [], 0) for doc_id, _ in set(EDGE_CASE_DOCS)]
    assert_rows_equal(
        scanned_df,
        [*unmatched_rows, (20, 20_000, ["mit"], 0.4), (21, 1, ["wtfpl"], 0.6)],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_job_base_phrase_detections_match_reference_sql(spark, data_root, tmp_path):
    documents(spark, [*enumerate(NOTICES, 100), *EDGE_CASE_DOCS[:8]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sql = (resources.files("tachoflow.llm") / "license_phrases.sql").read_text()
    for data_dir in (data_root / "sf0.01", tmp_path):
        report_df = license_report(spark, str(data_dir))
        expected = run_sql(sql, data_dir)
        assert_no_python_udfs(report_df)
        actual = report_df.toArrow()
        assert normalized_column_types(
            actual.select(expected.column_names)
        ) == normalized_column_types(expected)
        assert_rows_equal(actual.select(expected.column_names), expected)
        assert all(
            set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
            for row in actual.to_pylist()
        )
