"""Tests for license detection."""

import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from pricewatch.catalog import get_module_jobs
from pricewatch.cli import main
from pricewatch.llm import jobs
from pricewatch.llm.license_rules import MAX_RULE_WORDS, RULES, parse_rules
from pricewatch.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, get_physical_plan, stored_rows

BASE_LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]

# Synthetic license notices mapped to their expected final detections.
LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GPLv2 or later": ["gpl-2.0-or-later"],
    "GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "see https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy": [
        "mit"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020. Tous droits réservés. MIT License": ["proprietary", "mit"],
    "It is not licensed under the MIT License.": [],
    "Er kam mit Apache helicopters; a permit license, cc bypass": [],
}


def compute_expected_base_metrics(doc_id, text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_detects_base_phrases_at_any_position(documents):
    texts = [
        *LICENSE_NOTICES,
        "cc cc_by CC\nBY",
        "MİT license, mit licenseé",
        "Apache License " * 20_000,
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, start=100)]
    actual_df = scan_licenses(documents(rows)).select(BASE_COLUMNS)
    assert_same_rows(actual_df, [compute_expected_base_metrics(*row) for row in rows])


def test_keeps_most_specific_match_and_preserves_base_labels(documents):
    results = (
        scan_licenses(documents(enumerate(LICENSE_NOTICES))).orderBy("doc_id").collect()
    )
    assert [[hit.label for hit in row.detections] for row in results] == list(
        LICENSE_NOTICES.values()
    )
    assert (results[0].labels, results[0].score) == ("apache,apache-2.0", 0.9)
    assert results[0].detections[0][:2] == (3, 7)
    assert (results[-2].labels, results[-2].score) == ("mit", 0.0)


def test_priority_overrides_length_and_rule_order_breaks_ties(documents):
    rules = [
        *parse_rules("long a b c d\nfirst x y\nsecond x y\ncrossing y z", 1, 0.5),
        *parse_rules("urgent b c", 2, 0.5),
    ]
    [row] = scan_licenses(documents([(1, "a b c d x y z")]), rules).collect()
    assert row.labels == "crossing,first,urgent"


def test_every_rule_compiles_has_keyword_and_is_within_word_limit():
    assert len(RULES) > 200
    for rule in RULES:
        re.compile(rule.pattern)
        assert rule.keywords()
        assert rule.pattern.count(" ") < MAX_RULE_WORDS


def test_rule_without_keyword_raises():
    with pytest.raises(ValueError, match="keyword"):
        parse_rules("any .* license", 1, 0.5)[0].keywords()


def test_scan_plan_has_no_python_udf_or_shuffle(odd_documents, documents):
    assert not re.search(
        "Python|Exchange", get_physical_plan(scan_licenses(odd_documents))
    )
    assert scan_licenses(documents([])).collect() == []


def test_scan_runs_from_cli(documents, tmp_path, out):
    documents([(1, "MIT License")]).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        ["license_scan", "--data", str(tmp_path), "--out", str(out)],
        get_module_jobs(jobs),
    )
    assert [row["labels"] for row in stored_rows(out / "license_scan")] == ["mit"]
