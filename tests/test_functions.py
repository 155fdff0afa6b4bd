"""Unit tests for column functions using hand-picked values."""

import re
import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, split, struct

from pricewatch.functions.amounts import format_price_diff, parse_comma_decimal
from pricewatch.functions.dates import (
    day_first_variants,
    parse_day_first,
    run_date,
    week_start,
)
from pricewatch.functions.labels import client_from_label, client_slug
from pricewatch.functions.listings import marketplace, severity_band
from pricewatch.functions.notices import attachment_name, build_envelope, render_notice
from pricewatch.functions.owners import (
    default_representative,
    split_group_lenient,
    split_group_strict,
)
from pricewatch.functions.text import fold_name, is_blank, stripped


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def check_cases(column_fn, cases, value_type="string"):
        result = column_fn("value")
        column = struct(*result.values()) if isinstance(result, dict) else result
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {value_type}"
        )
        assert dict(input_df.select("value", column).collect()) == cases

    return check_cases


def test_parse_day_first_accepts_only_valid_dates_in_exact_format(check):
    invalid_dates = [
        "2025-03-14",
        "14/03/2025 10:00",
        " 1/3/2025",
        "1/3/2025\n",
        "29/02/2025",
    ]
    invalid_dates += [
        "1/3/25",
        "001/3/2025",
        "0/3/2025",
        "1/13/2025",
        "1/1/0000",
        "١/3/2025",
        "",
        None,
    ]
    valid_dates = {"1/3/2025": date(2025, 3, 1), "29/02/2024": date(2024, 2, 29)}
    check(parse_day_first, dict.fromkeys(invalid_dates) | valid_dates)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.dates(min_value=date(1600, 1, 1)), min_size=1, max_size=40))
def test_day_first_variants_round_trip(check, days):
    check(
        parse_day_first, {text: day for day in days for text in day_first_variants(day)}
    )


def test_day_first_variants_returns_up_to_four_formats():
    assert day_first_variants(date(2025, 3, 4)) == [
        "04/03/2025",
        "04/3/2025",
        "4/03/2025",
        "4/3/2025",
    ]
    assert day_first_variants(date(2024, 11, 15)) == ["15/11/2024"]


def test_weeks_start_on_monday(check):
    monday = date(2025, 3, 10)
    check(week_start, {monday: monday, date(2025, 3, 16): monday}, "date")


def test_explicit_run_date_overrides_today():
    assert run_date(date(2025, 3, 14)) == date(2025, 3, 14)
    assert abs((run_date() - date.today()).days) <= 1


def test_stripping_handles_unicode_whitespace(check):
    check(
        stripped,
        {"\t a b\xa0\x85\n": "a b", "a\nb ": "a\nb", " ": "", "\x1ca": "\x1ca"},
    )
    check(stripped, {"a": "a", None: None})
    check(is_blank, {None: True, "": True, "\xa0\t": True, " a": False})


def test_fold_name_matches_unicode_decomposition(check):
    def reference_fold(text):
        return re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", text).lower())

    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c)[0] != "C"
    ]
    texts = [
        "".join(characters[start : start + 2000])
        for start in range(0, len(characters), 2000)
    ]
    check(fold_name, {text: reference_fold(text) for text in texts})


def test_format_price_diff_keeps_at_least_one_decimal_place(check):
    cases = {
        "-10": "-10.0",
        "-10.5": "-10.5",
        "-10.554": "-10.55",
        "-2.675": "-2.68",
        "-0.004": "0.0",
    }
    cases = {Decimal(number): text for number, text in cases.items()}
    check(format_price_diff, cases | {None: None}, "decimal(18,6)")


def test_parses_amounts_with_decimal_comma(check):
    cases = {
        "1.234,56": "1234.56",
        "15,9": "15.9",
        "3,": "3",
        "2,675": "2.68",
        "9" * 17: "0",
    }
    check(
        parse_comma_decimal, {text: Decimal(number) for text, number in cases.items()}
    )


def test_lenient_and_strict_splits_differ_only_without_hyphen(check):
    common_cases = {
        "Loja - Ana-Sul": ("Loja ", " Ana-Sul"),
        "Loja-": ("Loja", ""),
        None: (None, None),
    }
    check(split_group_lenient, common_cases | {"Loja": ("Loja", None)})
    check(split_group_strict, common_cases | {"Loja": (None, None)})


def test_representative_defaults_only_when_null_or_empty(check):
    check(default_representative, {"": "Desconhecido", None: "Desconhecido", " ": " "})


def test_severity_band_depends_on_violation_duration(check):
    bands = {1: ("low", "e2f2d3"), 2: ("medium", "fcd4b4"), 3: ("high", "FF7E7E")}
    check(
        severity_band,
        bands | {40: bands[3], 0: (None, None), None: (None, None)},
        "bigint",
    )


def test_client_slug_replaces_slashes_and_spaces(check):
    check(client_slug, {" Loja S/A ": "Loja_S_A"})


def test_client_from_label_extracts_text_after_last_marker(check):
    cases = {
        "Cliente: A ": "A",
        "Cliente: Cliente:B": "B",
        "CLIENTE: A": None,
        "Cliente: ": None,
    }
    check(client_from_label, cases)


def test_attachment_name_handles_posix_and_windows_paths(check):
    check(
        attachment_name,
        {"a\\b/c.xlsx": "c.xlsx", "a/b\\c": "c", "c": "c", "a\\": None, "": None},
    )


def test_render_notice_html_escapes_client_name(check):
    subject = "Notice (04/03/2025)"
    check(
        lambda client: render_notice("<p>{0}</p>", "Notice", client, date(2025, 3, 4)),
        {"C&D <$1>": (subject, "<p>C&amp;D &lt;$1&gt;</p>"), None: (subject, None)},
    )


def test_build_envelope_drops_blank_cc_addresses(check):
    check(
        lambda cc: build_envelope(lit("to"), split(cc, ";")),
        {"b; ;;a;b": ("b, a, b", ["to", "b", "a", "b"]), None: ("", ["to"])},
    )


def test_marketplace_extracts_normalized_hostname(check):
    cases = {"HTTPS://WWW.A.example:1/x": "a.example", "b.example?q": "b.example"}
    check(marketplace, cases | {"https://": "unknown", None: "unknown"})
