"""Tests for each analysis job using small inputs and hand-calculated expected results.

The cases cover tie-breaking, null handling and date boundaries. Unless overridden, a snapshot row
has listing L1, price 90, suggested price 100, seller Shop and seller group Client-Rep.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from pricewatch.catalog import discover_jobs
from tests.support import assert_same_rows, march_date, numbered, sighting, state_row

JOBS = discover_jobs()
MARCH, FEBRUARY = march_date(1), date(2025, 2, 1)
RESTRICTED_PRODUCT = "(RESTRITOS) Drill"


@pytest.fixture
def check(spark, tables):
    def assert_job_output(job_name, expected, **input_tables):
        assert_same_rows(JOBS[job_name](spark, tables(**input_tables)), expected)

    return assert_job_output


def seen(listing_id, day, price=90, **overrides):
    return sighting(day, price, listing_id=listing_id, **overrides)


def notice(day, client="Client", outcome="sent"):
    sent_at = datetime(2025, 3, day, 23, 59)
    return dict(
        notice_id=day, address="a", client=client, sent_at=sent_at, outcome=outcome
    )


def make_ledger_entry(day, batch_ref, debit, credit, account="1.1 Caixa", unit="COM"):
    return (
        f"{day}/2025 Venda {batch_ref} APB MTZ {unit} {debit},00 {credit},00 {account}"
    )


def make_price_version(product_code, valid_from, price, restricted=None):
    price = None if price is None else Decimal(price)
    return dict(
        product_code=product_code,
        valid_from=valid_from,
        list_price=price,
        is_restricted=restricted,
    )


def cells(file_name, text_by_row):
    return [
        dict(file_name=file_name, row_no=n, cell_text=text)
        for n, text in text_by_row.items()
    ]


def test_restricted_state_counts_all_snapshots_through_run_date(check):
    rows = [sighting(2, 120), sighting(14), sighting(14), sighting(15), seen(None, 3)]
    check(
        "restricted_state_rebuild",
        [("L1", march_date(2), march_date(14), 3)],
        restricted_snapshots=rows,
    )


def test_severity_count_resets_on_day_with_compliant_and_violating_snapshots(check):
    rows = [
        sighting(1),
        sighting(4),
        sighting(4),
        sighting(5, 100),
        sighting(5),
        sighting(9),
    ]
    expected = [
        ("L1", march_date(1), march_date(1), 1, "low"),
        ("L1", march_date(4), march_date(1), 3, "high"),
        ("L1", march_date(5), march_date(5), 1, "low"),
        ("L1", march_date(9), march_date(5), 2, "medium"),
    ]
    check("daily_severity_backfill", expected, listing_snapshots=rows)


def test_daily_trace_returns_first_exclusion_reason(check):
    rows = [
        seen("L1", 14, 120),
        seen("L2", 14, seller_group="Solo"),
        seen("L3", 14, seller_group="Solo"),
        seen("L4", 14, product=RESTRICTED_PRODUCT),
        seen("L1", 13),
    ]
    expected = [
        ("summary", "L1", "Shop", "Client", "Rep", 0, 2, "reported"),
        ("summary", "L2", "Shop", None, None, 1, 1, "unassigned"),
        ("summary", "L3", "Shop", None, None, 1, 0, "not_in_state"),
        ("summary", "L4", "Shop", "Client", "Rep", 1, 0, "other_product"),
    ]
    state = [state_row("L1"), state_row("L1"), state_row("L2")]
    check("daily_report_trace", expected, listing_snapshots=rows, violation_state=state)


def test_second_notice_tracks_listing_across_owner_change(check):
    rows = [
        seen("L1", 1, seller_group=" Client -Rep"),
        seen("L2", 1, 120, product=RESTRICTED_PRODUCT),
        seen("L3", 1, seller_group="Client"),
        seen("L1", 3, seller_group="Other-Rep"),
        seen("L2", 4),
        seen("L3", 3),
    ]
    notices = [notice(1), notice(1), notice(3, outcome="failed")]
    expected = [("Client", march_date(1), march_date(3), 2, 1)]
    check(
        "second_notice_escalation", expected, listing_snapshots=rows, notice_log=notices
    )


def test_cure_rate_excludes_unobserved_listings(check):
    rows = [
        seen("L1", 1),
        seen("L1", 3, 100),
        seen("L2", 1),
        seen("L2", 3),
        seen("L3", 1),
    ]
    expected = [(MARCH, True, 3, 1, 1, 1, 0.5), (MARCH, False, 1, 0, 0, 1, None)]
    check("notice_cure_rates", expected, listing_snapshots=rows, notice_log=[notice(1)])


def test_notice_after_deadline_suspends_client_until_next_compliant_day(check):
    rows = [
        *map(sighting, (1, 2, 3, 4, 8, 10, 12)),
        *(sighting(day, 100) for day in (3, 7, 9, 15)),
    ]
    expected = [
        ("Client", 1, march_date(2), 3, march_date(4), march_date(7), 3),
        ("Client", 2, march_date(8), 1, None, march_date(9), 0),
        ("Client", 3, march_date(10), 2, march_date(12), None, 2),
    ]
    notices = list(map(notice, (2, 3, 4, 4, 5, 7, 8, 10, 12)))
    check(
        "client_suspension_register",
        expected,
        listing_snapshots=rows,
        notice_log=notices,
    )


def test_manifest_scan_parses_banners_only_from_expected_rows(check):
    rows = cells(
        "a.b.xlsx", {4: "Representante: Rui ", 5: "Cliente: X Cliente: Ana", 7: None}
    )
    rows += cells("moved", {4: "representante: Rui", 6: "Cliente: Ana"})
    expected = [("a.b.xlsx", "a.b", "Ana", "Rui", 1), ("moved", "moved", None, None, 0)]
    check("report_manifest_scan", expected, report_cells=rows)


def test_report_with_file_name_case_mismatch_is_unclaimed(check):
    reports = (
        cells("A.xlsx", {7: "x"})
        + cells("B.xlsx", {7: "x"})
        + cells("C.xlsx", {6: "x"})
    )
    paths = {"a": "out\\A.xlsx", "z": "out/b.xlsx", "y": "B.XLSX", "n": None}
    recipients = [
        {"address": address, "attachment_path": path} for address, path in paths.items()
    ]
    expected = [("B.xlsx", 1, 2, "y"), ("C.xlsx", 0, 0, None)]
    check(
        "unclaimed_reports",
        expected,
        report_cells=reports,
        notice_recipients=recipients,
    )


def test_trial_balance_groups_invalid_dates_under_null_month(check):
    lines = [
        make_ledger_entry("01/03", "1/1/1", 10, 0),
        make_ledger_entry("31/03", "1/1/2", -3, 7, "2.1 Bancos"),
        make_ledger_entry("31/02", "1/2/1", 5, 0),
    ]
    march_totals = (2, 1, 13, 7, 6)
    undated_totals = (1, 0, 5, 0, 5)
    expected = [
        ("account", MARCH, "MTZ", "COM", "1.1", 1, 0, 10, 0, 10),
        ("account", MARCH, "MTZ", "COM", "2.1", 1, 1, 3, 7, -4),
        ("unit", MARCH, "MTZ", "COM", None, *march_totals),
        ("establishment", MARCH, "MTZ", None, None, *march_totals),
        ("month", MARCH, None, None, None, *march_totals),
        ("account", None, "MTZ", "COM", "1.1", *undated_totals),
        ("unit", None, "MTZ", "COM", None, *undated_totals),
        ("establishment", None, "MTZ", None, None, *undated_totals),
        ("month", None, None, None, None, *undated_totals),
    ]
    check("ledger_trial_balance", expected, ledger_lines=numbered(lines))


def test_running_balance_orders_backdated_entries_by_date(check):
    file_a_lines = [
        make_ledger_entry("05/03", "1/1/1", 10, 0),
        make_ledger_entry("01/03", "1/2/1", 0, 4),
    ]
    file_b_lines = [
        make_ledger_entry("05/03", "2/1/1", 1, 0),
        make_ledger_entry("02/03", "2/2/1", -50, 0),
    ]
    expected = [
        ("a.txt", 2, "MTZ", "1.1", march_date(1), -4, -4),
        ("B.txt", 1, "MTZ", "1.1", march_date(5), 1, -3),
        ("a.txt", 1, "MTZ", "1.1", march_date(5), 10, 7),
    ]
    lines = numbered(file_a_lines) + numbered(file_b_lines, "B.txt")
    check("ledger_running_balance", expected, ledger_lines=lines)


def test_credit_clears_oldest_matching_debit_even_if_credit_is_earlier(check):
    lines = [
        make_ledger_entry("01/03", "1/1/1", 0, 10),
        make_ledger_entry("09/03", "1/2/1", 12, 2),
        make_ledger_entry("03/03", "1/3/1", 10, 0),
        make_ledger_entry("14/03", "1/4/1", 0, 11),
        make_ledger_entry("15/03", "1/5/1", 0, 10),
        make_ledger_entry("04/03", "1/6/1", 5, 5),
    ]
    expected = [
        ("a.txt", 2, "MTZ", "COM", "1.1", "debit", 10, march_date(9), 5),
        ("a.txt", 4, "MTZ", "COM", "1.1", "credit", 11, march_date(14), 0),
    ]
    check("ledger_open_items", expected, ledger_lines=numbered(lines))


def test_flags_postings_with_unbalanced_totals_or_duplicate_sequence_numbers(check):
    entries = [
        ("1/1/2", 5, 0),
        ("1/1/01", 0, 5),
        ("1/2/1", 5, 0),
        ("1/3/2", 5, 0),
        ("1/3/2", 0, 5),
    ]
    lines = numbered(make_ledger_entry("01/03", *fields) for fields in entries)
    expected = [
        ("a.txt", "1/2", 3, 1, 5, 0, True, False),
        ("a.txt", "1/3", 4, 2, 5, 5, False, True),
    ]
    check("ledger_unbalanced_postings", expected, ledger_lines=lines)


def test_duplicate_detection_ignores_batch_ref_and_account_name(check):
    lines = numbered(
        [
            make_ledger_entry("01/03", "1/1/1", 5, 0),
            make_ledger_entry("01/03", "1/1/1", 5, 0, unit="ADM"),
        ]
    )
    lines += numbered(
        ["", make_ledger_entry("01/03", "9/9/9", 5, 0, "1.1 Outro")], "B.txt"
    )
    expected = [("a.txt", 1, "1/1/1", 5, 0, "B.txt", 2, 2)]
    check("ledger_duplicate_entries", expected, ledger_lines=lines)


def test_record_continues_across_page_header_and_line_number_gap(check):
    lines = numbered(["Saldo", make_ledger_entry("01/03", "1/1/1", 5, 0), "ACME", " "])
    lines.append(
        {"file_name": "a.txt", "line_no": 90_000, "line": " 02/03/2025 indented"}
    )
    roles = [
        (1, "preamble", None),
        (2, "opens", 2),
        (3, "noise", None),
        (4, "noise", None),
    ]
    expected = [("a.txt", *role) for role in [*roles, (90_000, "continues", 2)]]
    check("ledger_line_trace", expected, ledger_lines=lines)


def test_online_period_splits_when_gap_exceeds_three_days(check):
    rows = [
        sighting(4),
        sighting(4, 100),
        sighting(7, 100, product=RESTRICTED_PRODUCT),
        sighting(11),
    ]
    expected = [
        ("L1", march_date(4), march_date(7), 2, 1, 1, False),
        ("L1", march_date(11), march_date(11), 1, 1, 0, True),
        ("L2", march_date(10), march_date(10), 1, 1, 0, False),
    ]
    check("listing_online_spells", expected, listing_snapshots=[*rows, seen("L2", 10)])


def test_episode_ends_only_on_day_without_violations(check):
    rows = [
        sighting(1),
        sighting(5, 80),
        sighting(5, 100),
        sighting(6, 100),
        sighting(9),
    ]
    expected = [
        ("L1", 1, march_date(1), march_date(5), 2, 80, march_date(6), None),
        ("L1", 2, march_date(9), march_date(9), 1, 90, None, 3),
    ]
    check("violation_episodes", expected, listing_snapshots=rows)


def test_time_to_cure_curve_censors_uncured_episodes(check):
    final_snapshots = [seen("B", 3, 100), seen("C", 3), seen("D", 6, 100)]
    expected = [(0, 4, 0, 1, 1.0), (2, 3, 1, 1, 2 / 3), (5, 1, 1, 0, 0.0)]
    rows = [seen(listing_id, 1) for listing_id in "ABCD"] + final_snapshots
    check("time_to_cure_curve", expected, listing_snapshots=rows)


def test_status_transitions_skip_days_without_feed_data(check):
    rows = [
        seen("A", 1),
        seen("A", 1, 100),
        seen("A", 4, 100),
        seen("B", 1, 100),
        seen("C", 4),
    ]
    transitions = [
        ("violating", "compliant"),
        ("compliant", "absent"),
        ("absent", "violating"),
    ]
    expected = [
        (march_date(4), march_date(1), *transition, 1) for transition in transitions
    ]
    check("daily_status_transitions", expected, listing_snapshots=rows)


def test_relisting_matches_predecessor_within_three_days_and_breaks_ties_by_lowest_id(
    check,
):
    rows = [seen("Z", 1), seen("B", 2), seen("A", 2), seen("C", 5), seen("D", 9)]
    chains = [
        ("Z", None, "Z", 0),
        ("A", "Z", "Z", 1),
        ("B", "Z", "Z", 1),
        ("C", "A", "Z", 2),
    ]
    expected = [
        (listing_id, "Shop", "P1", *chain, march_date(1))
        for listing_id, *chain in chains
    ]
    expected.append(("D", "Shop", "P1", None, "D", 0, march_date(9)))
    check("relisting_chains", expected, listing_snapshots=rows)


def test_daily_quote_uses_lowest_price_then_highest_suggested_price(check):
    rows = [
        sighting(1, 100),
        sighting(2, 100),
        sighting(3, 95),
        sighting(3, 90, suggested_price=80),
        sighting(3, 90),
        sighting(4, None),
        sighting(9, 90, suggested_price=90),
    ]
    expected = [
        ("L1", march_date(3), march_date(2), 100, 90, 100, 100, "seller", "fell_below"),
        ("L1", march_date(9), march_date(3), 90, 90, 100, 90, "list", "recovered"),
    ]
    check("price_change_events", expected, listing_snapshots=rows)


def test_price_spread_uses_lowest_positive_price_per_listing(check):
    rows = [
        seen("A", 1, 10, seller=None),
        seen("A", 1, 500),
        seen("B", 1, 10, seller="b"),
        seen("C", 1, 25),
        seen("D", 1, 40),
        seen("E", 1, 0, seller="a"),
    ]
    expected = [("P1", march_date(1), 4, 2, 10, 17.5, 40, "b")]
    check("product_price_spread", expected, listing_snapshots=rows)


def test_outliers_differ_from_lower_median_by_more_than_factor_of_three(check):
    prices = {"A": "9.99", "B": 10, "C": 30, "D": 60, "E": 90, "F": "90.01"}
    rows = [seen(listing_id, 1, price) for listing_id, price in prices.items()]
    rows += [seen("B", 2, 1), seen("C", 2, 500)]
    expected = [("A", 1, 1, march_date(1), False), ("F", 1, 1, march_date(1), True)]
    excluded = [{"listing_id": "F"}, {"listing_id": "A "}]
    check(
        "price_outlier_listings",
        expected,
        listing_snapshots=rows,
        excluded_listings=excluded,
    )


def test_price_trend_requires_two_days_and_is_evaluated_at_run_date(check):
    rows = [sighting(4, 110), sighting(4, 90), sighting(9, 90), sighting(10, 0)]
    rows += [sighting(1, product_code="P2")] * 2
    check("product_price_trend", [("P1", 3, 2, -0.02, 0.8)], listing_snapshots=rows)


def test_price_version_applies_from_start_date_and_highest_price_breaks_ties(check):
    versions = [
        make_price_version("P1", march_date(2), price) for price in (None, 80, 100)
    ]
    rows = [
        sighting(1),
        sighting(2),
        *[sighting(3, suggested_price=None, product=RESTRICTED_PRODUCT)] * 2,
    ]
    expected = [
        ("P1", march_date(1), "no_version", 1, 1, None, None),
        ("P1", march_date(3), "wrong_mark", 2, 1, march_date(2), 100),
        ("P1", march_date(3), "wrong_price", 2, 1, march_date(2), 100),
    ]
    check(
        "suggested_price_audit", expected, listing_snapshots=rows, price_list=versions
    )


def test_price_list_impact_includes_only_offers_with_status_change(check):
    april = date(2025, 4, 1)
    versions = [
        make_price_version("P1", march_date(14), 90),
        make_price_version("P1", april, 95),
    ]
    versions.append(make_price_version("P2", april, 5, restricted=True))
    rows = [
        seen("A", 14),
        seen("A", 14, 99),
        seen("B", 14, 95),
        seen("C", 14, product_code="P2"),
    ]
    expected = [
        ("A", "P1", 90, 90, 95, "ok", "below"),
        ("C", "P2", 90, None, 5, "unlisted", "restricted"),
    ]
    check("price_list_impact", expected, listing_snapshots=rows, price_list=versions)


SPELLING_VARIANT_ROWS = [
    sighting(1, seller_group=group)
    for group in ("Ana-Rui", " Ana -Rui", "ANÁ- Rui", "Anna-Ruy", "Hanna", "?!-?", None)
]


def test_normalized_client_names_match_within_edit_distance_one(check):
    expected = [
        ("ANÁ", "Ana", 0, 1, 2),
        ("ANÁ", "Anna", 1, 1, 1),
        ("Ana", "Anna", 1, 2, 1),
        ("Anna", "Hanna", 1, 1, 1),
    ]
    check("client_name_near_matches", expected, listing_snapshots=SPELLING_VARIANT_ROWS)


def test_representative_name_with_extra_whitespace_is_distinct_variant(check):
    expected = [
        (" Rui", "Rui", 0, 1, 2),
        (" Rui", "Ruy", 1, 1, 1),
        ("Rui", "Ruy", 1, 2, 1),
    ]
    check(
        "representative_name_near_matches",
        expected,
        listing_snapshots=SPELLING_VARIANT_ROWS,
    )


def test_consolidation_maps_transitive_matches_to_most_frequent_name_and_keeps_whitespace(
    spark, tables, out
):
    consolidate = JOBS["owner_name_consolidation"]
    mapping_df = consolidate(
        spark, tables(listing_snapshots=SPELLING_VARIANT_ROWS), str(out)
    )
    client_counts = {"Ana": 2, "ANÁ": 1, "Anna": 1, "Hanna": 1}
    expected = [
        ("client", name, row_count, "Ana", 4, 5)
        for name, row_count in client_counts.items()
    ]
    expected += [
        ("representative", *variant, "Rui", 2, 4)
        for variant in [("Rui", 3), ("Ruy", 1)]
    ]
    assert_same_rows(mapping_df, expected)

    expected_groups = [
        "Ana-Rui",
        " Ana -Rui",
        "Ana- Rui",
        "Ana-Rui",
        "Ana",
        "?!-?",
        None,
    ]
    history_df = spark.read.parquet(
        str(out / "consolidated" / "listing_snapshots.parquet")
    )
    assert_same_rows(
        history_df.select("seller_group"), [(group,) for group in expected_groups]
    )
    assert (
        consolidate(spark, str(out / "consolidated"))
        .filter("name != canonical_name")
        .isEmpty()
    )


def test_sellers_are_linked_by_shared_clients_not_by_name_collisions(check):
    seller_groups = [
        ("b", "X-R"),
        ("c", " X"),
        ("c", "Y-R"),
        ("d", "Y-Q"),
        ("X", "-R"),
        ("a", " -R"),
    ]
    rows = [
        sighting(1, seller=seller, seller_group=group)
        for seller, group in seller_groups
    ]
    expected = [
        *((seller, "b", 3, 2) for seller in "bcd"),
        ("X", "X", 1, 0),
        ("a", "a", 1, 0),
    ]
    check("seller_client_networks", expected, listing_snapshots=rows)


def test_reverting_to_previous_owner_starts_new_period(check):
    owners = [(1, "A-R"), (2, None), (3, "A-R"), (4, "A-R"), (4, "B"), (8, "A-R")]
    expected = [
        ("Shop", 1, march_date(1), march_date(4), "A-R", "A", "R"),
        ("Shop", 2, march_date(4), march_date(8), "B", "B", None),
        ("Shop", 3, march_date(8), None, "A-R", "A", "R"),
    ]
    rows = [sighting(day, seller_group=group) for day, group in owners]
    check("seller_ownership_history", expected, listing_snapshots=rows)


def test_unassigned_backlog_includes_latest_valid_seller_group(check):
    rows = [
        sighting(1, seller_group=None),
        seen(None, 5, seller_group="Solo"),
        sighting(3, 100, seller_group="A-R"),
        sighting(3, 100, seller_group="B-"),
        sighting(2, seller=None, seller_group=None),
        sighting(2, seller=None),
    ]
    expected = [
        ("Shop", 2, 1, march_date(1), march_date(5), "B-"),
        (None, 1, 1, march_date(2), march_date(2), None),
    ]
    check("unassigned_seller_backlog", expected, listing_snapshots=rows)


def test_rollup_attributes_rows_to_owner_as_of_snapshot_date(check):
    rows = [
        sighting(1, 70, seller_group=None),
        sighting(2, 100),
        sighting(3, seller_group=None),
    ]
    unassigned_metrics = (1, 1, 1, 30, 1.0)
    assigned_metrics = (2, 1, 1, 10, 0.5)
    expected = [
        ("client", MARCH, None, None, *unassigned_metrics),
        ("client", MARCH, "Rep", "Client", *assigned_metrics),
        ("representative", MARCH, None, None, *unassigned_metrics),
        ("representative", MARCH, "Rep", None, *assigned_metrics),
        ("month", MARCH, None, None, 3, 2, 1, 40, 2 / 3),
    ]
    check("compliance_rollup", expected, listing_snapshots=rows)


def test_rolling_window_includes_six_preceding_days(check):
    rows = [
        seen("A", 1),
        seen("B", 7, 100),
        seen("B", 8, 100),
        seen("C", 8, seller_group="Client"),
    ]
    windows = [(1, 1, 1, 1.0), (7, 2, 1, 0.5), (8, 1, 0, 0.0)]
    expected = [("Client", march_date(day), *metrics) for day, *metrics in windows]
    check("rolling_client_violation_rate", expected, listing_snapshots=rows)


def test_marketplace_violation_rate_counts_only_monitored_rows(check):
    rows = [
        sighting(1, url="HTTP://WWW.Shop.example:80/1", product=None),
        sighting(31, 100, url="shop.example?x", seller="Other"),
        sighting(2, product=RESTRICTED_PRODUCT),
        sighting("28/2/2025", url=None, product="(NÃO MONITORADO) Iron", seller=None),
    ]
    expected = [
        ("shop.example", MARCH, 1, 0, 2, 1, 2, 0.5),
        ("unknown", FEBRUARY, 0, 1, 0, 0, 0, None),
    ]
    check("marketplace_compliance", expected, listing_snapshots=rows)


def test_day_is_low_volume_only_below_half_of_trailing_median(check):
    listing_counts = {1: 8, 2: 4, 4: 1, 5: 2}
    rows = [
        seen(f"L{n}", day)
        for day, count in listing_counts.items()
        for n in range(count)
    ]
    expected = [
        (march_date(1), 8, None, "ok"),
        (march_date(2), 4, 8.0, "ok"),
        (march_date(3), 0, 6.0, "missing"),
        (march_date(4), 1, 4.0, "thin"),
        (march_date(5), 2, 2.5, "ok"),
    ]
    check("feed_outage_days", expected, listing_snapshots=rows * 2)


def test_quality_profile_counts_issues_per_day_and_groups_invalid_dates_under_null(
    check,
):
    rows = [
        *[sighting(1)] * 2,
        sighting("1/3/2025", 110, price_diff=-1, seller_group="Other-Rep"),
        seen(None, "2025-03-01", None, seller=None, seller_group=None),
        seen(None, "31/02/2025", None, seller=None, seller_group=None),
    ]
    expected = [
        (march_date(1), 3, 1, 0, 0, 0, 0, 1, 1, 1),
        (None, 2, 0, 2, 2, 2, 2, 0, 0, 0),
    ]
    check("snapshot_quality_profile", expected, listing_snapshots=rows)


def test_state_drift_audit_reports_first_matching_finding(check):
    rows = [*(seen(listing_id, 13) for listing_id in "ACDEF"), seen("F", 14)]
    state_values = [
        ("B", "13/03/2025", 1),
        ("C", "x", 1),
        ("C", "13/3/2025", None),
        ("D", None, 9),
    ]
    state = [
        state_row(*row)
        for row in [*state_values, ("E", "13/03/2025", 2), ("F", "13/03/2025", 1)]
    ]
    expected = [
        ("A", "missing", 0, None, None, march_date(13), 1),
        ("B", "stale", 1, march_date(13), 1, None, None),
        ("C", "repeated", 2, march_date(13), 1, march_date(13), 1),
        ("D", "wrong_start", 1, None, 9, march_date(13), 1),
        ("E", "wrong_days", 1, march_date(13), 2, march_date(13), 1),
    ]
    check("state_drift_audit", expected, listing_snapshots=rows, violation_state=state)


def test_reconciliation_compares_lowest_price_and_ignores_row_count_differences(check):
    main_rows = [
        sighting(day, price, product=RESTRICTED_PRODUCT)
        for day, price in [(1, 90), (2, None), (3, 90)]
    ]
    restricted_rows = [sighting(1), sighting(1, 95), sighting(2), sighting(4)]
    expected = [
        ("L1", march_date(2), "price_differs", 1, 1, None, 90),
        ("L1", march_date(3), "only_main", 1, 0, 90, None),
        ("L1", march_date(4), "only_restricted", 0, 1, None, 90),
    ]
    input_tables = {
        "listing_snapshots": [*main_rows, sighting(4)],
        "restricted_snapshots": restricted_rows,
    }
    check("restricted_feed_reconciliation", expected, **input_tables)
