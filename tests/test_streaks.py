"""Tests for violation streak and seller ownership rules, using hand-computed expected results."""

from datetime import date

from pricewatch.plans.history.maintenance import seller_group_restatement
from pricewatch.plans.reports.streaks import violation_streak_report
from pricewatch.plans.reports.traces import streak_report_trace
from pricewatch.plans.sellers.owners import seller_group_fill
from tests.support import march_date, collect_sorted_rows, sighting

# One listing per case: its snapshots and expected streaks as (first date, last date, row count).
STREAK_CASES = {
    "an equal price ends a streak": (
        [sighting(1), sighting(2), sighting(3, 100), sighting(4)],
        [(march_date(1), march_date(2), 2), (march_date(4), march_date(4), 1)],
    ),
    "days follow the calendar, not the text": (
        [sighting("27/02/2025", 100), sighting("28/02/2025"), sighting("1/3/2025")],
        [(date(2025, 2, 28), march_date(1), 2)],
    ),
    "missing days end nothing": (
        [sighting(1), sighting(10)],
        [(march_date(1), march_date(10), 2)],
    ),
    "a repeated row counts twice": (
        [sighting(1), sighting(1)],
        [(march_date(1), march_date(1), 2)],
    ),
    "each price has its own row": (
        [sighting(1), sighting(2, 80), sighting(3)],
        [(march_date(1), march_date(3), 2), (march_date(2), march_date(2), 1)],
    ),
    "a compliant row restarts its whole day": (
        [sighting(1), sighting(2), sighting(2, 100)],
        [(march_date(1), march_date(1), 1), (march_date(2), march_date(2), 1)],
    ),
    "a missing price ends a streak": (
        [sighting(1), sighting(2, None), sighting(3)],
        [(march_date(1), march_date(1), 1), (march_date(3), march_date(3), 1)],
    ),
    "a missing difference neither counts nor ends": (
        [sighting(1), sighting(2, price_diff=None), sighting(3)],
        [(march_date(1), march_date(3), 2)],
    ),
    "an undated row is reported without dates": ([sighting("n/d")], [(None, None, 1)]),
}

# Each case is (seller, day, input group, expected as-of group, expected restated group).
OWNER_CASES = [
    ("S1", 1, None, None, None),
    ("S1", 2, "A-X", "A-X", "B-Y"),
    ("S1", 3, None, "A-X", None),
    ("S1", 4, "B-Y", "B-Y", "B-Y"),
    ("S2", 1, "C-X", "C-X", "C-X"),
    ("S2", 2, None, "C-X", None),
    ("S3", 1, "D-X", "E-X", "E-X"),
    ("S3", 1, "E-X", "E-X", "E-X"),
    (None, 1, "F-X", None, "F-X"),
]
OWNER_HISTORY = [
    sighting(day, listing_id=f"L{n}", seller=seller, seller_group=group)
    for n, (seller, day, group, _, _) in enumerate(OWNER_CASES)
]


def test_streak_rules(spark, tables):
    history = [
        row | {"listing_id": case}
        for case, (rows, _) in STREAK_CASES.items()
        for row in rows
    ]
    report_df = violation_streak_report(spark, tables(listing_snapshots=history))
    actual = collect_sorted_rows(
        report_df,
        "listing_id",
        "first_violation_date",
        "last_violation_date",
        "violation_days",
    )
    for case, (_, expected) in STREAK_CASES.items():
        assert [row[1:] for row in actual if row[0] == case] == expected, case


def test_owner_is_forward_filled_from_filtered_out_rows(spark, tables):
    history = [
        sighting(
            1,
            100,
            listing_id="bad",
            product="(NÃO MONITORADO) Iron",
            seller_group="A-X",
        ),
        sighting(2, seller_group=None),
    ]
    input_dir = tables(
        listing_snapshots=history, excluded_listings=[{"listing_id": "bad"}]
    )
    assert collect_sorted_rows(
        violation_streak_report(spark, input_dir), "client", "representative"
    ) == [("A", "X")]


def test_report_applies_product_categories_and_exclusions(spark, tables):
    products = [
        "(RESTRITOS) a",
        "(NÃO MONITORADO) a",
        "(restritos) a",
        None,
        "excluded",
    ]
    history = [sighting(1, listing_id=product, product=product) for product in products]
    excluded = [{"listing_id": "excluded"}, {"listing_id": None}]
    report_df = violation_streak_report(
        spark, tables(listing_snapshots=history, excluded_listings=excluded)
    )
    assert collect_sorted_rows(report_df, "listing_id", "category") == [
        (None, "monitored"),
        ("(RESTRITOS) a", "restricted"),
        ("(restritos) a", "monitored"),
    ]


def test_trace_counts_reconcile_with_report_totals(spark, messy_dir):
    report_totals_df = (
        violation_streak_report(spark, messy_dir)
        .groupBy("category")
        .sum("violation_days")
    )
    trace_counts_df = streak_report_trace(spark, messy_dir).groupBy("outcome").count()
    assert set(collect_sorted_rows(report_totals_df)) < set(
        collect_sorted_rows(trace_counts_df)
    )


def test_seller_groups_are_filled_as_of_snapshot_date(spark, tables):
    filled_df = seller_group_fill(spark, tables(listing_snapshots=OWNER_HISTORY))
    groups = [
        group
        for _, group in collect_sorted_rows(filled_df, "listing_id", "filled_group")
    ]
    assert groups == [case[3] for case in OWNER_CASES]


def test_restatement_uses_latest_group_and_is_idempotent(spark, tables):
    restated_df = seller_group_restatement(
        spark, tables(listing_snapshots=OWNER_HISTORY)
    )
    groups = [
        group
        for _, group in collect_sorted_rows(restated_df, "listing_id", "seller_group")
    ]
    assert groups == [case[4] for case in OWNER_CASES]

    restated_dir = tables(
        listing_snapshots=[row.asDict() for row in restated_df.collect()]
    )
    assert seller_group_restatement(spark, restated_dir).filter("restated").isEmpty()
