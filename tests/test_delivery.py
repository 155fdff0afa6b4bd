"""Tests that every recipient gets the full client report, regardless of its size or name length.

All addresses are synthetic.
"""

import email
import email.policy
import io
from datetime import date
from pathlib import Path

import pytest

from pricewatch.plans.notices.messages import notice_message_export
from pricewatch.plans.reports.daily import (
    daily_violation_summary,
    restricted_client_reports,
)
from pricewatch.plans.reports.daily_run import daily_compliance_run
from pricewatch.plans.reports.streaks import violation_streak_report
from pricewatch.plans.reports.workbooks import client_workbook_export
from pricewatch.settings import ProductMarks
from pricewatch.sinks.reports import ROWS_PER_FILE
from tests.support import (
    list_data_files,
    march_date,
    collect_sorted_rows,
    sighting,
    state_row,
    stored_rows,
    read_text_rows,
)
from tests.test_workbooks import Workbook


def make_client_tables(tables, listing_counts):
    """Write tables with the given number of restricted listings and one recipient per client."""
    listing_clients = [
        client for client, count in listing_counts.items() for _ in range(count)
    ]
    overrides = {"product": "(RESTRITOS) Drill"}
    snapshots = [
        sighting(
            14, listing_id=f"{n:06}", product_code=f"P{n}", seller_group=f"{client}-Rui"
        )
        | overrides
        for n, client in enumerate(listing_clients)
    ]
    return tables(
        listing_snapshots=snapshots,
        restricted_snapshots=snapshots,
        restricted_state=[state_row(row["listing_id"]) for row in snapshots],
        notice_recipients=[
            {"address": f"r{n}@example.com", "attachment_path": f"out/{client}.xlsx"}
            for n, client in enumerate(listing_counts)
        ],
    )


def read_product_codes(file):
    return [row[0] for row in Workbook(file).rows if row[0].startswith("P")]


def test_report_over_row_limit_is_written_as_one_report_by_multiple_tasks(
    spark, tables, out
):
    row_count = ROWS_PER_FILE + 10
    restricted_client_reports(
        spark, make_client_tables(tables, {"Big": row_count}), str(out)
    )

    (entry,) = stored_rows(out / "client_reports" / "run_date=2025-03-14" / "manifest")
    labels = [row[0] for row in read_text_rows(entry["path"])]
    assert entry["row_count"] == row_count
    assert labels[0] == "Restricted products - 14/03/2025"
    assert labels[6:] == [*(f"P{n}" for n in range(row_count)), ""]
    assert len(list_data_files(entry["path"])) == 8


def test_daily_outbox_covers_all_recipients_and_report_parts(spark, tables, out):
    data_dir = make_client_tables(tables, {"Big": 23, "x" * 231: 1, "Tab\tbed": 1})
    overview_df = daily_compliance_run(
        spark, data_dir, str(out), march_date(14), rows_per_file=2
    )

    notices = sorted(stored_rows(out / "outbox"), key=lambda notice: notice["address"])
    assert len(notices) == overview_df.groupBy().sum("recipient_count").first()[0] == 3
    assert [file.parent.name for file in list_data_files(out / "outbox")] == [
        "status=ready"
    ]
    attachments = [
        Path(path) for notice in notices for path in notice["attachment_paths"]
    ]
    assert [code for file in attachments for code in read_product_codes(file)] == [
        f"P{n}" for n in range(25)
    ]


@pytest.mark.parametrize("from_folder", [False, True])
def test_large_report_is_split_into_numbered_messages(spark, tables, out, from_folder):
    data_dir = make_client_tables(tables, {"Big": 5})
    folder = None
    if from_folder:
        client_workbook_export(spark, data_dir, str(out), rows_per_file=2)
        folder = str(next(out.rglob("*.xlsx")).parent)
    messages_df = notice_message_export(
        spark, data_dir, attachment_folder=folder, rows_per_file=2
    )

    subjects, codes = [], []
    for _, text in collect_sorted_rows(messages_df, "part", "message"):
        message = email.message_from_string(text, policy=email.policy.default)
        (attachment,) = message.iter_attachments()
        subjects.append(message["Subject"])
        codes += read_product_codes(io.BytesIO(attachment.get_content()))
    assert subjects == [
        f"Restricted products (14/03/2025) [{n} of 3]" for n in (1, 2, 3)
    ]
    assert codes == [f"P{n}" for n in range(5)]


def test_manifest_counts_urls_over_hyperlink_length_limit(spark, tables):
    urls = [None, " ", "https://" + "x" * 2071, "x" * 2072]
    rows = [sighting(14, url=url) for url in urls]
    data_dir = tables(restricted_snapshots=rows, restricted_state=[state_row()])
    assert collect_sorted_rows(
        client_workbook_export(spark, data_dir), "row_count", "unlinked_rows"
    ) == [(4, 1)]


def test_title_product_prefixes_and_run_date_are_configurable(spark, tables, out):
    products = {"L1": "[no] Drill", "L2": "[off] Iron", "L3": "(RESTRITOS) Saw"}
    rows = [
        sighting(14, listing_id=listing_id, product=product)
        for listing_id, product in products.items()
    ]
    data_dir = tables(
        listing_snapshots=rows, violation_state=list(map(state_row, products))
    )
    options = {"title": "Preços", "marks": ProductMarks("[no]", "[off]")}

    assert collect_sorted_rows(
        daily_violation_summary(spark, data_dir, **options), "listing_id"
    ) == [("L3",)]
    streaks_df = violation_streak_report(
        spark, data_dir, str(out), as_of=None, **options
    )
    assert collect_sorted_rows(streaks_df, "listing_id", "category") == [
        ("L1", "restricted"),
        ("L3", "monitored"),
    ]
    for row in stored_rows(out):
        assert abs((row["run_date"] - date.today()).days) <= 1
        assert row["title"] == f"Preços - {row['run_date']:%d/%m/%Y}"
