"""Tests for the files that report jobs write to the output directory."""

from datetime import date
from pathlib import Path

from pricewatch.operators.notices import Wording
from pricewatch.plans.notices.outbox import notice_outbox, notice_resend_queue
from pricewatch.plans.reports.daily import (
    daily_violation_summary,
    restricted_client_reports,
    summary_sheet_layout,
)
from pricewatch.plans.reports.streaks import (
    streak_sheet_export,
    violation_streak_report,
)
from tests.support import (
    list_data_files,
    march_date,
    collect_sorted_rows,
    sighting,
    state_row,
    stored_rows,
    read_text_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
CSV_HEADER = (
    "codigo,nome,link,vendedor,preço,psi,diferença,inicio irregular,dias irregular"
)


def product_owner_seller(row):
    """Return the streak report sort key: product, owner and seller, with nulls first."""
    owner_parts = [
        part for part in (row["client"], row["representative"]) if part is not None
    ]
    owner = "-".join(owner_parts) if owner_parts else None
    return [
        (value is not None, value) for value in (row["product"], owner, row["seller"])
    ]


def test_streak_reports_are_titled_and_sorted_across_files(
    spark, configured, messy_dir, out
):
    with configured(NO_COALESCE_CONF):
        violation_streak_report(spark, messy_dir, str(out), march_date(15))

    for category in ("monitored", "restricted"):
        partition_dir = out / "streak_report" / f"category={category}"
        rows = stored_rows(partition_dir)
        sort_keys = list(map(product_owner_seller, rows))
        assert len(list_data_files(partition_dir)) > 1
        assert sort_keys == sorted(sort_keys)
        assert {(r["title"], r["run_date"]) for r in rows} == {
            ("Price monitoring - 15/03/2025", march_date(15))
        }


def test_rerun_removes_stale_report_for_category_without_streaks(
    spark, tables, messy_dir, out
):
    monitored_only_dir = tables(listing_snapshots=[sighting(1)])
    for data_dir in (messy_dir, monitored_only_dir):
        violation_streak_report(spark, data_dir, str(out))
        streak_sheet_export(spark, data_dir, str(out))
    assert [file.parent.name for file in list_data_files(out)] == [
        "category=monitored"
    ] * 2


def test_streak_sheets_contain_all_columns_and_preserve_row_order(
    spark, configured, messy_dir, out
):
    with configured(NO_COALESCE_CONF):
        streak_sheet_export(spark, messy_dir, str(out))
    header, *rows = read_text_rows(out / "streak_sheets" / "category=monitored")
    row_numbers = [int(row[0]) for row in rows if row != header]
    assert len(header) == 1 + 13
    assert row_numbers == list(range(3, 3 + len(row_numbers)))


def test_summary_is_partitioned_by_run_date_and_sorted_by_section(
    spark, configured, messy_dir, empty_dir, out
):
    with configured(NO_COALESCE_CONF):
        for day in (13, 14):
            daily_violation_summary(spark, messy_dir, str(out), march_date(day))
    daily_violation_summary(spark, empty_dir, str(out), march_date(14))

    rows = stored_rows(out / "summary" / "run_date=2025-03-13")
    sections = [(row["representative"], row["client"]) for row in rows]
    assert sections == sorted(sections)
    assert {row["title"] for row in rows} == {"Price monitoring - 13/03/2025"}
    assert list_data_files(out / "summary" / "run_date=2025-03-14") == []


def test_summary_sheet_writes_one_line_per_row(spark, configured, tables, out):
    data_dir = tables(
        listing_snapshots=[
            sighting(14, listing_id="L2", seller_group="B-Rui", product_code="P2"),
            sighting(14, listing_id="L1", seller_group="B-Rui"),
            sighting(14, listing_id="L1", seller_group="C-Eva"),
        ],
        violation_state=[state_row("L1"), state_row("L2")],
    )
    with configured(NO_COALESCE_CONF):
        summary_sheet_layout(spark, data_dir, str(out))

    sheet = read_text_rows(out / "summary_sheet")
    assert [row[0] for row in sheet] == [
        *("Price monitoring - 14/03/2025", "", ""),
        *("Representante: Eva", "Cliente: C", "codigo", "P1", ""),
        *("Representante: Rui", "Cliente: B", "codigo", "P1", "P2", ""),
    ]
    assert ",".join(sheet[5]) == CSV_HEADER
    assert sheet[6][3:] == ["Shop", "90.00", "100.00", "-10.0", "12/03/2025", "2"]


def test_manifest_references_one_complete_report_per_client(spark, messy_dir, out):
    report_rows = restricted_client_reports(spark, messy_dir, str(out)).collect()
    manifest = stored_rows(out / "client_reports" / "run_date=2025-03-14" / "manifest")

    report_keys = sorted({row.report_key for row in report_rows})
    assert sorted(entry["report_key"] for entry in manifest) == report_keys
    for entry in manifest:
        client_rows = [
            row for row in report_rows if row.report_key == entry["report_key"]
        ]
        sections = sorted({(row.representative, row.client) for row in client_rows})
        labels = [row[0] for row in read_text_rows(Path(entry["path"]))]
        assert entry["row_count"] == len(client_rows)
        assert len(labels) == 3 + 4 * len(sections) + len(client_rows)
        assert labels[0] == "Restricted products - 14/03/2025"
        assert labels[3:5] == [
            f"Representante: {sections[0][0]}",
            f"Cliente: {sections[0][1]}",
        ]


def test_clients_with_colliding_slugs_get_separate_reports(
    spark, tables, messy_dir, out
):
    groups = ["A/B-Rui", "A B-Rui", "C-Rui", "C -Eva", "50%: #1-Eva"]
    slug_collision_dir = tables(
        restricted_snapshots=[sighting(14, seller_group=group) for group in groups],
        restricted_state=[state_row()],
    )
    for data_dir in (messy_dir, slug_collision_dir):
        restricted_client_reports(spark, data_dir, str(out))

    partition_dir = out / "client_reports" / "run_date=2025-03-14"
    manifest = stored_rows(partition_dir / "manifest")
    row_counts = {entry["client"]: entry["row_count"] for entry in manifest}
    assert row_counts == {"A/B": 1, "A B": 1, "C": 2, "50%: #1": 1}
    report_dirs = {file.parent for file in list_data_files(partition_dir / "reports")}
    assert report_dirs == {Path(entry["path"]) for entry in manifest}


def test_outbox_overwrites_only_its_run_date_partition(spark, messy_dir, out):
    notice_config = Wording("us@example.com", "Second try", "<p>{0}</p>")
    notice_outbox(spark, messy_dir, str(out), march_date(13))
    notice_outbox(spark, messy_dir, str(out), march_date(14))
    notice_outbox(spark, messy_dir, str(out), march_date(14), notice_config)

    outbox_df = spark.read.parquet(str(out / "outbox"))
    assert collect_sorted_rows(
        outbox_df.groupBy("run_date", "sender", "subject").count()
    ) == [
        (
            date(2025, 3, 13),
            "avisos@acme.example",
            "Restricted products (13/03/2025)",
            40,
        ),
        (date(2025, 3, 14), "us@example.com", "Second try (14/03/2025)", 40),
    ]
    assert outbox_df.filter("(status = 'ready') != (body IS NOT NULL)").isEmpty()


def test_resend_queue_has_no_duplicate_addresses(spark, messy_dir, out):
    for _ in range(2):
        notice_resend_queue(spark, messy_dir, str(out))
    addresses = [row["address"] for row in stored_rows(out / "resend_queue")]
    assert 0 < len(addresses) == len(set(addresses))
