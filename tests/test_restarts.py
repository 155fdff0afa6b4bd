"""Tests for job idempotency and recovery from mid-run failures."""

from pathlib import Path

import pytest

from pricewatch.errors import ReconciliationError
from pricewatch.plans.history import maintenance
from pricewatch.plans.history.loading import (
    export_day_load,
    export_history_upsert,
    export_validation,
    restricted_feed_sync,
)
from pricewatch.plans.history.maintenance import (
    excluded_listing_purge,
    seller_group_restatement,
)
from pricewatch.plans.history.state import (
    violation_state_rebuild,
    violation_state_upsert,
)
from pricewatch.plans.reports.daily import daily_violation_summary
from pricewatch.plans.reports.daily_run import daily_compliance_run
from pricewatch.plans.reports.refresh import streak_report_refresh
from pricewatch.sources.scans import scan_violation_state
from pricewatch.sources.tables import Tables
from pricewatch.storage import folders, history
from pricewatch.storage.versions import VersionedTable
from tests.support import (
    Stop,
    assert_matches_statement,
    list_data_files,
    make_export_row,
    march_date,
    collect_sorted_rows,
    sighting,
    state_row,
    stop,
    stored_rows,
    write_rows,
)


def read_stored_prices(spark, out):
    return collect_sorted_rows(
        Tables(spark, str(out)).snapshots(), "snapshot_date", "listing_id", "price"
    )


def get_partition_path(out, day):
    return out / "listing_snapshots.parquet" / f"snapshot_date={march_date(day)}"


def test_quarantine_retains_raw_rejected_exports_across_runs(spark, tables, out):
    bad_date_row = make_export_row(1, 14, 1e18, data_coleta="2025-03-14")
    blank_id_row = make_export_row(2, 15, id_anuncio=" ")
    for exports in (
        [bad_date_row],
        [blank_id_row],
        [blank_id_row, make_export_row(3, 15)],
    ):
        export_validation(spark, tables(listing_exports=exports), str(out))

    quarantine_df = spark.read.parquet(str(out / "quarantine" / "export_validation"))
    assert [row.asDict() for row in quarantine_df.orderBy("row_id").collect()] == [
        bad_date_row | {"reject_reason": "bad_date"},
        blank_id_row | {"reject_reason": "no_listing_id"},
    ]
    assert [row["row_id"] for row in stored_rows(out / "validated_exports")] == [3]


def test_load_refuses_to_overwrite_externally_written_history(spark, tables, messy_dir):
    external_dir = tables(listing_snapshots=[sighting(1)])
    with pytest.raises(FileExistsError):
        export_day_load(spark, messy_dir, external_dir)
    assert read_stored_prices(spark, external_dir) == [(march_date(1), "L1", 90)]


def test_reloading_a_day_overwrites_only_its_partition(spark, tables, out):
    snapshots = [
        sighting(13),
        sighting(14),
        sighting(14, listing_id="L2"),
        sighting("n/d"),
    ]
    export_day_load(
        spark,
        tables(
            listing_snapshots=snapshots, listing_exports=[make_export_row(1, 14, 80.0)]
        ),
        str(out),
    )
    files_before = list_data_files(get_partition_path(out, 13))

    new_exports = [
        make_export_row(2, 14, 70.0),
        make_export_row(3, 14, 60.0, data_coleta="13/03/2025"),
    ]
    export_day_load(
        spark,
        tables(listing_snapshots=snapshots, listing_exports=new_exports),
        str(out),
    )

    assert read_stored_prices(spark, out) == [
        (None, "L1", 90),
        (march_date(13), "L1", 90),
        (march_date(14), "L1", 70),
    ]
    assert list_data_files(get_partition_path(out, 13)) == files_before
    assert [row["reject_reason"] for row in stored_rows(out / "quarantine")] == [
        "other_day"
    ]


def test_upsert_recovers_all_rows_after_failed_partition_overwrite(
    spark, tables, out, monkeypatch
):
    input_dir = tables(
        listing_snapshots=[
            sighting(13),
            sighting(14),
            sighting(14),
            sighting(14, listing_id="L2"),
        ],
        listing_exports=[make_export_row(1, 14, 80.0)],
    )

    def delete_partition_and_fail(*_):
        for file in list_data_files(get_partition_path(out, 14)):
            file.unlink()
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(history, "ingest_snapshot", delete_partition_and_fail)
        export_history_upsert(spark, input_dir, str(out))
    files_before = list_data_files(get_partition_path(out, 13))

    export_history_upsert(spark, input_dir, str(out))
    expected = [
        (march_date(13), "L1", 90),
        (march_date(14), "L1", 80),
        (march_date(14), "L2", 90),
    ]
    assert read_stored_prices(spark, out) == expected
    assert list_data_files(get_partition_path(out, 13)) == files_before


def test_sync_rerun_appends_only_missing_rows(spark, tables, out):
    exports = [
        make_export_row(day, day, produto="(RESTRITOS) Drill") for day in (13, 14, 15)
    ]
    input_dir = tables(restricted_snapshots=[sighting(13, 50)], listing_exports=exports)
    assert restricted_feed_sync(spark, input_dir, str(out)).count() == 2
    for file in list_data_files(
        out / "restricted_snapshots.parquet" / "snapshot_date=2025-03-15"
    ):
        file.unlink()

    assert collect_sorted_rows(
        restricted_feed_sync(spark, input_dir, str(out)), "snapshot_date"
    ) == [(march_date(15),)]
    assert restricted_feed_sync(spark, input_dir, str(out)).isEmpty()
    stored_df = Tables(spark, str(out)).restricted_snapshots()
    assert collect_sorted_rows(stored_df, "snapshot_date", "price") == [
        (march_date(13), 50),
        (march_date(14), 90),
        (march_date(15), 90),
    ]


def test_restatement_that_drops_rows_is_not_committed(
    spark, messy_dir, out, monkeypatch
):
    expected = collect_sorted_rows(
        seller_group_restatement(spark, messy_dir, str(out)).drop("restated")
    )
    monkeypatch.setattr(maintenance, "restate_seller_group", lambda df, _: df.limit(1))
    with pytest.raises(ReconciliationError):
        seller_group_restatement(spark, messy_dir, str(out))
    assert (
        collect_sorted_rows(
            Tables(spark, str(out / "restated")).read("listing_snapshots")
        )
        == expected
    )


def test_interrupted_purge_resumes_with_remaining_tables(
    spark, messy_dir, out, monkeypatch
):
    original_save_table = maintenance.save_table

    def fail_on_state_tables(df, path, *columns):
        return (
            stop()
            if path.endswith("_state")
            else original_save_table(df, path, *columns)
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(maintenance, "save_table", fail_on_state_tables)
        excluded_listing_purge(spark, messy_dir, str(out))
    files_before = list_data_files(out)

    counts_df = excluded_listing_purge(spark, messy_dir, str(out))
    assert_matches_statement(counts_df, messy_dir, "excluded_listing_purge")
    assert set() < set(files_before) < set(list_data_files(out))


def test_state_upsert_is_idempotent_per_day(spark, tables, out):
    input_dir = tables(
        listing_snapshots=[
            sighting(13),
            sighting(14),
            sighting(15),
            sighting(14, 100, listing_id="L2"),
        ],
        violation_state=[state_row("L1"), state_row("L2")],
    )
    results = [
        collect_sorted_rows(
            violation_state_upsert(spark, input_dir, str(out), march_date(d))
        )
        for d in (14, 14, 15)
    ]

    assert (
        results[0]
        == results[1]
        == [("L1", "extend", march_date(12), 3), ("L2", "delete", None, None)]
    )
    state_df = scan_violation_state(
        spark, str(out / "running_violation_state" / "state")
    )
    assert collect_sorted_rows(state_df) == [("L1", march_date(12), 4)]
    with pytest.raises(ValueError, match="advanced past"):
        violation_state_upsert(spark, input_dir, str(out), march_date(13))


def test_downstream_jobs_read_output_across_daily_runs(spark, tables, out):
    summary_rows = []
    for day in (14, 15):
        input_dir = tables(
            listing_snapshots=[sighting(13)], listing_exports=[make_export_row(1, day)]
        )
        export_day_load(spark, input_dir, str(out))
        violation_state_rebuild(spark, str(out), str(out), march_date(day))
        summary_df = daily_violation_summary(spark, str(out), str(out), march_date(day))
        summary_rows += collect_sorted_rows(
            summary_df, "first_violation_date", "violation_days", "severity"
        )
    assert summary_rows == [(march_date(13), 2, "medium"), (march_date(13), 3, "high")]


def test_incremental_refresh_retains_earlier_exports(spark, tables, out):
    snapshots = [sighting(1), sighting(2, 100), sighting(3)]
    merge_streaks_dir = tables(
        listing_snapshots=snapshots, listing_exports=[make_export_row(1, 2)]
    )
    extend_streak_dir = tables(
        listing_snapshots=snapshots, listing_exports=[make_export_row(2, 4)]
    )

    def refresh(input_dir):
        return collect_sorted_rows(
            streak_report_refresh(spark, input_dir, str(out)),
            "change_kind",
            "violation_days",
        )

    assert refresh(merge_streaks_dir) == [("added", 3), ("removed", 1), ("removed", 1)]
    assert refresh(merge_streaks_dir) == []
    assert refresh(extend_streak_dir) == [("added", 4), ("removed", 3)]
    report_df = VersionedTable(spark, str(out / "refreshed_streaks" / "report")).read()
    assert collect_sorted_rows(report_df, "violation_days") == [(4,)]
    assert len(stored_rows(out / "refreshed_streaks" / "changes")) == 5


def test_refresh_propagates_owner_change_across_seller_listings(
    spark, tables, out, monkeypatch
):
    snapshots = [
        sighting(1, 100, seller_group="Old-Rep"),
        sighting(5, listing_id="L2", seller_group=None),
    ]
    owner_update = make_export_row(1, 3, 100.0, grupo_nome="New-Rep")
    seller_correction = make_export_row(2, 3, 100.0, hour=9, vendedor="Other")

    def refresh(row):
        input_dir = tables(listing_snapshots=snapshots, listing_exports=[row])
        return collect_sorted_rows(
            streak_report_refresh(spark, input_dir, str(out)), "change_kind", "client"
        )

    assert refresh(owner_update) == [("added", "New"), ("removed", "Old")]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(VersionedTable, "commit", stop)
        refresh(seller_correction)
    assert refresh(seller_correction) == [("added", "Old"), ("removed", "New")]


def test_daily_run_restarted_after_each_stage_matches_uninterrupted_run(
    spark, messy_dir, tmp_path, monkeypatch
):
    baseline_dir = tmp_path / "unbroken"
    restarted_dir = tmp_path / "broken"
    expected = collect_sorted_rows(
        daily_compliance_run(spark, messy_dir, str(baseline_dir))
    )
    original_leave_marker = folders.leave_marker
    failed_markers = []

    def fail_once_before_stage_marker(session, marker):
        if "finished_stages" in marker and marker not in failed_markers:
            failed_markers.append(marker)
            raise Stop
        original_leave_marker(session, marker)

    monkeypatch.setattr(folders, "leave_marker", fail_once_before_stage_marker)
    for _ in range(5):
        with pytest.raises(Stop):
            daily_compliance_run(spark, messy_dir, str(restarted_dir))
    assert (
        collect_sorted_rows(daily_compliance_run(spark, messy_dir, str(restarted_dir)))
        == expected
    )

    def read_outputs(output_dir):
        table_names = [
            "listing_snapshots.parquet",
            "daily_violation_state",
            "summary",
            "outbox",
        ]
        path_columns = ["attachment_path", "attachment_paths"]
        rows = [
            collect_sorted_rows(
                spark.read.parquet(str(output_dir / t)).drop(*path_columns)
            )
            for t in table_names
        ]
        return rows, {
            file.name: file.read_bytes() for file in output_dir.rglob("*.xlsx")
        }

    assert read_outputs(restarted_dir) == read_outputs(baseline_dir)


def test_completed_daily_run_does_not_requeue_notifications(spark, messy_dir, out):
    daily_compliance_run(spark, messy_dir, str(out))
    files_before = list_data_files(out)
    notifications = stored_rows(out / "outbox")
    daily_compliance_run(spark, messy_dir, str(out))

    assert list_data_files(out) == files_before
    assert 0 < len(notifications) == len({row["address"] for row in notifications})
    assert all(Path(row["attachment_path"]).is_file() for row in notifications)


@pytest.mark.parametrize("load", [export_day_load, export_history_upsert])
def test_late_arriving_export_does_not_overwrite_newer_data(spark, tables, out, load):
    newer_exports = [make_export_row(1, 14, 70.0, hour=12)]
    late_exports = [make_export_row(2, 14, 80.0, hour=6), make_export_row(3, 15, 60.0)]
    for exports in (newer_exports, late_exports):
        load(
            spark,
            tables(listing_snapshots=[sighting(14)], listing_exports=exports),
            str(out),
        )
    assert read_stored_prices(spark, out) == [
        (march_date(14), "L1", 70),
        (march_date(15), "L1", 60),
    ]


def test_load_metrics_cover_stored_days_without_rescanning_unchanged_partitions(
    spark, tables, out
):
    def run_job(job, *exports):
        snapshots = [sighting(12), sighting(13)]
        return job(
            spark,
            tables(listing_snapshots=snapshots, listing_exports=exports),
            str(out),
        )

    run_job(export_day_load, make_export_row(1, 14), make_export_row(2, 14))
    run_job(export_history_upsert, make_export_row(3, 13, 5.0, id_anuncio="L2"))
    # Corrupt this unchanged partition so that the job fails if it reads it again.
    list_data_files(get_partition_path(out, 12))[0].write_bytes(b"unreadable")

    assert collect_sorted_rows(
        run_job(export_day_load, make_export_row(4, 14, 70.0, hour=9))
    ) == [
        (march_date(12), "history", 1, 0, 1, 90),
        (march_date(13), "history", 2, 0, 2, 95),
        (march_date(14), "export", 1, 2, 1, 70),
    ]


def test_purge_reruns_when_exclusion_list_changes(spark, tables, out):
    rows = [sighting(1), sighting(1, listing_id="L2")]
    input_dir = tables(listing_snapshots=rows, excluded_listings=[{"listing_id": "L1"}])
    excluded_listing_purge(spark, input_dir, str(out))
    write_rows(f"{input_dir}/excluded_listings.parquet", "excluded_listings", rows)
    assert collect_sorted_rows(excluded_listing_purge(spark, input_dir, str(out)))[0][
        1:
    ] == (2, 2, 2, 0)
