"""Refresh the stored streak report with new, late-arriving and corrected export rows."""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators.changes import row_changes
from pricewatch.operators.exports import (
    latest_sightings,
    upsert_sightings,
    valid_rows,
    validate_exports,
)
from pricewatch.operators.streaks import build_violation_streaks
from pricewatch.sources.schemas import PROVENANCE_COLUMNS, SNAPSHOT_COLUMNS
from pricewatch.sources.tables import Tables
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import output_folder
from pricewatch.storage.versions import VersionedTable


def streak_report_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored streak report from the exports and return the changed rows.

    The first run initialises the report from the input history. All ``added`` and ``removed`` rows
    are written to a change log, and a new version is committed only if the report changed.

    An export covers every active listing, and a late-arriving row can change the owner of all of a
    seller's listings. An incremental update would cost more, so all streaks are recomputed.
    """
    tables = Tables(spark, data_dir)
    history = tables.snapshots()
    excluded = tables.read("excluded_listings")
    base_path = f"{output_folder(spark, out_dir)}/refreshed_streaks"
    report = VersionedTable(spark, f"{base_path}/report")
    if not report.versions():
        report.publish(build_violation_streaks(history, excluded))
    current = report.read()
    version = report.next_version()

    merged = upsert_sightings(
        history, _merge_latest_exports(tables, f"{base_path}/exported_sightings")
    )
    staged = report.stage(build_violation_streaks(merged, excluded), version)
    changes = save_table(
        row_changes(current, staged), f"{base_path}/changes/version={version}"
    )
    if not changes.isEmpty():
        report.commit(version)
    return changes


def _merge_latest_exports(tables: Tables, path: str) -> DataFrame:
    """Publish and return the latest valid export row per listing and date across all runs."""
    valid_exports = valid_rows(validate_exports(tables.exports()))
    updates = valid_exports.select(*SNAPSHOT_COLUMNS, *PROVENANCE_COLUMNS)
    export_table = VersionedTable(tables.spark, path, updates.schema)
    return export_table.publish(
        latest_sightings(export_table.read().unionByName(updates))
    )
