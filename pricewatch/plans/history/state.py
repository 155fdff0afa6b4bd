"""Jobs that build the state tables used by the daily reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewatch.functions.dates import run_date
from pricewatch.functions.listings import severity_band
from pricewatch.operators.state import (
    merge_snapshot_into_state,
    derive_restricted_state,
    derive_violation_state,
    derive_violation_state_by_day,
)
from pricewatch.settings import RUN_DATE
from pricewatch.sinks.state import write_state
from pricewatch.sources.scans import scan_violation_state
from pricewatch.sources.tables import Tables, table_path
from pricewatch.storage.parquet import date_partition_path, save_by_day, save_table
from pricewatch.storage.scratch import output_folder
from pricewatch.storage.versions import VersionedTable


def violation_state_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
) -> DataFrame:
    """Rebuild the start date and length of each listing's ongoing price violation from history.

    The violation runs from the listing's last day with a compliant observation, and its length is
    the number of violating observations since. A listing need not have been observed on ``as_of``.
    """
    as_of = run_date(as_of)
    state = derive_violation_state(Tables(spark, data_dir).snapshots(), as_of)
    return write_state(
        state, table_path(output_folder(spark, out_dir), "violation_state")
    )


def restricted_state_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
) -> DataFrame:
    """Rebuild each restricted listing's first-seen date, last-seen date and observation count."""
    as_of = run_date(as_of)
    state = derive_restricted_state(
        Tables(spark, data_dir).restricted_snapshots(), as_of
    )
    return write_state(
        state, table_path(output_folder(spark, out_dir), "restricted_state")
    )


def violation_state_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
) -> DataFrame:
    """Merge one day's snapshot into the stored violation state without reading older history.

    The first run starts from the input state table. State is versioned by snapshot date, so the job
    is idempotent: rerunning a day returns its logged merge actions.
    """
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    folder = f"{output_folder(spark, out_dir)}/running_violation_state"
    state_path = f"{folder}/state"
    log_path = date_partition_path(f"{folder}/actions", as_of)
    version = int(f"{as_of:%Y%m%d}")
    applied_versions = VersionedTable(spark, state_path).versions()
    if version in applied_versions:
        return spark.read.parquet(log_path)
    if applied_versions and version < applied_versions[-1]:
        raise ValueError(
            f"The state has advanced past {as_of}; rebuild it to include that day."
        )

    previous_state = (
        scan_violation_state(spark, state_path)
        if applied_versions
        else tables.violation_state()
    )
    actions = save_table(
        merge_snapshot_into_state(previous_state, tables.snapshots(as_of), as_of),
        log_path,
    )
    write_state(
        actions.filter("merge_action != 'delete'").drop("merge_action"),
        state_path,
        version,
    )
    return actions


def daily_severity_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each listing's violation length and severity for every past violation day.

    Values are point-in-time: each day uses no later data, so its rows match what a report issued
    on that day would have shown.
    """
    daily_state = derive_violation_state_by_day(Tables(spark, data_dir).snapshots())
    with_severity = daily_state.withColumn("severity", severity_band()["severity"])
    return save_by_day(with_severity, f"{output_folder(spark, out_dir)}/daily_severity")
