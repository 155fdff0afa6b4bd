"""Track client warnings, suspensions of commercial terms, and reinstatements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    lead,
    lit,
    max_by,
    row_number,
    size,
    when,
    zeroifnull,
)

from pricewatch.functions.dates import run_date
from pricewatch.functions.listings import is_restricted, is_violation
from pricewatch.functions.nulls import is_true
from pricewatch.functions.owners import client_name, is_assigned
from pricewatch.operators.filters import keep_through_date
from pricewatch.operators.joins import flag_matches
from pricewatch.operators.notices import get_sent_notices
from pricewatch.settings import NOTICE_DEADLINE_DAYS, RUN_DATE
from pricewatch.sources.tables import Tables
from pricewatch.storage.parquet import date_partition_path, save_table
from pricewatch.storage.scratch import output_folder
from pricewatch.storage.versions import VersionedTable


def client_suspension_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    deadline_days: int = NOTICE_DEADLINE_DAYS,
) -> DataFrame:
    """Build a register of client cases with their warning, suspension and clearance dates.

    A notice sent on a non-compliant day opens a case, which closes when the client is next
    observed fully compliant. Another notice on or after the deadline suspends the client.
    Writes the register and a separate table of the clients still suspended on ``as_of``.
    """
    as_of = run_date(as_of)
    daily_status = _get_daily_client_status(Tables(spark, data_dir), as_of)
    client_window = Window.partitionBy("client").orderBy("day")
    noncompliant_periods = (
        daily_status.withColumn("spell", count_if(~col("bad")).over(client_window))
        .withColumn("next_day", lead("day").over(client_window))
        .filter("bad")
        .groupBy("client", "spell")
        .agg(
            collect_list(when(col("notified"), col("day"))).alias("notices"),
            max_by("next_day", "day").alias("cleared_on"),
        )
    )
    escalation_dates = F.filter(
        "notices", lambda day: datediff(day, "warned_on") >= deadline_days
    )
    suspended_days = datediff(coalesce("cleared_on", lit(as_of)), "suspended_on")
    cases = (
        noncompliant_periods.filter(size("notices") > 0)
        .withColumn("warned_on", array_min("notices"))
        .withColumn("suspended_on", array_min(escalation_dates))
        .select(
            "client",
            row_number()
            .over(Window.partitionBy("client").orderBy("spell"))
            .alias("case_no"),
            "warned_on",
            size("notices").cast("long").alias("notice_count"),
            "suspended_on",
            "cleared_on",
            zeroifnull(suspended_days).cast("long").alias("suspended_days"),
        )
    )
    folder = f"{output_folder(spark, out_dir)}/suspensions"
    register = VersionedTable(spark, f"{folder}/register").publish(cases)
    suspended = register.filter("suspended_on IS NOT NULL AND cleared_on IS NULL")
    save_table(
        suspended.drop("cleared_on"), date_partition_path(f"{folder}/suspended", as_of)
    )
    return register


def _get_daily_client_status(tables: Tables, as_of: date) -> DataFrame:
    """Return ``bad`` (non-compliant) and ``notified`` flags for each client and observed day."""
    snapshots = keep_through_date(tables.dated_snapshots("listing_id"), as_of).filter(
        is_assigned()
    )
    grouped = snapshots.groupBy(
        client_name().alias("client"), col("snapshot_date").alias("day")
    )
    daily_status = grouped.agg(
        bool_or(is_restricted() | is_true(is_violation())).alias("bad")
    )
    notices = get_sent_notices(tables.read("notice_log")).toDF("client", "day")
    return flag_matches(daily_status, notices, ["client", "day"], "notified")
