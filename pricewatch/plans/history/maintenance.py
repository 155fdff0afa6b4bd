"""One-off repairs of the history tables. Each writes a new table and leaves its input unchanged."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from pricewatch.errors import reconcile
from pricewatch.functions.dates import parse_day_first, run_date
from pricewatch.functions.nulls import all_not_null, zero_if_null
from pricewatch.operators.evaluation import small_tasks
from pricewatch.operators.joins import join_lookup, broadcast_if_small, flag_matches
from pricewatch.operators.ownership import get_latest_seller_group, restate_seller_group
from pricewatch.operators.repeats import deduplicate_with_counts
from pricewatch.settings import RUN_DATE
from pricewatch.sources.tables import Tables, table_path
from pricewatch.storage.folders import fingerprint, run_once
from pricewatch.storage.history import compute_daily_control_totals
from pricewatch.storage.parquet import (
    date_partition_path,
    read_parquet_like,
    save_table,
)
from pricewatch.storage.scratch import materialize, output_folder
from pricewatch.storage.versions import VersionedTable

PURGED_TABLES = (
    "listing_snapshots",
    "restricted_snapshots",
    "violation_state",
    "restricted_state",
)


def seller_group_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate the history so that each seller's rows use the owner from its latest snapshot date.

    Missing groups are not filled in, and sellers with no owner on their latest date are unchanged.
    The new version is committed only once it is fully written and its row count matches the source.
    """
    tables = Tables(spark, data_dir)
    history = tables.read("listing_snapshots")
    restated = restate_seller_group(
        history, get_latest_seller_group(tables.snapshots())
    )
    folder = f"{output_folder(spark, out_dir)}/restated"
    table = VersionedTable(spark, table_path(folder, "listing_snapshots"))
    version = table.next_version()
    staged = table.stage(restated, version)
    reconcile("rows of the restated history", history.count(), staged.count())
    table.commit(version)
    return staged


def history_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the history from string dates to a typed, deduplicated table partitioned by day.

    Rows with unparseable dates are quarantined unchanged, and ``repeats`` counts the exact
    duplicates removed for each stored row. Returns each day's source, stored, duplicate and
    quarantined row counts, and fails if they do not reconcile.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    typed = tables.snapshots()
    parsed_date = parse_day_first("snapshot_date")
    undated = tables.read("listing_snapshots").filter(parsed_date.isNull())
    raw_quarantined = save_table(undated, f"{out_dir}/quarantine/history_migration")
    quarantined = raw_quarantined.withColumn("snapshot_date", parsed_date)
    path = table_path(f"{out_dir}/migrated", "listing_snapshots")
    with small_tasks(tables.read("listing_snapshots")):
        deduplicated = deduplicate_with_counts(
            typed.filter(all_not_null("snapshot_date"))
        )
        stored = save_table(deduplicated, path, "snapshot_date")
        daily_metrics = materialize(
            _compute_migration_metrics(typed, stored, quarantined)
        )

    mismatched_days = daily_metrics.filter(
        "source_rows != stored_rows + repeated_rows + quarantined_rows"
    )
    reconcile("days whose rows do not add up", 0, mismatched_days.count())
    return daily_metrics


def excluded_listing_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
) -> DataFrame:
    """Delete the excluded listings from both history tables and both state tables.

    A single pass over each table writes retained rows to ``removed=false`` and archives the rest in
    ``removed=true``. A restart on the same run date processes only tables that were not finished,
    or whose input or exclusion list has changed since. Returns the row counts before and after.
    """
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    folder = date_partition_path(f"{output_folder(spark, out_dir)}/purged", as_of)
    excluded = broadcast_if_small(tables.read("excluded_listings"))
    counts = [_purge_table(tables, table, excluded, folder) for table in PURGED_TABLES]
    return reduce(DataFrame.union, counts)


def _compute_migration_metrics(
    source: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    keys = ["snapshot_date"]
    source_counts = source.groupBy(keys).agg(count("*").alias("source_rows"))
    stored_totals = compute_daily_control_totals(
        stored, F.sum("repeats").alias("repeated_rows")
    )
    quarantined_counts = quarantined.groupBy(keys).agg(
        count("*").alias("quarantined_rows")
    )
    return join_lookup(
        join_lookup(source_counts, stored_totals, keys), quarantined_counts, keys
    ).select(
        "snapshot_date",
        "source_rows",
        zeroifnull("row_count").alias("stored_rows"),
        zero_if_null("repeated_rows"),
        zero_if_null("quarantined_rows"),
        zero_if_null("listing_count"),
        "price_total",
    )


def _purge_table(
    tables: Tables, table: str, excluded: DataFrame, folder: str
) -> DataFrame:
    df, path = tables.read(table), f"{folder}/{table}"
    flagged = flag_matches(df, excluded, ["listing_id"], "removed")
    input_fingerprint = fingerprint(
        tables.spark, tables.path(table), tables.path("excluded_listings")
    )

    def write_partitions() -> None:
        # Keep tasks small: the partitioned write makes each task sort all of its rows.
        with small_tasks(df):
            save_table(flagged, path, "removed")

    run_once(tables.spark, f"{path}/_PURGED-{input_fingerprint}", write_partitions)
    is_removed = col("removed")
    counts = read_parquet_like(flagged, path).agg(
        count_if(is_removed).alias("rows_removed"),
        count_distinct(when(is_removed, col("listing_id"))).alias("listings_removed"),
        count_if(~is_removed).alias("rows_after"),
    )
    rows_before = df.agg(count("*")).scalar()
    return counts.select(
        lit(table).alias("table_name"), rows_before.alias("rows_before"), "*"
    )
