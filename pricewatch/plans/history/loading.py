"""Jobs that load feed exports into the history tables.

Each history table is stored in the output folder, partitioned by day, and initialised from the
input table of the same name. That folder can in turn serve as the data folder of the other jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from pricewatch.operators.exports import (
    drop_superseded,
    latest_export_per_day,
    latest_sightings,
    with_merge_action,
    upsert_sightings,
    reject_other_days,
    valid_rows,
    validate_exports,
)
from pricewatch.operators.filters import distinct_days, keep_restricted
from pricewatch.operators.joins import join_lookup, join_lookup_by_day
from pricewatch.operators.streaks import LISTING_DAY_KEYS
from pricewatch.sinks.quarantine import quarantine_exports
from pricewatch.sources.schemas import SNAPSHOT_COLUMNS
from pricewatch.sources.tables import Tables, table_path
from pricewatch.storage.history import StoredHistory
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import materialize, output_folder


def export_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw exports, write the valid rows and quarantine the rest.

    A row is rejected as ``no_listing_id`` or ``bad_date``. Returns every row with its typed values,
    the number of amounts lost in conversion, and its ``reject_reason``.
    """
    out_dir = output_folder(spark, out_dir)
    validated = validate_exports(Tables(spark, data_dir).exports())
    typed = validated.select(
        "row_id", *SNAPSHOT_COLUMNS, "lost_amounts", "reject_reason"
    )
    save_table(valid_rows(typed).drop("reject_reason"), f"{out_dir}/validated_exports")
    quarantine_exports(validated, f"{out_dir}/quarantine/export_validation")
    return typed


def export_day_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each dated export into the history table, overwriting that day's partition.

    An export never overwrites a later export of the same day. Returns metrics for every stored day,
    including whether this run loaded it and how many existing rows it replaced.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    loaded_days = load_exported_days(tables, out_dir)
    return join_lookup(
        get_stored_history(spark, out_dir).figures(), loaded_days, ["snapshot_date"]
    ).selectExpr(
        "snapshot_date",
        "IF(replaced_rows IS NULL, 'history', 'export') AS loaded_from",
        "row_count",
        "zeroifnull(replaced_rows) AS replaced_rows",
        "listing_count",
        "price_total",
    )


def export_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the exports, including late and corrected rows, into the history by listing and day.

    The most recently received row, from this run or an earlier one, replaces all existing rows for
    its listing and day. Only affected partitions are rewritten. Returns the merged history, with
    each row marked ``inserted``, ``updated`` or ``kept``.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    validated = validate_exports(tables.exports())
    quarantine_exports(validated, f"{out_dir}/quarantine/export_history_upsert")

    history = get_stored_history(spark, out_dir).open(tables.read("listing_snapshots"))
    valid = valid_rows(validated)
    existing = history.read_days(distinct_days(valid))
    upserts = materialize(
        with_merge_action(existing, drop_superseded(latest_sightings(valid), existing))
    )
    history.rewrite_days(
        upsert_sightings(history.read_days(distinct_days(upserts)), upserts)
    )

    actions = upserts.select(*LISTING_DAY_KEYS, "merge_action")
    return join_lookup_by_day(history.read(), actions, LISTING_DAY_KEYS).fillna(
        {"merge_action": "kept"}
    )


def restricted_feed_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append exported rows of restricted products that are missing from the restricted history.

    Prices are not checked and existing rows are never updated. Rows are anti-joined against the
    target table, so restarts are idempotent. Returns the appended rows.
    """
    tables = Tables(spark, data_dir)
    history = get_stored_history(
        spark, output_folder(spark, out_dir), "restricted_snapshots"
    )
    history.open(tables.read("restricted_snapshots"))
    exported = keep_restricted(valid_rows(validate_exports(tables.exports())))
    existing_keys = (
        history.read_days(distinct_days(exported)).select(LISTING_DAY_KEYS).distinct()
    )
    missing = latest_sightings(exported).join(
        existing_keys, LISTING_DAY_KEYS, "left_anti"
    )
    appended = materialize(missing.select(SNAPSHOT_COLUMNS))
    history.append(appended)
    return appended


def load_exported_days(tables: Tables, out_dir: str) -> DataFrame:
    """Overwrite the history partition of each exported day with its latest export.

    Returns the ``snapshot_date`` and the ``replaced_rows`` of each day that was loaded.
    """
    validated = reject_other_days(
        validate_exports(latest_export_per_day(tables.exports()))
    )
    quarantine_exports(validated, f"{out_dir}/quarantine/export_day_load")
    valid = valid_rows(validated)
    history = get_stored_history(tables.spark, out_dir).open(
        tables.read("listing_snapshots")
    )

    exported_days = distinct_days(
        tables.exports().selectExpr("export_date AS snapshot_date")
    )
    existing_stats = (
        history.read_days(exported_days)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("stored_rows"),
            expr("max(received_at) FILTER (WHERE export_date = snapshot_date)").alias(
                "stored_at"
            ),
        )
    )
    days_to_load = materialize(
        valid.groupBy("snapshot_date")
        .agg(F.max("received_at").alias("offered_at"))
        .join(existing_stats, "snapshot_date", "left")
        .filter("stored_at IS NULL OR stored_at <= offered_at")
        .selectExpr("snapshot_date", "zeroifnull(stored_rows) AS replaced_rows")
    )
    # Small enough to broadcast: one row per calendar day.
    history.replace_days(
        join_lookup(valid, broadcast(days_to_load), ["snapshot_date"], "left_semi")
    )
    return days_to_load


def get_stored_history(
    spark: SparkSession, out_dir: str, table: str = "listing_snapshots"
) -> StoredHistory:
    """Return the ``StoredHistory`` for ``table`` in ``out_dir``."""
    return StoredHistory(spark, table_path(out_dir, table))
