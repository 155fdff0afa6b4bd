"""Cast, validate and deduplicate raw feed exports, and upsert them into the snapshot history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, isnull, struct, when

from pricewatch.functions.dates import parse_day_first
from pricewatch.functions.nulls import all_not_null
from pricewatch.functions.text import is_blank
from pricewatch.operators.joins import join_lookup, join_lookup_by_day, flag_matches
from pricewatch.operators.ordering import top_n_per_group
from pricewatch.operators.streaks import LISTING_DAY_KEYS
from pricewatch.sources.schemas import (
    EXPORT_SCHEMA,
    FEED_COLUMN_MAPPING,
    PROVENANCE_COLUMNS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
)

_AMOUNTS = ("price", "suggested_price", "price_diff")


def validate_exports(exports: DataFrame) -> DataFrame:
    """Add typed snapshot columns, ``lost_amounts`` and ``reject_reason`` to the raw columns.

    Amounts that fail the decimal cast become null and are counted, but the row is not rejected.
    """
    typed_cols = {
        name: (
            col(raw_name).try_cast(SNAPSHOT_SCHEMA[name].dataType)
            if name in _AMOUNTS
            else col(raw_name)
        )
        for name, raw_name in FEED_COLUMN_MAPPING.items()
    }
    typed_cols["snapshot_date"] = parse_day_first(FEED_COLUMN_MAPPING["snapshot_date"])
    failed_casts = sum(
        (all_not_null(FEED_COLUMN_MAPPING[name]) & isnull(name)).cast("int")
        for name in _AMOUNTS
    )
    reason = when(is_blank("listing_id"), "no_listing_id").when(
        isnull("snapshot_date"), "bad_date"
    )
    return exports.withColumns(typed_cols).withColumns(
        {"lost_amounts": failed_casts, "reject_reason": reason}
    )


def reject_other_days(validated: DataFrame) -> DataFrame:
    """Also reject rows whose snapshot date differs from the export date."""
    mismatch_reason = when(col("snapshot_date") != col("export_date"), "other_day")
    return validated.withColumn(
        "reject_reason", coalesce("reject_reason", mismatch_reason)
    )


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reject_reason IS NULL")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw columns and ``reject_reason``."""
    return validated.filter(all_not_null("reject_reason")).select(
        *EXPORT_SCHEMA.names, "reject_reason"
    )


def latest_export_per_day(exports: DataFrame) -> DataFrame:
    """Keep only the most recently received export for each export date."""
    # Small enough to broadcast: one row per calendar day.
    latest = exports.groupBy("export_date").agg(
        F.max("received_at").alias("received_at")
    )
    return join_lookup(
        exports, broadcast(latest), ["export_date", "received_at"], "left_semi"
    )


def latest_sightings(valid_exports: DataFrame) -> DataFrame:
    """Deduplicate by listing and day, keeping the most recently received row."""
    newest_first = [desc("received_at"), desc("row_id")]
    snapshots = valid_exports.select(*SNAPSHOT_COLUMNS, *PROVENANCE_COLUMNS)
    return top_n_per_group(
        snapshots, LISTING_DAY_KEYS, newest_first, 1, "recency"
    ).drop("recency")


def drop_superseded(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop updates for which a newer row with the same listing and day is already stored."""
    arrival_order = struct("received_at", "row_id")
    existing_by_key = existing.filter(all_not_null("received_at")).groupBy(
        LISTING_DAY_KEYS
    )
    latest_arrivals = existing_by_key.agg(F.max(arrival_order).alias("stored_arrival"))
    return join_lookup(
        updates,
        latest_arrivals,
        LISTING_DAY_KEYS,
        "left_anti",
        col("stored_arrival") > arrival_order,
    )


def upsert_sightings(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``history``, replacing all rows with the same listing and day."""
    unchanged = join_lookup_by_day(
        history, updates.select(LISTING_DAY_KEYS), LISTING_DAY_KEYS, "left_anti"
    )
    return unchanged.unionByName(updates.select(history.columns))


def with_merge_action(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Tag each incoming row as ``updated`` if its key exists in ``history``, else ``inserted``."""
    action = when(col("is_stored"), "updated").otherwise("inserted")
    flagged = flag_matches(updates, history, LISTING_DAY_KEYS, "is_stored")
    return flagged.withColumn("merge_action", action).drop("is_stored")
