"""Streaming ingestion and alerting for feed exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pricewatch.operators.evaluation import cached
from pricewatch.operators.exports import rejected_rows, valid_rows, validate_exports
from pricewatch.operators.filters import exclude_listings
from pricewatch.operators.price_list import build_price_versions, with_price_version
from pricewatch.sources.schemas import SNAPSHOT_SCHEMA
from pricewatch.sources.tables import Tables
from pricewatch.storage.distinct import DeduplicatedTable
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import output_folder
from pricewatch.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    upsert_streaming_aggregate,
    run_stream,
    stream_table,
)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest exports into a typed, deduplicated table partitioned by date.

    Exact duplicates are skipped; a row that differs in any column is a separate observation.
    Invalid rows are quarantined.
    """
    job_dir = f"{output_folder(spark, out_dir)}/ingested_exports"
    observations = DeduplicatedTable(spark, f"{job_dir}/table", SNAPSHOT_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            save_table(
                rejected_rows(batch_df), f"{job_dir}/quarantine/batch_id={batch_id}"
            )
            observations.append_new(valid_rows(batch_df), batch_id)

    exports = stream_table(Tables(spark, data_dir), "listing_exports", pace)
    run_stream(validate_exports(exports), job_dir, pace, ingest_batch)
    return observations.read()


def stream_restricted_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Raise one alert per listing that offers a product restricted on the snapshot date.

    Restriction status comes from the price list, regardless of how the feed labels the product.
    An alert describes the listing's earliest restricted observation, so late data may update it.
    Excluded listings raise no alerts.
    """
    tables = Tables(spark, data_dir)
    exports = valid_rows(
        validate_exports(stream_table(tables, "listing_exports", pace))
    )
    price_versions = build_price_versions(tables.read("price_list"))
    earliest_observation = F.min(
        struct("snapshot_date", "row_id", "product_code", "seller")
    )
    restricted_listings = (
        with_price_version(exports, price_versions, col("snapshot_date"))
        .filter("is_restricted")
        .groupBy("listing_id")
        .agg(earliest_observation.alias("hit"))
    )
    alerts = exclude_listings(
        restricted_listings, tables.read("excluded_listings")
    ).selectExpr(
        "listing_id", "hit.snapshot_date AS first_day", "hit.product_code", "hit.seller"
    )
    job_dir = f"{output_folder(spark, out_dir)}/restricted_alerts"
    return upsert_streaming_aggregate(alerts, ["listing_id"], job_dir, pace)
