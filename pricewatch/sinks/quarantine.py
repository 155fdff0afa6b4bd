"""Quarantine export rows that failed validation."""

from pyspark.sql import DataFrame

from pricewatch.operators.exports import rejected_rows
from pricewatch.storage.parquet import replacing_partitions


def quarantine_exports(validated_df: DataFrame, path: str) -> None:
    """Write the raw rejected rows, overwriting only the affected ``export_date`` partitions."""
    replacing_partitions(rejected_rows(validated_df).write).partitionBy(
        "export_date"
    ).parquet(path)
