"""Write state tables in the input format of the daily reports."""

from pyspark.sql import DataFrame

from pricewatch.functions.dates import format_day_first, parse_day_first
from pricewatch.storage.versions import VersionedTable

_START_DATE_COLUMN = "first_violation_date"


def write_state(state: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Replace the entire state table at ``path`` and return the stored rows with parsed dates."""
    formatted_df = state.withColumn(
        _START_DATE_COLUMN, format_day_first(_START_DATE_COLUMN)
    )
    stored_df = VersionedTable(state.sparkSession, path).publish(formatted_df, version)
    return stored_df.withColumn(_START_DATE_COLUMN, parse_day_first(_START_DATE_COLUMN))
