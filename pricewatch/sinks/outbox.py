"""Write notices to the outbox consumed by a mail service. This module does not send email."""

from datetime import date

from pyspark.sql import DataFrame

from pricewatch.storage.parquet import date_partition_path, save_table


def write_outbox(outbox_df: DataFrame, path: str, as_of: date) -> DataFrame:
    """Overwrite the notices for one run date and return the stored rows.

    The ``status=ready`` partition is the send queue; the others hold skipped recipients by reason.
    """
    return save_table(outbox_df, date_partition_path(path, as_of), "status")
