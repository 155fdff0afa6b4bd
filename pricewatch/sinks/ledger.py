"""Write parsed ledger entries and quarantine malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pricewatch.functions.nulls import all_not_null
from pricewatch.operators.ledger import reject_malformed
from pricewatch.storage.parquet import save_table


def write_ledger(parsed_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ledger and return the stored valid entries and malformed records.

    A single pass writes valid entries to ``status=accepted`` and malformed records, with their raw
    text and reject reason, to ``status=quarantined``.
    """
    is_malformed = all_not_null("reject_reason")
    classified_df = parsed_df.withColumns(
        {
            "record_text": when(is_malformed, col("record_text")),
            "status": when(is_malformed, "quarantined").otherwise("accepted"),
        }
    )
    return reject_malformed(save_table(classified_df, path, "status"))
