"""Row-level diff between two versions of a table with no primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added or removed between ``old`` and ``new``, tagged with ``change_kind``.

    Comparison is null-safe and uses all columns. A row appears once per copy added or removed.
    """
    deltas = old.withColumn("gain", lit(-1)).unionByName(new.withColumn("gain", lit(1)))
    return (
        deltas.groupBy(old.columns)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
        .withColumn("copy", explode(sequence(lit(1), F.abs("gain"))))
        .selectExpr("IF(gain > 0, 'added', 'removed') AS change_kind", *old.columns)
    )
