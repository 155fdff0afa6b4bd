"""Read and write spreadsheet-compatible CSV that round-trips losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewatch.storage.parquet import replacing

# Quotes are escaped by doubling and surrounding whitespace is preserved. Null is written as an
# empty field and the empty string as "".
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# Spark reads any field equal to nullValue (by default the empty string) as null, even if quoted.
# With a sentinel that never occurs in the data, only unquoted empty fields are read as null.
_SENTINEL = uuid.uuid4().hex


def write_delimited(
    df: DataFrame, path: str, *partition_by: str, header: bool = True
) -> None:
    """Overwrite the CSV files at ``path``, preserving row order across part files."""
    writer = replacing(df.write).partitionBy(*partition_by)
    writer.options(**_CSV_OPTIONS).csv(path, header=header)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_delimited``, failing on a malformed row or header mismatch."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        header=True,
        nullValue=_SENTINEL,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
