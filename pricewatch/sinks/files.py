"""Write DataFrame rows as individual files from the executors."""

import re
import uuid
from collections.abc import Iterable

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row

from pricewatch.storage.folders import full_uri, make_folder


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` to ``file_name`` in ``folder``.

    Each file is written to a hidden temporary path and then renamed, so readers never see a
    partial file and task retries are idempotent.
    """
    spark = files_df.sparkSession
    make_folder(spark, folder)
    uri = re.sub("^s3[an]:", "s3:", full_uri(spark, folder))

    def write_partition(rows: Iterable[Row]) -> None:
        file_system, root = FileSystem.from_uri(uri)
        for file_name, file_bytes in rows:
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(file_bytes)
            file_system.move(temp_path, f"{root}/{file_name}")

    files_df.select("file_name", "file_bytes").foreachPartition(write_partition)
