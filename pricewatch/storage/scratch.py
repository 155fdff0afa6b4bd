"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricewatch.storage.folders import resolve_hadoop_path
from pricewatch.storage.parquet import save_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PROCESS_FOLDER_NAME = f"pricewatch-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_process_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch directory for a trial run without one."""
    return out_dir or scratch_folder(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to scratch space.

    The written table survives executor loss, and downstream joins are planned on its actual size.
    """
    return save_table(df, scratch_folder(df.sparkSession, "step"))


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames backed by it."""
    fs, hadoop_path = resolve_hadoop_path(spark, _process_folder(spark))
    fs.delete(hadoop_path, True)


def _process_folder(spark: SparkSession) -> str:
    return f"{_shared_root(spark).rstrip('/')}/{_PROCESS_FOLDER_NAME}"


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return Path(_local_mode_root().name).as_uri()


@cache
def _local_mode_root() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory for local mode, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="pricewatch-", ignore_cleanup_errors=True)
