"""Streaming ingestion of the printed ledgers that branches deliver to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from pricewatch.functions.amounts import sum_money
from pricewatch.operators.evaluation import cached
from pricewatch.operators.ledger import parse_ledger
from pricewatch.settings import COMPANY_BANNER
from pricewatch.sinks.ledger import write_ledger
from pricewatch.sources.tables import Tables
from pricewatch.sources.text_files import list_files, scan_text_lines
from pricewatch.storage.drop_folder import DropFolder
from pricewatch.storage.folders import make_folder
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import output_folder
from pricewatch.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_stream

_FILE_TOTALS_SCHEMA = """
    file_name string,
    line_count bigint,
    entry_count bigint,
    suspect_count bigint,
    reject_count bigint,
    debit_total decimal(28,2),
    credit_total decimal(28,2)
"""


def stream_ledger_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    company_banner: str = COMPANY_BANNER,
    inbox: str | None = None,
) -> DataFrame:
    """Extract ledger entries from Latin-1 files as they arrive, processing each file once.

    Watches ``inbox`` if given; otherwise writes newly delivered files to a drop folder and watches
    that. Returns control totals per file, which are all 0 for an empty delivered file.
    """
    job_dir = f"{output_folder(spark, out_dir)}/live_ledger"
    if inbox:
        return watch_ledger_folder(spark, inbox, job_dir, pace, company_banner)
    ledger_files = Tables(spark, data_dir).read("ledger_files")
    DropFolder(spark, f"{job_dir}/inbox").place(ledger_files)
    totals = watch_ledger_folder(
        spark, f"{job_dir}/inbox", job_dir, pace, company_banner
    )
    return ledger_files.select("file_name").join(totals, "file_name", "full").fillna(0)


def watch_ledger_folder(
    spark: SparkSession,
    inbox: str,
    job_dir: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    company_banner: str = COMPANY_BANNER,
) -> DataFrame:
    """Append the entries and rejects of each new file in ``inbox`` to the tables in ``job_dir``.

    The stream is used only to discover new files, at most ``pace.files_per_batch`` per batch. Their
    lines are staged in a single directory that each batch overwrites. Returns control totals for
    all non-empty files loaded so far.
    """
    make_folder(spark, f"{job_dir}/files")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch_id={batch_id}"
        paths = [row.path for row in batch_df.select("path").distinct().collect()]
        raw_lines = scan_text_lines(
            spark, inbox, only=paths, staging=f"{job_dir}/staging"
        )
        with cached(
            DropFolder(spark, inbox).with_delivered_names(raw_lines, only=paths)
        ) as lines:
            parsed = parse_ledger(lines, company_banner)
            entries, rejects = write_ledger(parsed, f"{job_dir}/ledger/{partition}")
            save_table(
                _compute_file_totals(lines, entries, rejects),
                f"{job_dir}/files/{partition}",
            )

    run_stream(list_files(pace.reader(spark), inbox), job_dir, pace, ingest_batch)
    return (
        spark.read.schema(_FILE_TOTALS_SCHEMA)
        .parquet(f"{job_dir}/files")
        .drop("batch_id")
    )


def _compute_file_totals(
    lines: DataFrame, entries: DataFrame, rejects: DataFrame
) -> DataFrame:
    line_counts = lines.groupBy("file_name").agg(count("*").alias("line_count"))
    reject_counts = rejects.groupBy("file_name").agg(count("*").alias("reject_count"))
    entry_totals = entries.groupBy("file_name").agg(
        count("*").alias("entry_count"),
        count_if("suspect").alias("suspect_count"),
        sum_money("debit").alias("debit_total"),
        sum_money("credit").alias("credit_total"),
    )
    return (
        line_counts.join(entry_totals, "file_name", "left")
        .join(reject_counts, "file_name", "left")
        .fillna(0)
    )
