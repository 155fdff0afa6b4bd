"""Jobs that parse printed general ledgers into a typed table. Entries can span lines and pages."""

from codecs import BOM_UTF8

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, startswith, url_encode, when

from pricewatch.errors import reconcile
from pricewatch.functions.ledger import is_record_start
from pricewatch.operators.ledger import (
    LINE_KEYS,
    assemble_records,
    assign_record_id,
    drop_noise_lines,
    is_noise,
    extract_ledger_entries,
    parse_ledger,
    reject_malformed,
)
from pricewatch.settings import COMPANY_BANNER, LEDGER_SHEET
from pricewatch.sinks.ledger import write_ledger
from pricewatch.sinks.reports import (
    ROWS_PER_FILE,
    build_part_manifest,
    split_report_parts,
)
from pricewatch.sinks.workbooks import publish_workbooks, render_table_workbooks
from pricewatch.sources.tables import Tables
from pricewatch.sources.text_files import scan_text_lines
from pricewatch.storage.drop_folder import DropFolder, stored_name
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import output_folder, scratch_folder

# Maps each ledger column to the heading that accountants use.
LEDGER_HEADINGS = {
    "entry_date_text": "Data",
    "description": "Histórico",
    "batch_ref": "Lote/Lancto/Seq",
    "origin": "Ori",
    "establishment": "Estab",
    "business_unit": "UN",
    "debit": "Movto Débito",
    "credit": "Movto Crédito",
    "counter_account": "Contra Partida",
}


def ledger_text_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack the delivered Latin-1 files into a folder and save their lines with line numbers."""
    folder = DropFolder(spark, scratch_folder(spark, "ledger-files"))
    files = Tables(spark, data_dir).read("ledger_files")
    folder.place(files)
    bom_files = files.filter(startswith("file_bytes", lit(BOM_UTF8))).select(
        stored_name()
    )
    lines = folder.with_delivered_names(
        scan_text_lines(spark, folder.path, marked=bom_files)
    )
    return save_table(lines, f"{output_folder(spark, out_dir)}/scanned_ledger_lines")


def ledger_record_assembly(
    spark: SparkSession, data_dir: str, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Drop page headers and merge each dated line with its continuations, even across pages."""
    lines = Tables(spark, data_dir).read("ledger_lines")
    return assemble_records(drop_noise_lines(lines, company_banner))


def ledger_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    company_banner: str = COMPANY_BANNER,
    text_folder: str | None = None,
) -> DataFrame:
    """Write the entries of the printed ledgers to a table and quarantine malformed records.

    Reads the Latin-1 files in ``text_folder`` if given, otherwise the ``ledger_lines`` table.
    Fails unless every record ends up in one of the two outputs. An entry is ``suspect`` if its
    debit was matched in the middle of a token, which a numeric unit code or a minus sign causes.
    """
    out_dir = output_folder(spark, out_dir)
    if text_folder:
        lines = scan_text_lines(spark, text_folder)
    else:
        lines = Tables(spark, data_dir).read("ledger_lines")
    entries, rejects = write_ledger(
        parse_ledger(lines, company_banner), f"{out_dir}/ledger"
    )
    record_starts = drop_noise_lines(lines, company_banner).filter(
        is_record_start("line")
    )
    reconcile(
        "ledger entries and rejects",
        record_starts.count(),
        entries.count() + rejects.count(),
    )
    return entries


def ledger_rejects(
    spark: SparkSession, data_dir: str, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Return the records that the extraction rejects, each with its first failed check.

    The checks are, in order, ``no_date``, ``no_amounts``, ``no_batch`` and ``few_tokens``.
    """
    lines = Tables(spark, data_dir).read("ledger_lines")
    _, rejects = reject_malformed(parse_ledger(lines, company_banner))
    return rejects


def ledger_line_trace(
    spark: SparkSession, data_dir: str, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Return the ``role`` of every printed line and the first line number of its record.

    The role is ``opens``, ``continues``, ``noise``, or ``preamble`` (before the first record).
    """
    lines = Tables(spark, data_dir).read("ledger_lines")
    is_noise_line = is_noise(company_banner)
    classified = lines.withColumns(
        {"noise": is_noise_line, "line": when(~is_noise_line, col("line"))}
    )
    role = (
        when(col("noise"), "noise")
        .when(isnull("record_id"), "preamble")
        .when(expr("record_id = line_no"), "opens")
        .otherwise("continues")
    )
    record_line_no = when(~col("noise"), col("record_id")).alias("record_line_no")
    return assign_record_id(classified).select(
        *LINE_KEYS, role.alias("role"), record_line_no
    )


def ledger_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    company_banner: str = COMPANY_BANNER,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Render the entries of each printed ledger as a workbook and return the file manifest."""
    entries = read_entries(Tables(spark, data_dir), company_banner)
    with_report_key = entries.withColumn("report_key", url_encode("file_name"))
    parts = split_report_parts(with_report_key, LINE_KEYS, rows_per_file)
    workbooks = render_table_workbooks(parts, LEDGER_SHEET, LEDGER_HEADINGS)
    manifest = build_part_manifest(parts, col("file_name").alias("ledger_file"))
    path = f"{output_folder(spark, out_dir)}/ledger_workbooks"
    return publish_workbooks(workbooks, manifest, path)


def read_entries(tables: Tables, company_banner: str) -> DataFrame:
    """Return the parsed ledger entries with their account codes, without writing any output."""
    return extract_ledger_entries(tables.read("ledger_lines"), company_banner)
