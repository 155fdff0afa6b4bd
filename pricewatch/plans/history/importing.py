"""Jobs that initialise a data folder from the tables of an existing database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_substr, split_part

from pricewatch.errors import reconcile
from pricewatch.operators.joins import join_lookup
from pricewatch.sinks.state import write_state
from pricewatch.sources.dumps import (
    RECORD_TYPES,
    parse_dump_records,
    scan_dump_records,
    scan_snapshot_dump,
    scan_state_dump,
)
from pricewatch.sources.tables import Tables, table_path
from pricewatch.storage.drop_folder import DropFolder
from pricewatch.storage.parquet import save_by_day, save_table
from pricewatch.storage.scratch import output_folder, scratch_folder

# Maps each input table to its name in the source database and its dump reader.
_DUMPS = {
    "listing_snapshots": ("dados_marketplace", scan_snapshot_dump),
    "restricted_snapshots": ("dados_restritos", scan_snapshot_dump),
    "violation_state": ("irregularidades", scan_state_dump),
    "restricted_state": ("irregularidades_restritos", scan_state_dump),
}


def database_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Load a database's CSV dumps into the typed tables that the reports read.

    Reads ``dump_folder`` if given, otherwise the ``database_dumps`` table. In a folder, each file's
    table is inferred from its name prefix, falling back to its subfolder name. Writes both history
    tables, partitioned by day, and both state tables; a rerun overwrites them. Malformed records
    are quarantined with their raw bytes. Returns every written record, and fails if any is missing.
    """
    out_dir = output_folder(spark, out_dir)
    records = _read_dump_records(Tables(spark, data_dir), dump_folder)
    parsed = parse_dump_records(records).withColumn(
        "record", expr("IF(malformed, record, NULL)")
    )
    typed = save_table(parsed, scratch_folder(spark, "records"), "malformed")
    valid = typed.filter("NOT malformed").drop("record")
    table_name = col("table_name")

    outputs = [
        save_table(typed.filter("malformed"), f"{out_dir}/quarantine/database_import")
    ]
    for table, (source_table, scan_dump) in _DUMPS.items():
        write = write_state if scan_dump is scan_state_dump else save_by_day
        outputs.append(
            write(valid.filter(table_name == source_table), table_path(out_dir, table))
        )
    unmapped = valid.filter(
        ~table_name.isin([source_table for source_table, _ in _DUMPS.values()])
    )
    outputs.append(save_table(unmapped, f"{out_dir}/other_dumped_tables"))

    columns = ["table_name", "file_name", "malformed", *RECORD_TYPES]
    result = reduce(DataFrame.union, (df.select(columns) for df in outputs))
    read_counts, written_counts = (
        dict(df.groupBy(table_name).count().collect()) for df in (records, result)
    )
    for table, count in read_counts.items():
        reconcile(f"records of {table}", count, written_counts.get(table, 0))
    return result


def import_database_dumps(
    spark: SparkSession, dump_dir: str, data_dir: str, fmt: str = "csv"
) -> DataFrame:
    """Import the dumps ``<dump_dir>/<database table>.<fmt>`` as input tables in ``data_dir``.

    Expects well-formed dumps in any format that Spark reads. Returns each table's row count.
    """
    tables, counts = Tables(spark, data_dir), []
    for table, (source_table, scan_dump) in _DUMPS.items():
        df = scan_dump(spark, f"{dump_dir}/{source_table}.{fmt}", fmt)
        stored = save_table(df, tables.path(table))
        counts.append(
            stored.agg(lit(table).alias("table_name"), F.count("*").alias("row_count"))
        )
    return reduce(DataFrame.union, counts)


def _read_dump_records(tables: Tables, dump_folder: str | None) -> DataFrame:
    """Read the raw dump records, each with its ``table_name``."""
    if dump_folder:
        names_longest_first = sorted(
            (name for name, _ in _DUMPS.values()), reverse=True
        )
        file_prefix = regexp_substr(
            "file_name", lit(rf"\A(?:{'|'.join(names_longest_first)})")
        )
        table_name = coalesce(file_prefix, split_part("path", lit("/"), lit(-2)))
        records = scan_dump_records(tables.spark, dump_folder)
        return records.withColumn("table_name", table_name).drop("path")
    dumps = tables.read("database_dumps")
    folder = DropFolder(tables.spark, scratch_folder(tables.spark, "dumps"))
    folder.place(dumps)
    records = folder.with_delivered_names(scan_dump_records(tables.spark, folder.path))
    return join_lookup(
        records.drop("path"), dumps.select("file_name", "table_name"), ["file_name"]
    )
