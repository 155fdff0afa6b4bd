"""Test helpers for building small input tables and comparing results."""

import contextlib
import csv
import io
import math
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricewatch import crosscheck
from pricewatch.sources.schemas import TABLE_SCHEMAS


class Stop(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_args, **_kwargs):
    raise Stop


def march_date(day):
    return date(2025, 3, day)


def sighting(day, price=90, **changes):
    """Build a snapshot row with a default suggested price of 100.

    ``day`` is either a day of the month in March 2025 or a raw date string.
    """
    row = {
        "listing_id": "L1",
        "snapshot_date": f"{day:02}/03/2025" if isinstance(day, int) else day,
        "product_code": "P1",
        "product": "Kettle",
        "price": price,
        "suggested_price": 100,
        "price_diff": None if price is None else Decimal(str(price)) - 100,
        "url": "https://shop.example/1",
        "seller": "Shop",
        "seller_group": "Client-Rep",
    } | changes
    amount_columns = ("price", "suggested_price", "price_diff")
    return row | {
        name: Decimal(str(row[name]))
        for name in amount_columns
        if row[name] is not None
    }


def make_export_row(row_id, day, price=90.0, hour=6, **changes):
    """Build an export row for ``day`` in March 2025, received at ``hour`` on the same day."""
    return {
        "row_id": row_id,
        "export_date": march_date(day),
        "received_at": datetime(2025, 3, day, hour),
        "id_anuncio": "L1",
        "data_coleta": f"{day:02}/03/2025",
        "cod_produto": "P1",
        "produto": "Kettle",
        "preco": price,
        "preco_sugerido": 100.0,
        "diferenca_preco_sugerido": price - 100,
        "link": "https://shop.example/1",
        "vendedor": "Shop",
        "grupo_nome": "Client-Rep",
    } | changes


def state_row(listing_id="L1", since="12/03/2025", days=2):
    return {
        "listing_id": listing_id,
        "first_violation_date": since,
        "violation_days": days,
    }


def numbered(lines, file_name="a.txt"):
    """Convert lines to ``ledger_lines`` rows, numbered from 1."""
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def split_lines(content):
    """Split Latin-1 file content into lines (naive reference implementation)."""
    lines = re.split("\r\n|\r|\n", content.decode("latin-1"))
    return lines if lines[-1] else lines[:-1]


def write_rows(path, table, rows):
    """Write rows of an input table as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder, **rows):
    """Write every input table to ``folder``. Tables with no rows given are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.pop(table, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def run_sql(data_dir, sql):
    """Return the DuckDB relation for a query, expanding placeholders for named SQL statements."""
    connection = duckdb.connect(config={"threads": 2})
    for table in TABLE_SCHEMAS:
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
    return connection.sql(crosscheck.expand_placeholders(sql))


def assert_matches_statement(result_df, data_dir, name):
    """Assert that columns and rows match the named SQL statement, and return the row count."""
    relation = run_sql(data_dir, crosscheck.load_statement(name))
    assert result_df.columns == list(relation.columns)
    expected = relation.fetchall()
    assert_same_rows(result_df, expected)
    return len(expected)


def assert_same_rows(result_df, expected):
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = collect_sorted_rows(result_df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_scanned_rows(df):
    """Return the total rows output by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node):
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name.endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        children = node.children()
        return sum(sum_scan_rows(children.apply(n)) for n in range(children.size()))

    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def list_data_files(folder):
    """Recursively list the part files under ``folder``, sorted by path."""
    return sorted(Path(folder).rglob("part-*"))


def stored_rows(folder):
    """Read rows from the Parquet files under ``folder``, preserving storage order."""
    return [
        row
        for file in list_data_files(folder)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def read_text_rows(folder):
    """Read rows from the CSV files under ``folder``, preserving storage order."""
    rows = []
    for file in list_data_files(folder):
        with file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.reader(csv_file)
    return rows


def _sort_key(row):
    def normalize(value):
        return round(value, 6) if isinstance(value, float) else value

    return [(value is not None, normalize(value)) for value in row]


def _values_match(found, expected):
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-10)
    return found == expected
