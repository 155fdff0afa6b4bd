"""Parse XLSX client reports, which may have been edited manually, into a DataFrame of cells."""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from string import digits
from xml.etree.ElementTree import Element, ParseError, iterparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from pricewatch.settings import SUMMARY_SHEET

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_SCHEMA = pa.schema(
    {"file_name": "string", "row_no": "int64", "column_no": "int32"}
    | dict.fromkeys(["kind", "cell_text", "problem"], "string")
)
_CELL_KINDS = {"n": "number", "s": "text", "str": "text", "inlineStr": "text"}
_CORRUPT_FILE_ERRORS = (
    zlib.error,
    ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
)


def scan_workbook_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``file_name`` and ``file_bytes`` of each workbook in a directory."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(directory)
    )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
    )


def read_report_sheet_cells(files: DataFrame, last_row: int = sys.maxsize) -> DataFrame:
    """Read the cells of each file's report sheet, up to and including ``last_row``.

    Each cell has a ``row_no``, a ``column_no``, its raw ``cell_text`` and a ``kind`` (text, number
    or other). Each file also gets one status row with null coordinates, whose ``problem`` column
    holds an error code if the file cannot be read.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                cells = [
                    (name.as_py(), *cell) for cell in _read(content.as_py(), last_row)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(cells, pa.struct(_CELL_SCHEMA))
                )

    return files.select("file_name", "file_bytes").mapInArrow(
        parse_batches, from_arrow_schema(_CELL_SCHEMA)
    )


def _read(content: bytes, last_row: int) -> list[tuple]:
    cells, error_code = [], None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if part := _find_sheet_part(archive, SUMMARY_SHEET):
                cells = list(_iter_cells(archive, part, last_row))
            else:
                error_code = "no_report_sheet"
    except zipfile.BadZipFile:
        error_code = "not_a_workbook"
    except _CORRUPT_FILE_ERRORS:
        error_code = "damaged"
    return [*cells, (None, None, None, None, error_code)]


def _iter_cells(archive: zipfile.ZipFile, part: str, last_row: int) -> Iterator[tuple]:
    """Yield a sheet's cells. A row or cell with no ``r`` reference follows the previous one."""
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        list(map(_extract_text, _iter_elements(archive, "sharedStrings.xml", "si")))
        if has_shared_strings
        else []
    )
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        if row_no > last_row:
            return
        for cell in row.findall("{*}c"):
            letters = cell.get("r", "").rstrip(digits).encode()
            column_no = (
                reduce(lambda acc, letter: 26 * acc + letter % 32, letters, 0)
                or column_no + 1
            )
            kind = _CELL_KINDS.get(cell.get("t", "n"), "other")
            yield row_no, column_no, kind, _read_cell_value(cell, shared_strings), None


def _find_sheet_part(archive: zipfile.ZipFile, sheet_name: str) -> str | None:
    relationships = _iter_elements(archive, "_rels/workbook.xml.rels", "Relationship")
    targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
    for sheet in _iter_elements(archive, "workbook.xml", "sheet"):
        if sheet.get("name") == sheet_name:
            (relationship_id,) = (
                value for key, value in sheet.items() if key.endswith("}id")
            )
            return targets[relationship_id]
    return None


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(posixpath.join("/xl", part).lstrip("/")) as xml:
        for _, element in iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_cell_value(cell: Element, shared_strings: Sequence[str]) -> str | None:
    if cell.get("t") == "s":
        return shared_strings[int(cell.findtext("{*}v", ""))]
    inline_string = cell.find("{*}is")
    return (
        cell.findtext("{*}v") if inline_string is None else _extract_text(inline_string)
    )


def _extract_text(element: Element) -> str:
    runs = [*element.findall("{*}t"), *element.findall("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x(00[0-9A-F]{2})_", lambda match: chr(int(match[1], 16)), text)
