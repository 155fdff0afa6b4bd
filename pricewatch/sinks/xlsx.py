"""Render single-sheet XLSX workbooks.

Spark expressions generate the XML for every cell, row and hyperlink; Python only concatenates and
zips the resulting columns. No part includes a write timestamp, so the output is deterministic.
"""

import io
import itertools
import sys
import zipfile
from collections.abc import Iterator, Sequence
from operator import itemgetter
from string import ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    find_in_set,
    format_string,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.listings import SEVERITY_COLOURS
from pricewatch.functions.text import SPACE, escape_markup, null_if_empty, stripped

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_SCHEMA = "file_name string, file_bytes binary"
_SHEET_SECTIONS = ("sheetData", "mergeCells", "hyperlinks")

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_MAX_URL_LENGTH = 2079
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

_FONTS = {"regular": "", "bold": "<b/>", "link": '<u/><color rgb="FF0000FF"/>'}

# (font, fill colour, alignment) per cell style. The two section banners are yellow and light blue.
_STYLES = {
    "plain": ("regular", None, "general"),
    "centred": ("regular", None, "center"),
    "link": ("link", None, "general"),
    "title": ("bold", None, "general"),
    "header": ("bold", None, "center"),
    "representative": ("bold", "FFFF00", "center"),
    "client": ("bold", "ADD8E6", "center"),
    **{
        severity: ("bold", colour, "center")
        for severity, colour in SEVERITY_COLOURS.items()
    },
}


class SheetSpec(NamedTuple):
    """Worksheet name, column widths and hyperlink column index."""

    name: str
    widths: Sequence[int]
    link_column: int = 0


def text_cell(text: ColumnOrName, style: Column | str = "plain") -> Column:
    """Render an inline string cell, which is never evaluated as a formula regardless of prefix."""
    return _cell_xml(
        style,
        't="inlineStr"><is><t xml:space="preserve">',
        _escape_xml(text),
        "</t></is>",
    )


def number_cell(number: ColumnOrName, style: Column | str = "plain") -> Column:
    """Render a numeric cell."""
    return _cell_xml(style, 't="n"><v>', number, "</v>")


def sanitize_url(url: str) -> Column:
    """Return an HTTP(S)-only hyperlink target, or null if blank or too long for a spreadsheet."""
    encoded_url = null_if_empty(regexp_replace(stripped(url), SPACE, "%20"))
    with_scheme = regexp_replace(encoded_url, r"(?i)\A(?!https?://)", "https://")
    return when(length(with_scheme) <= _MAX_URL_LENGTH, with_scheme)


def render_workbooks(df: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Render sheet rows into one (``file_name``, ``file_bytes``) row per workbook.

    Each input row has a ``file_name``, a ``row_no``, rendered ``cells``, a ``merged`` flag for rows
    that span all columns, and a nullable ``link``. A file's rows must be contiguous within one
    partition and sorted in sheet order.
    """
    last_letter = ascii_uppercase[len(sheet.widths) - 1]
    link_letter = ascii_uppercase[sheet.link_column]
    escaped_link = replace(_escape_xml("link"), lit('"'), lit("&quot;"))

    def render_if(condition: Column, template: str, *values: ColumnOrName) -> Column:
        return when(condition, format_string(template, "row_no", *values)).otherwise("")

    has_link = isnotnull("link")
    xml_df = df.select(
        "file_name",
        concat(lit('<row r="'), "row_no", lit('">'), "cells", lit("</row>")),
        render_if(col("merged"), f'<mergeCell ref="A%1$s:{last_letter}%1$s"/>'),
        render_if(has_link, f'<hyperlink ref="{link_letter}%1$s" r:id="r%1$s"/>'),
        render_if(
            has_link,
            _relationship_xml("r%s", "hyperlink", "%s", "External"),
            escaped_link,
        ),
    ).toDF("file_name", *_SHEET_SECTIONS, "targets")
    return xml_df.mapInArrow(lambda batches: _zip_files(batches, sheet), _FILES_SCHEMA)


def _zip_files(
    batches: Iterator[pa.RecordBatch], sheet: SheetSpec
) -> Iterator[pa.RecordBatch]:
    static_parts = {
        name: [xml] for name, xml in _build_static_parts(sheet.name).items()
    }
    for file_name, group in itertools.groupby(
        _split_batches_by_file(batches), itemgetter(0)
    ):
        parts = (
            _build_sheet_parts(
                pa.Table.from_batches(batch for _, batch in group), sheet
            )
            | static_parts
        )
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for name, fragments in parts.items():
                with archive.open(name, "w") as part:
                    for fragment in (_XML_DECLARATION, *fragments):
                        part.write(
                            fragment.encode() if isinstance(fragment, str) else fragment
                        )
        yield pa.record_batch(
            {"file_name": [file_name], "file_bytes": [buffer.getvalue()]}
        )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for file_name, (start, stop) in zip(
            runs.values.to_pylist(), bounds, strict=True
        ):
            yield file_name, batch[start:stop]


def _build_sheet_parts(
    table: pa.Table, sheet: SheetSpec
) -> dict[str, list[str | pa.Buffer]]:
    """Build the XML fragments for the worksheet and its hyperlink relationships part."""
    fragments = [_sheet_header_xml(sheet.widths)]
    for tag in _SHEET_SECTIONS:
        if children := _concat_to_buffer(table[tag]):
            fragments += [f"<{tag}>", children, f"</{tag}>"]
    opening, closing = _relationships_xml("|").split("|")
    return {
        "xl/worksheets/sheet1.xml": [*fragments, "</worksheet>"],
        "xl/worksheets/_rels/sheet1.xml.rels": [
            opening,
            _concat_to_buffer(table["targets"]),
            closing,
        ],
    }


def _concat_to_buffer(strings: pa.ChunkedArray) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings.combine_chunks())
    return pc.binary_join(list_array, "")[0].as_buffer()


def _escape_xml(text: ColumnOrName) -> Column:
    return escape_markup(
        regexp_replace(text, _INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")
    )


def _cell_xml(
    style: Column | str, opening: str, value: ColumnOrName, closing: str
) -> Column:
    """Render a cell as XML. A null value produces an empty cell."""
    style_names = list(_STYLES)
    if isinstance(style, str):
        prefix = lit(f'<c s="{style_names.index(style)}" {opening}')
    else:
        style_id = find_in_set(style, lit(",".join(style_names))) - 1
        prefix = concat(lit('<c s="'), style_id, lit(f'" {opening}'))
    return coalesce(concat(prefix, value, lit(f"{closing}</c>")), lit("<c/>"))


def _sheet_header_xml(widths: Sequence[int]) -> str:
    columns = "".join(
        f'<col min="{n}" max="{n}" width="{width}" customWidth="1"/>'
        for n, width in enumerate(widths, start=1)
    )
    return f'<worksheet xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><cols>{columns}</cols>'


def _relationship_xml(
    rel_id: str, rel_type: str, target: str, mode: str = "Internal"
) -> str:
    return (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" '
        f'Target="{target}" TargetMode="{mode}"/>'
    )


def _relationships_xml(*entries: str) -> str:
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(entries)}</Relationships>'


def _build_static_parts(sheet_name: str) -> dict[str, str]:
    content_types = {
        "workbook": "sheet.main",
        "worksheets/sheet1": "worksheet",
        "styles": "styles",
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part}.xml" ContentType="{_CONTENT_TYPE_PREFIX}.{content_type}+xml"/>'
        for part, content_type in content_types.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides}</Types>"
        ),
        "_rels/.rels": _relationships_xml(
            _relationship_xml("r1", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            f'<sheet name="{sheet_name}" sheetId="1" r:id="r1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            _relationship_xml("r1", "worksheet", "worksheets/sheet1.xml"),
            _relationship_xml("r2", "styles", "styles.xml"),
        ),
        "xl/styles.xml": _stylesheet_xml(),
    }


def _stylesheet_xml() -> str:
    fonts = [
        f'<font>{props}<sz val="11"/><name val="Calibri"/></font>'
        for props in _FONTS.values()
    ]
    # The XLSX format reserves the first two fills.
    fills = [
        f'<fill><patternFill patternType="{name}"/></fill>'
        for name in ("none", "gray125")
    ]
    formats = []
    for font, colour, alignment in _STYLES.values():
        font_id = list(_FONTS).index(font)
        fill_id = len(fills) if colour else 0
        formats.append(
            f'<xf fontId="{font_id}" fillId="{fill_id}" applyFont="1" applyFill="1" '
            f'applyAlignment="1"><alignment horizontal="{alignment}"/></xf>'
        )
        if colour:
            fills.append(
                f'<fill><patternFill patternType="solid"><fgColor rgb="FF{colour.upper()}"/>'
                "</patternFill></fill>"
            )
    return (
        f'<styleSheet xmlns="{_MAIN_NS}">'
        f"<fonts>{''.join(fonts)}</fonts><fills>{''.join(fills)}</fills>"
        "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
        f"<cellXfs>{''.join(formats)}</cellXfs></styleSheet>"
    )
