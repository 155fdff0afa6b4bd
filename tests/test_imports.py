"""Tests for importing database dumps and archived workbooks. All corrupt data is synthetic."""

import io
import zipfile
from decimal import Decimal

from pricewatch.cli import main
from pricewatch.plans.history.importing import database_import
from pricewatch.plans.reports.archive import report_archive_import
from pricewatch.plans.reports.daily import daily_violation_summary
from pricewatch.plans.reports.workbooks import client_workbook_export
from tests.support import (
    assert_same_rows,
    march_date,
    collect_sorted_rows,
    sighting,
    state_row,
    stored_rows,
)


def make_dump_row(file_name, content, table_name="dados_marketplace"):
    return {"file_name": file_name, "table_name": table_name, "file_bytes": content}


def workbook(rows, sheet_name="Resumo"):
    sheet_rows = "".join(
        f'<row r="{row_no}">{xml}</row>' for row_no, xml in rows.items()
    )
    parts = {
        "workbook.xml": f'<w xmlns:r="r"><sheet name="{sheet_name}" r:id="a"/></w>',
        "_rels/workbook.xml.rels": '<r><Relationship Id="a" Target="/xl/s.xml"/></r>',
        "sharedStrings.xml": "<x><si><r><t>Cliente: </t></r><r><t>Ana </t></r></si></x>",
        "s.xml": f"<s>{sheet_rows}</s>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def text(cell_ref, value):
    return f'<c r="{cell_ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def test_dump_import_casts_valid_records_and_quarantines_malformed(
    spark, configured, tables, out
):
    malformed = [b'1,a"b,,', b'1,"open,,', b"1,caf\xe9,,", b"1,L,,,", b'1,"a"b,,', b" "]
    lines = [
        b'\xef\xbb\xbf"preco",id_anuncio,extra,data',
        b'"-1.005", 007,x,4/3/2025',
        b"",
        b'12e-1,"a,""\xc3\xa7""\rb",,31/02/2025',
        b'"1,5","",,',
        b"1e16,,,",
        b"1e-999999999,tiny,,",
        *malformed,
    ]
    dumps = [
        make_dump_row("a*.csv", b"\r\n".join(lines)),
        make_dump_row(
            "b.csv", b"\ndias_irregular,id_anuncio\n2.5,L1\n2.5,L1\n", "irregularidades"
        ),
        make_dump_row("c.csv", b"id_anuncio\nid_anuncio\n", "unheard_of"),
        make_dump_row("empty.csv", b""),
    ]
    with configured({"spark.sql.files.maxPartitionBytes": "50"}):
        for _ in range(2):
            records_df = database_import(spark, tables(database_dumps=dumps), str(out))

    columns = [
        "file_name",
        "malformed",
        "listing_id",
        "snapshot_date",
        "price",
        "violation_days",
    ]
    expected = [
        ("a*.csv", False, " 007", march_date(4), Decimal("-1.01"), None),
        ("a*.csv", False, 'a,"ç"\rb', None, Decimal("1.2"), None),
        ("a*.csv", False, "", None, None, None),
        ("a*.csv", False, None, None, None, None),
        ("a*.csv", False, "tiny", None, 0, None),
        *[("a*.csv", True, None, None, None, None)] * len(malformed),
        *[("b.csv", False, "L1", None, None, 3)] * 2,
        ("c.csv", False, "id_anuncio", None, None, None),
    ]
    assert_same_rows(records_df.select(columns), expected)
    assert sorted(row["record"] for row in stored_rows(out / "quarantine")) == sorted(
        malformed
    )


def test_cli_dump_import_produces_report_input(spark, tmp_path, out):
    dump_dir = tmp_path / "dumps"
    (dump_dir / "irregularidades").mkdir(parents=True)
    (dump_dir / "irregularidades" / "1.csv").write_text(
        "id_anuncio,data_irregular,dias_irregular\nL1,12/3/2025,3"
    )
    (dump_dir / "dados_marketplace_1.csv").write_text(
        "id_anuncio,data,grupo_nome\nL1,14/03/2025,A-B"
    )
    (dump_dir / "irregularidades_restritos.csv").write_text("id_anuncio\nL1")

    main(
        [
            "database_import",
            "--data",
            "-",
            "--dump-folder",
            str(dump_dir),
            "--out",
            str(out),
        ]
    )

    summary_df = daily_violation_summary(spark, str(out))
    summary_rows = collect_sorted_rows(
        summary_df, "client", "first_violation_date", "severity"
    )
    assert summary_rows == [("A", march_date(12), "high")]
    assert (out / "listing_snapshots.parquet" / "snapshot_date=2025-03-14").is_dir()


def test_archive_import_forward_fills_section_headers_and_lists_bad_files(
    spark, tables, out
):
    rows = {
        1: text("A1", "Old title 07/03/2025"),
        2: text("B2", "before any banner"),
        6: text("A6", "Representante: Rui"),
        7: '<c r="A7" t="s"><v>0</v></c>',
        8: text("A8", "codigo") + text("B8", "nome"),
        9: '<c r="A9"><v>953</v></c><c r="E9"><f>1+1</f><v>2.675</v></c>'
        + text("F9", "100")
        + text("H9", "1/3/2025")
        + '<c r="I9"><v>2.5</v></c>',
        10: text("A10", "note")
        + text("B10", " ")
        + text("J10", "note")
        + text("AB10", "note"),
        11: text("A11", "Cliente:"),
        12: '<c r="D12" t="e"><v>#REF!</v></c>',
    }
    contents = {
        "a.xlsx": workbook(rows),
        "cut.xlsx": workbook(rows)[:200],
        "renamed.xlsx": workbook(rows, "resumo"),
        "torn.xlsx": workbook({**rows, 13: "<c>"}),
    }
    input_dir = tables(
        report_files=[{"file_name": n, "file_bytes": c} for n, c in contents.items()]
    )
    for _ in range(2):
        listings_df = report_archive_import(spark, input_dir, str(out))

    assert set(collect_sorted_rows(listings_df, "file_name", "report_date")) == {
        ("a.xlsx", march_date(7))
    }
    assert collect_sorted_rows(
        listings_df.drop("file_name", "report_date", "url", "price_diff_text")
    ) == [
        (2, None, None, None, "before any banner", *[None] * 5),
        (9, "Rui", "Ana", "953", None, None, Decimal("2.68"), None, march_date(1), 3),
        (12, "Rui", *[None] * 8),
    ]
    unreadable_files = stored_rows(out / "report_archive" / "unreadable_files")
    assert {row["file_name"]: row["problem"] for row in unreadable_files} == {
        "cut.xlsx": "not_a_workbook",
        "renamed.xlsx": "no_report_sheet",
        "torn.xlsx": "damaged",
    }


def test_workbook_export_import_round_trip(spark, tables, out):
    input_dir = tables(
        restricted_snapshots=[sighting(14)], restricted_state=[state_row()]
    )
    client_workbook_export(spark, input_dir, str(out))
    (file,) = out.rglob("*.xlsx")
    listing_fields = (
        "P1",
        "Kettle",
        "https://shop.example/1",
        "Shop",
        90,
        100,
        "-10.0",
        march_date(12),
        2,
    )
    assert collect_sorted_rows(
        report_archive_import(spark, input_dir, workbook_folder=str(file.parent))
    ) == [("Client.xlsx", 7, march_date(14), "Rep", "Client", *listing_fields)]
