"""Tests for exported workbooks and notice emails, verified with independent parsers."""

import email
import email.policy
import io
import zipfile
from xml.etree import ElementTree

from pricewatch.operators.notices import Wording
from pricewatch.plans.ledger.extraction import ledger_workbook_export
from pricewatch.plans.notices.messages import notice_message_export
from pricewatch.plans.reports.workbooks import (
    client_workbook_export,
)
from tests.support import collect_sorted_rows, run_sql, sighting, state_row

RUN_FOLDER = "run_date=2025-03-14"


class Workbook:
    """Minimal reader for a single-sheet XLSX file."""

    def __init__(self, file):
        with zipfile.ZipFile(file) as archive:
            parts = {
                name: ElementTree.fromstring(archive.read(name))
                for name in archive.namelist()
            }
        self.styles = parts["xl/styles.xml"]
        sheet = parts["xl/worksheets/sheet1.xml"]
        self.cells = sheet.findall(".//{*}row")
        assert [int(row.get("r")) for row in self.cells] == list(
            range(1, len(self.cells) + 1)
        )
        self.rows = [["".join(cell.itertext()) for cell in row] for row in self.cells]
        self.merged = [merge.get("ref") for merge in sheet.findall(".//{*}mergeCell")]
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in parts["xl/worksheets/_rels/sheet1.xml.rels"]
        }
        self.links = {}
        for link in sheet.findall(".//{*}hyperlink"):
            cell_ref, rel_id = link.attrib.values()
            self.links[cell_ref] = targets[rel_id]

    def fill(self, row_no, column_no):
        style = self.styles.find("{*}cellXfs")[
            int(self.cells[row_no - 1][column_no - 1].get("s"))
        ]
        colour = self.styles.find("{*}fills")[int(style.get("fillId"))].find(
            ".//{*}fgColor"
        )
        return None if colour is None else colour.get("rgb")


def make_single_client_tables(tables, **extra_tables):
    return tables(
        restricted_snapshots=[
            sighting(
                14, seller_group="Ação & Cia-Rui", url='https://shop.example/?a=1&b="2"'
            ),
            sighting(
                14, seller_group="Ação & Cia-Rui", listing_id="L2", url="shop.example/2"
            ),
        ],
        restricted_state=[state_row("L1", days=1), state_row("L2", days=5)],
        **extra_tables,
    )


def test_client_workbook_has_banners_links_and_colours(spark, tables, out):
    (entry,) = client_workbook_export(
        spark, make_single_client_tables(tables), str(out)
    ).collect()
    workbook = Workbook(out / "client_workbooks" / RUN_FOLDER / entry.path)

    assert (entry.file_name, entry.client, entry.row_count) == (
        "Ação_&_Cia.xlsx",
        "Ação & Cia",
        2,
    )
    assert [row[0] for row in workbook.rows] == [
        *("Restricted products - 14/03/2025", "", ""),
        *("Representante: Rui", "Cliente: Ação & Cia", "codigo", "P1", "P1", ""),
    ]
    assert workbook.rows[7][3:] == [
        "Shop",
        "90.00",
        "100.00",
        "-10.0",
        "12/03/2025",
        "5",
    ]
    assert workbook.merged == ["A4:I4", "A5:I5"]
    assert workbook.links == {
        "C7": 'https://shop.example/?a=1&b="2"',
        "C8": "https://shop.example/2",
    }
    assert [workbook.fill(4, 1), workbook.fill(5, 1)] == ["FFFFFF00", "FFADD8E6"]
    assert [workbook.fill(7, 7), workbook.fill(7, 8), workbook.fill(8, 9)] == [
        None,
        "FFE2F2D3",
        "FFFF7E7E",
    ]


def test_long_report_is_split_across_workbooks(spark, messy_dir, out):
    manifest = client_workbook_export(
        spark, messy_dir, str(out), rows_per_file=4
    ).collect()
    expected = run_sql(
        messy_dir, "SELECT report_key FROM {{restricted_client_reports}}"
    ).fetchall()

    actual = []
    for entry in manifest:
        workbook = Workbook(out / "client_workbooks" / RUN_FOLDER / entry.path)
        data_rows = [
            row for row in workbook.rows if len(row) == 9 and row[0] != "codigo"
        ]
        assert len(data_rows) == entry.row_count <= 4
        assert workbook.rows[4][0].startswith("Cliente: ")
        actual += [(entry.report_key,)] * len(data_rows)
    assert max(entry.part for entry in manifest) > 1
    assert sorted(actual) == sorted(expected)


def test_ledger_workbooks_contain_all_entries_in_order(
    spark, configured, messy_dir, out
):
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        manifest_df = ledger_workbook_export(spark, messy_dir, str(out))
    workbooks = {
        name: Workbook(out / "ledger_workbooks" / path)
        for name, path in collect_sorted_rows(manifest_df, "ledger_file", "path")
    }
    expected_sql = """
        SELECT file_name, entry_date_text, batch_ref, debit::TEXT
        FROM {{ledger_extract}} ORDER BY file_name, line_no
    """
    actual = [
        (name, row[0], row[2], row[6])
        for name, workbook in workbooks.items()
        for row in workbook.rows[1:]
    ]
    assert actual == run_sql(messy_dir, expected_sql).fetchall()
    assert all(
        workbook.rows[0][:2] == ["Data", "Histórico"] for workbook in workbooks.values()
    )


def test_email_contains_notice_and_workbook_attachment(spark, tables):
    # The addresses and the header injection attempt are synthetic test data.
    cc_addresses = ["b@example.com", "", "c@example.com,\r\nBcc: d@example.com"]
    recipients = [
        {
            "address": "a@example.com",
            "attachment_path": "x\\Ação_&_Cia.xlsx",
            "cc": cc_addresses,
        },
        {"address": "z@example.com", "attachment_path": "x\\Other.xlsx"},
    ]
    notice_config = Wording(
        "us@example.com", "Atenção: anúncios de produtos restritos", "<p>Olá, {0}</p>"
    )
    messages_df = notice_message_export(
        spark,
        make_single_client_tables(tables, notice_recipients=recipients),
        wording=notice_config,
    )

    (_, status, raw_message), skipped_row = collect_sorted_rows(
        messages_df, "address", "status", "message"
    )
    message = email.message_from_string(raw_message, policy=email.policy.default)
    (attachment,) = message.iter_attachments()
    assert (status, skipped_row) == ("ready", ("z@example.com", "missing_report", None))
    assert (message["From"], message["To"]) == ("us@example.com", "a@example.com")
    assert "Bcc" not in message
    assert message["Subject"] == "Atenção: anúncios de produtos restritos (14/03/2025)"
    assert message.get_body().get_content() == "<p>Olá, Ação &amp; Cia</p>"
    assert attachment.get_filename() == "Ação_&_Cia.xlsx"
    assert Workbook(io.BytesIO(attachment.get_content())).rows[4] == [
        "Cliente: Ação & Cia"
    ]
    assert max(map(len, raw_message.splitlines())) < 998


def test_status_distinguishes_edited_corrupt_and_missing_attachments(
    spark, tables, tmp_path
):
    # Two synthetic workbooks: one as a spreadsheet application would save it, and one corrupt.
    with zipfile.ZipFile(tmp_path / "edited 1%.xlsx", "w") as archive:
        parts = {
            "workbook.xml": (
                '<w xmlns:r="r"><sheet name="Capa" r:id="a"/><sheet name="Resumo" r:id="b"/></w>'
            ),
            "_rels/workbook.xml.rels": '<r><Relationship Id="b" Target="worksheets/s2.xml"/></r>',
            "sharedStrings.xml": "<x><si/><si><r><t>Cliente: </t></r><r><t>Ana</t></r></si></x>",
            "worksheets/s2.xml": '<s><row r="5"><c r="A5" t="s"><v>1</v></c></row></s>',
        }
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    (tmp_path / "broken.xlsx").write_bytes(b"not a workbook")
    file_names = ["broken.xlsx", "edited 1%.xlsx", "gone.xlsx"]
    recipients = [
        {"address": f"{name[0]}@example.com", "attachment_path": name}
        for name in file_names
    ]

    messages_df = notice_message_export(
        spark, tables(notice_recipients=recipients), attachment_folder=str(tmp_path)
    )
    assert collect_sorted_rows(messages_df, "address", "status", "client") == [
        ("b@example.com", "missing_client", None),
        ("e@example.com", "ready", "Ana"),
        ("g@example.com", "missing_report", None),
    ]
