"""Tests for ledger extraction, from raw bytes to parsed entries."""

import random
from decimal import Decimal

import pytest

from pricewatch.errors import ReconciliationError
from pricewatch.operators.ledger import (
    assemble_records,
    drop_noise_lines,
    parse_ledger,
    reject_malformed,
)
from pricewatch.plans.ledger import extraction
from pricewatch.plans.ledger.extraction import ledger_extract, ledger_text_scan
from pricewatch.sources.tables import Tables
from pricewatch.sources.text_files import read_splits, scan_text_lines
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    march_date,
    numbered,
    collect_sorted_rows,
    run_sql,
    split_lines,
    stored_rows,
)

# Synthetic ledger with one entry for each kind of formatting defect in the printout.
LEDGER_TEXT = """\
EXEMPLO LTDA
Período: 01/03/2025 a 31/03/2025
Data       Histórico
Saldo anterior
05/03/2025 Compra de peças 12/345/1 APB MTZ COM 1.234,56 0,00 Fornecedores
EXEMPLO LTDA
    ref. março
06/03/2025 Tarifa 13/1/2 CMG MTZ ADM 0,00 15,9
07/03/2025 Sem lote APB MTZ COM 10,00 0,00 Caixa
08/03/2025 Venda 14/2/1 ACR 101 01 50,00 0,00 Caixa
09/03/2025 Frete 15/3/1 APB MTZ U1 20,00 0,00 Caixa
10/03/2025 Estorno 16/4/1 APB MTZ COM -30,00 0,00 Caixa
11/03/2025 Só texto
12/03/2025X
31/02/2025 Ajuste 17/5/1 APB MTZ COM 5 7 Caixa
"""


def test_extracts_entries_and_rejects_from_ledger_directory(
    spark, empty_dir, tmp_path, out
):
    ledger_dir = tmp_path / "ledgers"
    ledger_dir.mkdir()
    (ledger_dir / "março 1+1.txt").write_bytes(
        LEDGER_TEXT.replace("\n", "\r\n").encode("latin-1")
    )

    entries_df = ledger_extract(
        spark, empty_dir, str(out), "EXEMPLO", text_folder=str(ledger_dir)
    )

    assert set(collect_sorted_rows(entries_df, "file_name", "establishment")) == {
        ("março 1+1.txt", "MTZ")
    }
    detail_columns = ["entry_date", "description", "batch_ref", "business_unit"]
    assert collect_sorted_rows(entries_df, "line_no", *detail_columns) == [
        (5, march_date(5), "Compra de peças", "12/345/1", "COM"),
        (8, march_date(6), "Tarifa", "13/1/2", "ADM"),
        (11, march_date(9), "Frete", "15/3/1", "U"),
        (12, march_date(10), "Estorno", "16/4/1", "COM"),
        (15, None, "Ajuste", "17/5/1", "COM"),
    ]
    assert collect_sorted_rows(
        entries_df, "line_no", "debit", "credit", "counter_account", "suspect"
    ) == [
        (5, Decimal("1234.56"), 0, "Fornecedores ref. março", False),
        (8, 0, Decimal("15.90"), "", False),
        (11, 1, 20, "0,00 Caixa", True),
        (12, 30, 0, "Caixa", True),
        (15, 5, 7, "Caixa", False),
    ]
    quarantined_rows = stored_rows(out / "ledger" / "status=quarantined")
    reject_reasons = {row["line_no"]: row["reject_reason"] for row in quarantined_rows}
    assert reject_reasons == {
        9: "no_batch",
        10: "few_tokens",
        13: "no_amounts",
        14: "no_date",
    }


def test_rerun_overwrites_entries_and_rejects(spark, tables, empty_dir, out):
    ledger_extract(
        spark, tables(ledger_lines=numbered(LEDGER_TEXT.splitlines())), str(out)
    )
    assert len(stored_rows(out)) == 9
    ledger_extract(spark, empty_dir, str(out))
    assert stored_rows(out) == []


def test_dropped_record_fails_reconciliation(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(
        extraction, "parse_ledger", lambda *args: parse_ledger(*args).offset(1)
    )
    with pytest.raises(ReconciliationError):
        ledger_extract(spark, messy_dir)


def test_parser_matches_reference_sql_on_fuzzed_input(spark, tables):
    rng = random.Random(4)
    tokens = [
        "1",
        "23",
        "456",
        ".",
        ".000",
        ",",
        ",50",
        "/",
        "7/8/9",
        " a b ",
        " ",
        "\xa0",
        "-",
    ]
    fuzzed_lines = [
        "01/03/2025 " + "".join(rng.choices(tokens, k=30)) for _ in range(5000)
    ]
    input_dir = tables(ledger_lines=numbered(fuzzed_lines))
    entries_df, rejects_df = reject_malformed(
        parse_ledger(Tables(spark, input_dir).read("ledger_lines"))
    )
    assert assert_matches_statement(entries_df, input_dir, "ledger_extract") > 100
    assert assert_matches_statement(rejects_df, input_dir, "ledger_rejects") > 100


@pytest.mark.parametrize("lines_per_block", [1, 3, 50])
def test_records_do_not_depend_on_block_boundaries(spark, sample_dir, lines_per_block):
    lines_df = drop_noise_lines(Tables(spark, sample_dir).read("ledger_lines"))
    records_df = assemble_records(lines_df, lines_per_block)
    assert_matches_statement(records_df, sample_dir, "ledger_record_assembly")


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_scanned_lines_match_raw_file_content(spark, request, data):
    input_dir = request.getfixturevalue(data)
    expected = [
        (name, line_no, line)
        for name, content in run_sql(input_dir, "FROM ledger_files").fetchall()
        for line_no, line in enumerate(split_lines(content), start=1)
    ]
    assert_same_rows(ledger_text_scan(spark, input_dir), expected)


def test_line_numbers_are_sequential_across_file_splits(spark, configured, tmp_path):
    line_endings = [b"\r\n", b"\n", b"\r", b"\r\n\r\n"]
    content = b"".join(
        b"linha \xe7\x85\x0c %d" % n + line_endings[n % 4] for n in range(3000)
    )
    (tmp_path / "long.txt").write_bytes(content)
    with configured({"spark.sql.files.maxPartitionBytes": "701"}):
        assert (
            read_splits(spark.read, str(tmp_path))
            .select("split_start")
            .distinct()
            .count()
            > 50
        )
        lines_df = scan_text_lines(spark, str(tmp_path))
        assert collect_sorted_rows(lines_df, "line_no", "line") == list(
            enumerate(split_lines(content), start=1)
        )
