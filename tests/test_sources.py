"""Tests for reading each supported input format and resolving the scratch directory."""

import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from pricewatch.errors import MissingColumnsError
from pricewatch.plans.history.loading import export_validation
from pricewatch.sources.dumps import scan_snapshot_dump, scan_state_dump
from pricewatch.sources.scans import scan_recipients, scan_snapshots
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import scratch_folder
from tests.support import march_date, get_physical_plan, collect_sorted_rows, sighting


def test_date_filter_is_pushed_down_for_string_dates(spark, messy_dir):
    assert "PushedFilters: [In(snapshot_date" in get_physical_plan(
        Tables(spark, messy_dir).snapshots(march_date(14))
    )


def test_database_dumps_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "history.csv").write_bytes(
        b"id,data,id_anuncio,cod_produto,produto,preco,preco_sugerido,diferenca_preco_sugerido,"
        b"link,vendedor,grupo_nome\r\n"
        b"1,04/03/2025,007,P1,Kettle,89.995,n/d,-10,https://shop.example/1,Shop,\r\n"
    )
    (tmp_path / "state.csv").write_text(
        "id_anuncio,dias_irregular,data_irregular\n007,2,3/3/2025\n"
    )

    (row,) = scan_snapshot_dump(spark, str(tmp_path / "history.csv")).collect()
    assert row.asDict() == sighting(
        4, listing_id="007", suggested_price=None, seller_group=None
    )
    assert collect_sorted_rows(scan_state_dump(spark, str(tmp_path / "state.csv"))) == [
        ("007", "3/3/2025", 2)
    ]
    with pytest.raises(MissingColumnsError, match="dias_irregular"):
        scan_state_dump(spark, str(tmp_path / "history.csv"))


def test_reads_json_recipients_without_cc_list(spark, tmp_path):
    file = tmp_path / "recipients.json"
    file.write_text(
        json.dumps({"address": "a@example.com", "attachment_path": "A.xlsx"})
    )
    assert collect_sorted_rows(scan_recipients(spark, str(file), "json")) == [
        ("a@example.com", "A.xlsx", [])
    ]


def test_export_validation_raises_on_missing_column(spark, messy_dir, tmp_path):
    exports = pq.read_table(f"{messy_dir}/listing_exports.parquet").drop_columns(
        "preco_sugerido"
    )
    pq.write_table(exports, tmp_path / "listing_exports.parquet")
    with pytest.raises(MissingColumnsError, match="lacks the columns preco_sugerido$"):
        export_validation(spark, str(tmp_path))


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_space_is_local_only_in_local_mode():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(cluster_session, "step").startswith(
        "hdfs:///shared/pricewatch-"
    )
    assert scratch_folder(make_stub_session("local[2]", {}), "step").startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn", {}), "step")
