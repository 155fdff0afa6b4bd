"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import random
import time
from codecs import BOM_UTF8
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType
from pricewatch.operators.ledger import reject_malformed
from pricewatch.storage.versions import KeyedTable
from pricewatch.streaming.ledger import stream_ledger_folder
from pricewatch.streaming.runner import TriggerConfig
from pricewatch.streaming.sellers import stream_seller_directory
from tests.messy_tables import generate_messy_tables
from tests.support import (
    Stop,
    assert_matches_statement,
    assert_same_rows,
    march_date,
    numbered,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
    sighting,
    split_lines,
    stored_rows,
    write_rows,
)

STREAMED_TABLES = {
    "stream_export_ingest": ["listing_exports"],
    "stream_restricted_alerts": ["listing_exports"],
    "stream_violation_state": ["listing_snapshots"],
    "stream_weekly_seller_violations": ["listing_snapshots"],
    "stream_seller_directory": ["listing_snapshots"],
    "stream_notice_followups": ["notice_log", "restricted_snapshots"],
}


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail the stream once, after batch 1 is written but before its checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    batches_to_fail = {1}

    def patched_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in batches_to_fail:
                batches_to_fail.clear()
                raise Stop

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.usefixtures("stop_after_second_batch")
def test_ledger_files_are_loaded_exactly_once(spark, tables, out):
    files = generate_messy_tables()["ledger_files"]
    stream_ledger_folder(spark, tables(ledger_files=files[:4]), str(out))
    with pytest.raises(StreamingQueryException, match="Stop"):
        stream_ledger_folder(spark, tables(ledger_files=files[:7]), str(out))
    totals_df = stream_ledger_folder(spark, tables(ledger_files=files), str(out))

    lines = [
        row
        for f in files
        for row in numbered(split_lines(f["file_bytes"]), f["file_name"])
    ]
    reference_dir = tables(ledger_files=files, ledger_lines=lines)
    expected_sql = """
        SELECT file_name, (SELECT count(*) FROM ledger_lines WHERE file_name = f.file_name),
               count(e.line_no), count(*) FILTER (suspect),
               (SELECT count(*) FROM {{ledger_rejects}} WHERE file_name = f.file_name),
               coalesce(sum(debit), 0), coalesce(sum(credit), 0)
        FROM ledger_files f LEFT JOIN {{ledger_extract}} e USING (file_name)
        GROUP BY f.file_name
    """
    assert_same_rows(totals_df, run_sql(reference_dir, expected_sql).fetchall())
    entries_df, rejects_df = reject_malformed(
        spark.read.parquet(str(out / "live_ledger" / "ledger"))
    )
    assert_matches_statement(entries_df, reference_dir, "ledger_extract")
    assert_matches_statement(rejects_df, reference_dir, "ledger_rejects")


def test_ledger_stream_reads_from_custom_inbox(spark, empty_dir, tmp_path, out):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("first.txt", "second (2).txt"):
        (inbox / name).write_bytes(b"01/03/2025 Venda 1/1/1 A B C 1,50 0,00 Caixa\r")
        totals_df = stream_ledger_folder(spark, empty_dir, str(out), inbox=str(inbox))
    actual = collect_sorted_rows(totals_df, "file_name", "entry_count", "debit_total")
    assert actual == [("first.txt", 1, 1.5), ("second (2).txt", 1, 1.5)]


def test_stream_rejects_source_with_overwritable_date_partitions(spark, tmp_path):
    (tmp_path / "listing_snapshots.parquet" / "snapshot_date=2025-03-14").mkdir(
        parents=True
    )
    with pytest.raises(ValueError, match="days replaced"):
        stream_seller_directory(spark, str(tmp_path))


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, out):
    source_dir = tmp_path / "listing_snapshots.parquet"
    write_rows(source_dir / "0.parquet", "listing_snapshots", [sighting(1)])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            out / "seller_directory" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(poll_every="100 milliseconds")
        future = pool.submit(
            stream_seller_directory, spark, str(tmp_path), str(out), trigger
        )
        try:
            wait_for_batch(0)
            write_rows(source_dir / ".1.parquet", "listing_snapshots", [sighting(2)])
            (source_dir / ".1.parquet").rename(source_dir / "1.parquet")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(
        future.result(), "first_seen_date", "last_seen_date"
    ) == [(march_date(1), march_date(2))]


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, out):
    schema = StructType.fromDDL("key int, value int")
    table = KeyedTable(spark, str(out), schema, ["key"], compact_every=2)
    batches = [[(1, 10), (2, 20)], [(2, None)], [(3, 30)], [(1, 11)], [(3, 31)]]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, schema), batch_id)
    assert table.full_copies.versions() == [1, 3]
    assert collect_sorted_rows(table.read()) == [(1, 11), (2, None), (3, 31)]


def test_stream_rejects_versioned_source(spark, tmp_path):
    (tmp_path / "listing_snapshots.parquet" / "version=1").mkdir(parents=True)
    with pytest.raises(ValueError, match="versions"):
        stream_seller_directory(spark, str(tmp_path))


def test_edge_case_inbox_files_are_read_once_without_leaking_temp_data(
    spark, empty_dir, tmp_path, out
):
    inbox = tmp_path / "in box"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    inbox.mkdir()
    entry = b"01/03/2025 Venda 1/1/1 A B C 1,50 0,00 Caixa"
    contents = {
        "a*.txt": entry,
        "ab.txt": entry,
        "[it's]": BOM_UTF8 + entry,
        "{%+}": BOM_UTF8,
    }
    for name, content in contents.items():
        (inbox / name).write_bytes(content)
    checkpoints_before = set(checkpoint_dir.glob("*/*"))

    totals_df = stream_ledger_folder(
        spark, empty_dir, str(out), TriggerConfig(2), inbox=str(inbox)
    )

    assert collect_sorted_rows(totals_df, "file_name", "line_count", "entry_count") == [
        ("[it's]", 1, 0),
        ("a*.txt", 1, 1),
        ("ab.txt", 1, 1),
        ("{%+}", 1, 0),
    ]
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
    assert len(stored_rows(out / "live_ledger" / "staging" / "lines")) <= 2


def test_restart_does_not_rewrite_existing_inbox_files(spark, tables, out):
    data_dir = tables(ledger_files=[{"file_name": "a.txt", "file_bytes": b"line"}])
    mtimes = []
    for _ in range(2):
        stream_ledger_folder(spark, data_dir, str(out))
        mtimes += [
            file.stat().st_mtime_ns
            for file in (out / "live_ledger" / "inbox").iterdir()
        ]
    assert len(mtimes) == 2
    assert mtimes[0] == mtimes[1]


def test_keyed_table_point_lookup_skips_most_rows(spark, out):
    df = spark.range(400_000, numPartitions=1).selectExpr("id AS key", "id AS value")
    table = KeyedTable(spark, str(out), df.schema, ["key"])
    table.upsert(df, 0)
    result_df = table.read(keys_of=spark.range(7, 8).toDF("key"))
    assert result_df.collect() == [(7, 7)]
    assert 0 < count_scanned_rows(result_df) < 100_000
