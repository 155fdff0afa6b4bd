"""Tests for the shuffle volume, task count and task size of jobs."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from pricewatch.models.persistence import violation_persistence_model
from pricewatch.operators import evaluation
from pricewatch.plans.history.loading import export_history_upsert
from pricewatch.plans.history.maintenance import (
    excluded_listing_purge,
    history_migration,
)
from pricewatch.plans.quality.feed import snapshot_quality_profile
from pricewatch.plans.reports.refresh import streak_report_refresh
from pricewatch.plans.reports.traces import streak_report_trace
from pricewatch.storage.drop_folder import DropFolder, stored_name
from pricewatch.storage.parquet import write_partitioned_by_day, replacing
from pricewatch.streaming.ledger import stream_ledger_folder
from tests.support import (
    Stop,
    list_data_files,
    make_export_row,
    sighting,
    write_rows,
)

NUM_LISTINGS = 1_000
NUM_DAYS = 28
NUM_SNAPSHOT_ROWS = NUM_LISTINGS * NUM_DAYS


def listing(index, day, price=90, length=1):
    """Build a synthetic snapshot row with an incompressible product name."""
    product_name = "".join(
        uuid.uuid5(uuid.NAMESPACE_URL, f"{index}/{n}").hex for n in range(length)
    )
    return sighting(
        day, price, listing_id=f"L{index}", seller=f"S{index}", product=product_name
    )


@pytest.fixture
def footprint(spark, configured):
    """Return a function that runs a job without auto-broadcast and aggregates its stage metrics."""

    def measure(job, data_dir):
        jvm_context = spark.sparkContext._jsc.sc()
        first_job_id = jvm_context.dagScheduler().nextJobId()
        with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job(spark, data_dir).write.format("noop").mode("append").save()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        job_infos = map(
            tracker.getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().nextJobId()),
        )
        stage_ids = {
            stage_id for info in job_infos if info for stage_id in info.stageIds
        }
        # Skipped stages are quickly evicted from the status store in a long-running session.
        retained_ids = filter(tracker.getStageInfo, stage_ids)
        stages = [
            jvm_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in retained_ids
        ]
        executed_stages = [
            (stage, num_tasks)
            for stage in stages
            if (num_tasks := stage.numCompleteTasks())
        ]
        return SimpleNamespace(
            shuffled_bytes=sum(stage.shuffleWriteBytes() for stage in stages),
            shuffled_rows=sum(stage.shuffleWriteRecords() for stage in stages),
            task_rows=max(
                (stage.shuffleWriteRecords() + stage.outputRecords()) / num_tasks
                for stage, num_tasks in executed_stages
            ),
            most_tasks=max(num_tasks for _, num_tasks in executed_stages),
        )

    return measure


def test_late_row_upsert_does_not_shuffle_history(tables, footprint):
    data_dir = tables(
        listing_snapshots=[
            listing(index, 13 + index % 2) for index in range(NUM_SNAPSHOT_ROWS)
        ],
        listing_exports=[make_export_row(1, 14)],
    )
    assert (
        footprint(export_history_upsert, data_dir).shuffled_rows
        < 1.1 * NUM_SNAPSHOT_ROWS
    )


def test_partitioned_write_produces_one_file_per_day(spark, out):
    date_expr = "date_add('2025-03-01', int(id % 5)) AS snapshot_date"
    write_partitioned_by_day(
        spark.range(400, numPartitions=8).selectExpr("id", date_expr),
        str(out),
        replacing,
    )
    assert len(list_data_files(out)) == 5


def test_small_tasks_restores_config_after_failure(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 1)
    original_conf = spark.conf.getAll
    with pytest.raises(Stop), evaluation.small_tasks(spark.range(500)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        raise Stop
    assert spark.conf.getAll == original_conf


@pytest.fixture
def wordy_dir(tables):
    """Write four weeks of unchanged offers with 256-byte product names, plus one late row."""
    rows = [
        listing(n, day, length=8)
        for day in range(1, NUM_DAYS + 1)
        for n in range(NUM_LISTINGS)
    ]
    return tables(listing_snapshots=rows, listing_exports=[make_export_row(1, 14)])


def test_refresh_shuffles_full_rows_about_once_per_report(wordy_dir, footprint):
    assert (
        footprint(streak_report_refresh, wordy_dir).shuffled_bytes
        < 4 * 256 * NUM_SNAPSHOT_ROWS
    )


@pytest.fixture
def task_growth(spark, tables, footprint, monkeypatch):
    """Return a function that measures a job's task size growth factor with 4x the history files."""
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 1_000)

    def write_history(num_files):
        data_dir = tables()
        table_path = Path(data_dir, "listing_snapshots.parquet")
        table_path.unlink()
        for file_index in range(num_files):
            rows = [
                listing(file_index * 250 + n, day)
                for n in range(250)
                for day in (1, 2, 3, 4)
            ]
            write_rows(table_path / f"{file_index}.parquet", "listing_snapshots", rows)
        return data_dir

    def measure_growth(job):
        cores = spark.sparkContext.defaultParallelism
        base_rows, scaled_rows = (
            footprint(job, write_history(num_files)).task_rows
            for num_files in (cores, 4 * cores)
        )
        return scaled_rows / base_rows

    return measure_growth


def test_purge_task_size_does_not_grow_with_history(task_growth):
    assert task_growth(excluded_listing_purge) < 1.5


def test_migration_task_size_does_not_grow_with_history(task_growth):
    assert task_growth(history_migration) < 1.5


def test_persistence_model_task_size_does_not_grow_with_history(task_growth):
    assert task_growth(violation_persistence_model) < 1.5


def test_stream_does_not_launch_one_task_per_file(tables, footprint):
    files = [
        {"file_name": f"{index}.txt", "file_bytes": b"line"} for index in range(400)
    ]
    assert (
        footprint(stream_ledger_folder, tables(ledger_files=files)).most_tasks
        < len(files) / 2
    )


def test_file_name_lookup_is_limited_to_current_batch(spark, out):
    files_df = spark.createDataFrame(
        [("a", b"1"), ("b", b"2")], ["file_name", "file_bytes"]
    )
    folder = DropFolder(spark, str(out))
    folder.place(files_df)
    stored_names_df = files_df.select(stored_name())
    first_name, second_name = (row.file_name for row in stored_names_df.collect())
    resolved_df = folder.with_delivered_names(
        stored_names_df, only=[f"{out}/{first_name}"]
    )
    assert {row.file_name for row in resolved_df.collect()} == {"a", second_name}


def test_trace_does_not_shuffle_product_names(wordy_dir, footprint):
    assert (
        footprint(streak_report_trace, wordy_dir).shuffled_bytes
        < 128 * NUM_SNAPSHOT_ROWS
    )


def test_quality_profile_task_size_does_not_grow_with_history(task_growth):
    assert task_growth(snapshot_quality_profile) < 1.5
