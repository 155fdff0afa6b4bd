"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from pricewatch.catalog import discover_jobs
from pricewatch.cli import build_parser, main
from pricewatch.functions.dates import run_date
from tests.support import stored_rows


def test_help_lists_every_job():
    jobs = discover_jobs()
    help_text = build_parser(jobs).format_help()
    assert all(name in help_text for name in jobs)


def test_run_date_defaults_to_today():
    options = build_parser(discover_jobs()).parse_args(
        ["notice_outbox", "--data", "a", "--out", "b"]
    )
    assert abs((options.as_of - run_date()).days) <= 1


@pytest.mark.usefixtures("spark")
def test_options_are_passed_to_job(messy_dir, out):
    path_args = ["--data", messy_dir, "--out", str(out)]
    main(["notice_outbox", *path_args, "--as-of", "2025-03-10", "--subject", "Aviso"])
    notices = stored_rows(out / "outbox" / "run_date=2025-03-10")
    assert {notice["subject"] for notice in notices} == {"Aviso (10/03/2025)"}


@pytest.mark.usefixtures("spark")
def test_query_result_is_written_under_job_name(messy_dir, out):
    main(
        ["top_offending_sellers", "--data", messy_dir, "--out", str(out), "--top", "2"]
    )
    assert {row["rank_no"] for row in stored_rows(out / "top_offending_sellers")} == {
        1,
        2,
    }


def test_run_cleans_up_only_its_own_checkpoint_dir(spark, messy_dir, out):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_root / "pricewatch-of-another-run").mkdir()
    main(["undercut_followers", "--data", messy_dir, "--out", str(out)])
    assert [folder.name for folder in checkpoint_root.glob("pricewatch-*")] == [
        "pricewatch-of-another-run"
    ]
