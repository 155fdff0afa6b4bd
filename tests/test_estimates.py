"""Tests that sketches and samples stay within their documented error bounds."""

import math
import statistics

import pytest

from pricewatch.plans.scorecards.exact import violation_audit_sample
from pricewatch.plans.scorecards.sketches import (
    approx_heavy_offenders,
)
from tests.messy_tables import generate_messy_tables
from tests.support import collect_sorted_rows, run_sql, sighting, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write input tables whose cardinality is too high for any of the sketches to be exact."""
    snapshots = [
        sighting(
            1 + n % 28,
            n % 397 / 4,
            listing_id=f"L{n}",
            seller=f"S{n if n % 3 else n % 300}",
        )
        for n in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), listing_snapshots=snapshots)


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_heavy_offenders_are_complete_and_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT dimension, item, count(*), sum(count(*)) OVER (PARTITION BY dimension)
        FROM (UNPIVOT (FROM listing_snapshots WHERE price < suggested_price AND price_diff < 0)
              ON seller, seller_group, product_code INTO NAME dimension VALUE item)
        GROUP BY dimension, item
    """
    exact_counts = {row[:2]: row[2:] for row in run_sql(data_dir, exact_sql).fetchall()}
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_heavy_offenders(spark, data_dir))
    }

    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        count, exact_total = exact_counts[key]
        assert total == exact_total
        assert count >= 0.001 * total >= abs(estimate - count)


def test_audit_sample_depends_on_seed_not_row_order(spark, tables, messy_dir):
    reversed_dir = tables(
        listing_snapshots=generate_messy_tables()["listing_snapshots"][::-1]
    )
    sample = collect_sorted_rows(violation_audit_sample(spark, messy_dir))
    assert collect_sorted_rows(violation_audit_sample(spark, reversed_dir)) == sample
    assert (
        collect_sorted_rows(violation_audit_sample(spark, messy_dir, seed=1)) != sample
    )
