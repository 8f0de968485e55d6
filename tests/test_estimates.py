"""Tests that approximate aggregations stay within their error bounds."""

import math
import random
from datetime import date

import pytest

from stageflow.reports.sketches import (
    MONTHLY_SKETCHES,
    approx_distinct_rollup,
    approx_duration_quantiles,
    frequent_file_vendors,
)
from stageflow.sources.warehouse import read_table
from tests.support.tables import (
    in_order,
    collect_sorted_rows,
    load_into_duckdb,
    write_tables,
)


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark, data_dir):
    query = """
        SELECT client_id, period, count(*), count(DISTINCT ticket_id), count(DISTINCT vendor_name) FROM (
            SELECT *, unnest([strftime(closed_date, '%Y-%m'), strftime(closed_date, '%Y'), 'all']) AS period
            FROM fact_catalog_activity WHERE closed_date IS NOT NULL
        ) GROUP BY ALL"""
    exact_rows = in_order(load_into_duckdb(data_dir).execute(query).fetchall())
    for estimate, exact in zip(
        collect_sorted_rows(approx_distinct_rollup(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.04, abs=1)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark, tmp_path):
    facts = [
        {"ticket_id": f"T{i % 90_001}", "closed_date": date(2024, 1 + i % 2, 1)}
        for i in range(150_000)
    ]
    input_dir = write_tables(tmp_path / "source", fact_catalog_activity=facts)
    (total_row,) = (
        approx_distinct_rollup(spark, input_dir, tmp_path / "target")
        .filter("period = 'all'")
        .collect()
    )
    assert (total_row.approx_tickets, total_row.approx_vendors) == (
        pytest.approx(90_001, rel=0.03),
        0,
    )
    assert all(
        len(row.tickets) < 17_000
        for row in read_table(spark, tmp_path / "target", MONTHLY_SKETCHES).collect()
    )


def test_approx_quantiles_are_observed_durations_within_rank_error(spark, data_dir):
    query = """SELECT stage_order, year(closed_date) || '-Q' || quarter(closed_date), list_sort(list(duration_hrs))
               FROM fact_catalog_activity WHERE closed_date IS NOT NULL AND duration_hrs >= 0 GROUP BY ALL"""
    groups = sorted(load_into_duckdb(data_dir).execute(query).fetchall())
    for row, (stage, quarter, durations) in zip(
        collect_sorted_rows(approx_duration_quantiles(spark, data_dir)),
        groups,
        strict=True,
    ):
        assert (*row[:3], row[6]) == (stage, quarter, len(durations), durations[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6], strict=True):
            min_rank = math.floor((quantile - 0.005) * len(durations))
            max_rank = math.ceil((quantile + 0.005) * len(durations))
            assert estimate in durations[max(min_rank - 1, 0) : max_rank]


def test_finds_frequent_vendors_in_long_tailed_data(spark, tmp_path):
    names = (
        ["large"] * 9_000
        + ["just enough"] * 60
        + ["too few"] * 59
        + [f"rare{i}" for i in range(20_881)]
    )
    random.Random(6).shuffle(names)
    files = [{"filename": name, "status": "Failed"} for name in [*names, None]]
    files.append({"filename": "too few", "status": "failed"})
    frequent_df = frequent_file_vendors(
        spark, write_tables(tmp_path, file_tracker=files)
    )
    assert collect_sorted_rows(frequent_df) == [
        ("just enough", 60, 30_000),
        ("large", 9_000, 30_000),
    ]


def test_returns_no_frequent_vendors_without_failed_files(spark, empty_dir):
    assert frequent_file_vendors(spark, empty_dir).isEmpty()
