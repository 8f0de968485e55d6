"""Test the physical plan properties that jobs need to scale to large inputs."""

import inspect
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from stageflow.audits import constraints
from stageflow.jobs import JOBS
from stageflow.operators.cleaning import clean_rows
from stageflow.operators.constraints import ConstraintError
from stageflow.operators.dimensions import distinct_associates
from stageflow.operators.merge import filter_changed_rows
from stageflow.operators.tickets import build_ticket_batch, plan_ticket_upserts
from stageflow.plans.facts import stage_delta_rows
from stageflow.plans.files import extract_file_metadata
from stageflow.reports.dashboards import KpiFilter, filter_kpis
from stageflow.schemas import CLIENTS, FACTS, SHEET, WORK_IN_PROGRESS
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, open_target_warehouse
from stageflow.workflow import DEFAULT_RUN_TIME
from tests.support.tables import (
    get_query_plan,
    collect_sorted_rows,
    session_settings,
    write_tables,
)

READ_ONLY_JOBS = [
    job
    for job in JOBS.values()
    if not {"warehouse_dir", "database"} & set(inspect.signature(job).parameters)
    and "predict" not in job.__name__
]
WRITING_JOBS = [
    JOBS[name]
    for name in (
        "kpi_change_feed",
        "merge_workbooks",
        "migrate_warehouse",
        "rebuild_facts",
        "stream_reupload_bursts",
    )
]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent Parquet write, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def source(spark, samples) -> Iterator[Warehouse]:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield Warehouse(spark, samples / "sf0.001")


@pytest.mark.parametrize(
    "job", READ_ONLY_JOBS + WRITING_JOBS, ids=lambda job: job.__name__
)
def test_job_avoids_cross_joins_and_row_wise_python_udfs(
    spark, source, written_plans, job
):
    plans = [get_query_plan(job(spark, source.root)), *written_plans]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_key_check_bounds_partition_size_despite_low_shuffle_partitions(
    spark, empty_dir, tmp_path
):
    tables = {name for names, _ in constraints.UNIQUE_KEYS.values() for name in names}
    warehouse = open_target_warehouse(spark, empty_dir, tmp_path / "source", *tables)
    warehouse.write(FACTS, spark.range(2_000_000).selectExpr("id DIV 2 AS fact_id"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        original_conf = spark.conf.getAll
        summary_df = constraints.check_keys(spark, warehouse.root, tmp_path / "target")
        assert spark.conf.getAll == original_conf and summary_df.sparkSession is spark
    assert collect_sorted_rows(summary_df.filter("rule = 'fact_id'")) == [
        ("fact_id", 2_000_000, 0, 1_000_000, 1_000_000, False)
    ]
    duplicates_df = (
        Warehouse(spark, tmp_path / "target")
        .read(constraints.KEY_VIOLATIONS)
        .filter("rule = 'fact_id'")
    )
    (max_rows_per_task,) = max(
        collect_sorted_rows(
            duplicates_df.groupBy("_metadata.file_path").count(), "count"
        )
    )
    assert max_rows_per_task <= 500_000


def test_cleaning_does_not_shuffle(source):
    assert "Exchange" not in get_query_plan(clean_rows(source.read(SHEET)))


def test_watermark_filters_are_pushed_down_and_ticket_tables_are_scanned_once(
    spark, source
):
    plan = get_query_plan(stage_delta_rows(spark, source.root))
    assert len(re.findall(r"PushedFilters: \[.*GreaterThan\(insert_date", plan)) == 2
    assert "remarks" not in plan
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(updated",
        get_query_plan(extract_file_metadata(spark, source.root)),
    )


def test_upsert_prunes_columns_and_rewrites_files_without_shuffle(
    source, tmp_path, written_plans
):
    existing_df = source.read(WORK_IN_PROGRESS)
    upserts_df = plan_ticket_upserts(
        existing_df,
        materialize(build_ticket_batch(source.read(SHEET))),
        DEFAULT_RUN_TIME,
    )
    (table_scan,) = [
        line
        for line in get_query_plan(upserts_df).splitlines()
        if WORK_IN_PROGRESS in line
    ]
    assert "remarks" not in table_scan
    target = open_target_warehouse(
        source.spark, source.root, tmp_path, WORK_IN_PROGRESS
    )
    target.upsert(WORK_IN_PROGRESS, filter_changed_rows(upserts_df), ["ticket_id"])
    assert (
        "LeftAnti" in written_plans[-1]
        and "Exchange hashpartitioning" not in written_plans[-1]
    )


def test_dashboard_filter_is_pushed_down_to_every_fact_scan(spark, source):
    kpi_filter = KpiFilter(
        clients=[source.read(CLIENTS).dropna().first().client_name],
        teams=["Team Alder"],
    )
    scans = [
        line
        for line in get_query_plan(
            filter_kpis(spark, source.root, {"mine": kpi_filter})
        ).splitlines()
        if FACTS in line
    ]
    assert scans and all(
        re.search(r"PushedFilters: .*EqualTo\(client_id.*In\(associate_id", scan)
        for scan in scans
    )


def test_set_apart_splits_table_without_shuffle(
    spark, tmp_path, unhelpful_session, written_plans
):
    warehouse = Warehouse(spark, tmp_path)
    notes_df = warehouse.write(
        "notes",
        spark.range(500).selectExpr("id * 2 AS remark", "string(id) AS note_id"),
    )
    written_plans.clear()
    warehouse.set_apart("notes", spark.range(100).selectExpr("string(id) AS note_id"))
    rewrite_plans = [plan for plan in written_plans if "remark" in plan]
    assert rewrite_plans and not any(
        "Exchange hashpartitioning" in plan for plan in rewrite_plans
    )
    unmatched_df, matched_df = map(spark.read.parquet, warehouse.paths("notes"))
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        notes_df.filter("remark < 200")
    )
    assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
        notes_df.filter("remark >= 200")
    )


def test_set_apart_enforces_key_constraints(spark, tmp_path):
    tickets = [
        {"ticket_id": ticket_id, "insert_date": DEFAULT_RUN_TIME}
        for ticket_id in ("idle", "idle", "active")
    ]
    warehouse = Warehouse(
        spark, write_tables(tmp_path, work_in_progress=tickets), enforce_keys=True
    )
    original_paths = warehouse.paths(WORK_IN_PROGRESS)
    with pytest.raises(ConstraintError, match="idle"):
        warehouse.set_apart(WORK_IN_PROGRESS, spark.sql("SELECT 'active' AS ticket_id"))
    assert warehouse.paths(WORK_IN_PROGRESS) == original_paths


def test_associate_names_are_deduplicated_before_validation(spark, tmp_path):
    assignees = {
        "catalogue_associate": "Ann",
        "assignee_c": "Unassigned",
        "assignee_u": "-",
    }
    tickets = [
        {"ticket_id": ticket_id, "insert_date": DEFAULT_RUN_TIME} | assignees
        for ticket_id in ("T1", "T2")
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, work_in_progress=tickets))
    names_df = distinct_associates(warehouse.read(WORK_IN_PROGRESS))
    assert "explode" not in get_query_plan(names_df)
    assert collect_sorted_rows(names_df) == [("Ann",), ("Unassigned",)]
