"""Tests that jobs with a SQL equivalent return the same rows as their reference queries."""

import pytest
from stageflow.audits.constraints import check_foreign_keys, check_keys
from stageflow.audits.inputs import (
    backfilled_durations,
    sheet_column_profile,
    sheet_export_diff,
)
from stageflow.audits.loads import (
    ignored_edits,
    load_counts,
    objects_missed_by_mark,
    tickets_held_by_quarantine,
)
from stageflow.audits.stored import (
    fact_drift_audit,
    file_completed_tickets,
    milestone_order_violations,
    reopened_tickets,
    unmatched_lookups,
)
from stageflow.plans import sql as plan_sql
from stageflow.plans.amendments import move_associates
from stageflow.plans.dimensions import assign_teams, sync_dimensions
from stageflow.plans.facts import (
    rebuild_facts,
    reconcile_with_files,
    stage_delta_rows,
    update_facts,
)
from stageflow.plans.files import (
    extract_file_metadata,
    recover_missed_objects,
    upsert_file_tracker,
)
from stageflow.plans.intake import clean_ticket_sheet
from stageflow.plans.marks import advance_marks
from stageflow.plans.migration import migrate_warehouse
from stageflow.plans.setup import date_dimension, init_warehouse, seed_lookups
from stageflow.plans.tickets import (
    export_route_csvs,
    sync_tickets,
    upsert_partial_columns,
)
from stageflow.reports.dashboards import (
    associate_kpis,
    client_kpis,
    filter_kpis,
    kpi_filter_cube,
    team_kpis,
)
from stageflow.reports.outcomes import (
    completion_curve,
    product_yield,
    stage_funnel,
    ticket_status_history,
)
from stageflow.reports.trends import (
    calendar_rollup,
    client_monthly_trend,
    daily_stage_backlog,
    monthly_top_associates,
)
from stageflow.reports.turnaround import (
    open_ticket_aging,
    stage_bottlenecks,
    stage_handoffs,
    ticket_lead_times,
)
from stageflow.reports.uploads import (
    client_file_uploads,
    team_file_management,
    upload_confirmation_lag,
    vendor_file_coverage,
)
from stageflow.reports.workload import associate_peak_load, team_workload_balance
from stageflow.streaming.confirmations import stream_upload_confirmations
from stageflow.streaming.files import (
    stream_file_tracker,
    stream_hourly_uploads,
    stream_reupload_bursts,
)
from stageflow.streaming.tickets import stream_client_progress
from tests.support.tables import (
    assert_matches_sql,
    collect_sorted_rows,
    load_into_duckdb,
)


def assert_ids_are_preserved_or_new(id_pairs: list[tuple[int, int | None]]) -> None:
    old_ids = [old_id for _, old_id in id_pairs if old_id is not None]
    assert len({new_id for new_id, _ in id_pairs}) == len(id_pairs)
    assert all(
        new_id > max(old_ids, default=0) if old_id is None else new_id == old_id
        for new_id, old_id in id_pairs
    )


def test_sync_dimensions_inserts_missing_members_with_new_ids(spark, data_dir):
    members_df = sync_dimensions(spark, data_dir)
    assert_matches_sql(
        members_df.drop("member_id"),
        load_into_duckdb(data_dir),
        plan_sql.DIMENSION_MEMBERS,
    )
    for dimension in ("associate", "client", "team"):
        assert_ids_are_preserved_or_new(
            collect_sorted_rows(
                members_df.filter(members_df.dimension == dimension),
                "member_id",
                "stored_id",
            )
        )


def test_update_facts_preserves_existing_ids(spark, data_dir):
    facts_df = update_facts(spark, data_dir)
    assert_matches_sql(
        facts_df.drop("fact_id"), load_into_duckdb(data_dir), plan_sql.UPDATED_FACTS
    )
    assert_ids_are_preserved_or_new(
        collect_sorted_rows(facts_df, "fact_id", "stored_fact_id")
    )


def test_rebuild_facts_derives_rows_from_ticket_tables(spark, data_dir):
    facts_df = rebuild_facts(spark, data_dir)
    assert_matches_sql(
        facts_df.drop("fact_id"), load_into_duckdb(data_dir), plan_sql.REBUILT_FACTS
    )
    assert_ids_are_preserved_or_new(
        [(fact_id, None) for (fact_id,) in collect_sorted_rows(facts_df, "fact_id")]
    )
