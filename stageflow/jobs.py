"""Registry of warehouse jobs by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from stageflow.audits import constraints, inputs, loads, stored
from stageflow.models import forecast, odds, predictions, themes, vendors
from stageflow.plans import (
    amendments,
    dimensions,
    facts,
    feed,
    files,
    intake,
    kpi,
    marks,
    migration,
    nightly,
    recovery,
    setup,
    tickets,
)
from stageflow.reports import (
    dashboards,
    outcomes,
    sketches,
    trends,
    turnaround,
    uploads,
    workload,
)
from stageflow.streaming import confirmations
from stageflow.streaming import files as file_streams
from stageflow.streaming import tickets as ticket_streams

_ALL_JOBS = (
    amendments.extend_lookups,
    amendments.move_associates,
    dimensions.assign_teams,
    dimensions.sync_dimensions,
    facts.rebuild_facts,
    facts.reconcile_with_files,
    facts.stage_delta_rows,
    facts.update_facts,
    feed.kpi_change_feed,
    files.extract_file_metadata,
    files.recover_missed_objects,
    files.upsert_file_tracker,
    intake.clean_ticket_sheet,
    intake.import_workbooks,
    intake.read_workbook_sheet,
    intake.validate_workbooks,
    kpi.export_client_reports,
    kpi.publish_kpi_to_database,
    kpi.refresh_kpi_table,
    marks.advance_marks,
    migration.migrate_warehouse,
    nightly.first_load_from_workbooks,
    nightly.replay_runs,
    nightly.run_etl,
    recovery.resume_stopped_run,
    setup.date_dimension,
    setup.init_warehouse,
    setup.seed_lookups,
    tickets.export_route_csvs,
    tickets.merge_workbooks,
    tickets.sync_tickets,
    tickets.upsert_partial_columns,
    dashboards.associate_kpis,
    dashboards.client_kpis,
    dashboards.filter_kpis,
    dashboards.kpi_filter_cube,
    dashboards.team_kpis,
    outcomes.completion_curve,
    outcomes.product_yield,
    outcomes.stage_funnel,
    outcomes.ticket_status_history,
    sketches.approx_distinct_rollup,
    sketches.approx_duration_quantiles,
    sketches.frequent_file_vendors,
    trends.calendar_rollup,
    trends.client_monthly_trend,
    trends.daily_stage_backlog,
    trends.monthly_top_associates,
    turnaround.open_ticket_aging,
    turnaround.stage_bottlenecks,
    turnaround.stage_handoffs,
    turnaround.ticket_lead_times,
    uploads.client_file_uploads,
    uploads.team_file_management,
    uploads.upload_confirmation_lag,
    uploads.vendor_file_coverage,
    workload.associate_peak_load,
    workload.rebalance_open_tasks,
    workload.team_workload_balance,
    constraints.check_foreign_keys,
    constraints.check_keys,
    inputs.backfilled_durations,
    inputs.sheet_column_profile,
    inputs.sheet_export_diff,
    inputs.workbook_header_drift,
    loads.ignored_edits,
    loads.load_counts,
    loads.objects_missed_by_mark,
    loads.tickets_held_by_quarantine,
    stored.fact_drift_audit,
    stored.file_completed_tickets,
    stored.milestone_order_violations,
    stored.reopened_tickets,
    stored.unmatched_lookups,
    confirmations.stream_upload_confirmations,
    file_streams.stream_file_tracker,
    file_streams.stream_hourly_uploads,
    file_streams.stream_reupload_bursts,
    ticket_streams.stream_client_progress,
    ticket_streams.stream_ticket_sync,
    ticket_streams.stream_workbook_intake,
    forecast.forecast_daily_uploads,
    odds.status_completion_odds,
    predictions.predict_stage_duration,
    predictions.predict_ticket_outcome,
    themes.remark_themes,
    vendors.match_misspelt_files,
    vendors.vendor_identity_groups,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}
