"""Tests that validate matching against brute-force results and predictions against holdout data."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise
from statistics import mean

import numpy as np
import pytest

from stageflow.models.forecast import forecast_daily_uploads
from stageflow.models.odds import (
    compute_outcome_probabilities,
    status_completion_odds,
    status_transitions,
)
from stageflow.models.predictions import predict_stage_duration, predict_ticket_outcome
from stageflow.models.themes import (
    NO_THEME,
    THEMED_CLAUSES,
    extract_remark_clauses,
    remark_themes,
)
from stageflow.models.vendors import match_misspelt_files, vendor_identity_groups
from stageflow.reports import sql
from stageflow.schemas import (
    SHEET,
    TICKET_TABLES,
    TRACKER,
    WORK_COMPLETED,
    WORK_IN_PROGRESS,
)
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import read_table
from stageflow.workflow import COMPLETED, LOST_STATUSES
from tests.support.brute_force import edit_distance, find_connected_components
from tests.support.tables import (
    assert_same_rows,
    in_order,
    read_rows,
    collect_sorted_rows,
    load_into_duckdb,
    write_tables,
)


def test_identity_groups_are_connected_components_of_shared_identifiers(
    spark, data_dir
):
    query = f"SELECT ticket_id, vendor_name, e_mail_address, contact_number, gst_details FROM ({sql.CURRENT_TICKETS})"
    tickets = load_into_duckdb(data_dir).execute(query).fetchall()
    ids_by_match_key = defaultdict(list)
    for ticket_id, _, email, phone, tax_id in tickets:
        if "@" in (email or ""):
            ids_by_match_key["mail", email.strip(" ").lower()].append(ticket_id)
        if len(digits := re.sub("[^0-9]", "", phone or "")) >= 7:
            ids_by_match_key["phone", digits].append(ticket_id)
        if re.search("[0-9]", tax_id or ""):
            ids_by_match_key["tax", tax_id.strip(" ").upper()].append(ticket_id)
    roots = find_connected_components(
        edge for ids in ids_by_match_key.values() for edge in pairwise(ids)
    )
    groups = defaultdict(dict)
    for ticket_id, vendor, *_ in tickets:
        groups[roots.get(ticket_id, ticket_id)][ticket_id] = vendor
    expected = [
        (member, root, len(group), len(set(group.values()) - {None}))
        for root, group in groups.items()
        for member in group
    ]
    assert collect_sorted_rows(vendor_identity_groups(spark, data_dir)) == sorted(
        expected
    )


def test_misspelt_files_match_all_vendors_within_max_edit_distance(spark, data_dir):
    vendors = {
        row["vendor_name"]
        for name in TICKET_TABLES
        for row in read_rows(data_dir, name)
    }
    file_counts = Counter(row["filename"] for row in read_rows(data_dir, TRACKER))
    normalized = {
        name: name.strip(" ").lower() for name in (vendors | set(file_counts)) - {None}
    }
    char_sets = {name: set(text) for name, text in normalized.items()}
    candidates = [
        (
            name,
            vendor,
            edit_distance(normalized[name], normalized[vendor]),
            file_counts[name],
        )
        for name in set(normalized) - vendors
        for vendor in vendors - {None}
        if len(char_sets[name] - char_sets[vendor]) <= 2
        and len(char_sets[vendor] - char_sets[name]) <= 2
    ]
    assert collect_sorted_rows(match_misspelt_files(spark, data_dir)) == sorted(
        pair for pair in candidates if pair[2] <= 2
    )


def test_outcome_probabilities_match_transition_matrix_power(spark, data_dir):
    query = f"SELECT list(status ORDER BY exported_at) FROM ({sql.TICKET_VERSIONS}) GROUP BY ticket_id"
    histories = [
        history for (history,) in load_into_duckdb(data_dir).execute(query).fetchall()
    ]
    statuses = sorted({status for history in histories for status in history})
    transitions = Counter(pair for history in histories for pair in pairwise(history))
    matrix = np.eye(len(statuses))
    outgoing_counts = {
        status: sum(transitions[status, target] for target in statuses)
        for status in statuses
    }
    for i, status in enumerate(statuses):
        if outgoing_counts[status] and status not in (COMPLETED, *LOST_STATUSES):
            matrix[i] = [
                transitions[status, target] / outgoing_counts[status]
                for target in statuses
            ]
    expected = [
        (
            status,
            outgoing_counts[status],
            float(probabilities @ np.isin(statuses, COMPLETED)),
            float(probabilities @ np.isin(statuses, LOST_STATUSES)),
        )
        for status, probabilities in zip(
            statuses, np.linalg.matrix_power(matrix, 26), strict=True
        )
    ]
    assert_same_rows(
        collect_sorted_rows(status_completion_odds(spark, data_dir)), expected
    )


def test_distributed_and_in_memory_outcome_probabilities_match(spark, awkward_dir):
    transitions_df = materialize(
        status_transitions(read_table(spark, awkward_dir, SHEET))
    )
    assert_same_rows(
        collect_sorted_rows(
            compute_outcome_probabilities(transitions_df, 26, in_memory_up_to=3)
        ),
        collect_sorted_rows(compute_outcome_probabilities(transitions_df, 26)),
    )


def test_predicted_durations_outperform_stage_median_on_holdout(spark, samples):
    query = """SELECT stage_order, median(duration_hrs::DOUBLE) FROM fact_catalog_activity
               WHERE start_date < '2025-01-01' AND duration_hrs BETWEEN 0 AND 2160 GROUP BY ALL"""
    medians = dict(load_into_duckdb(samples / "sf0.1").execute(query).fetchall())
    holdout_rows = (
        predict_stage_duration(spark, samples / "sf0.1")
        .where("actual_hrs BETWEEN 0 AND 2160")
        .collect()
    )
    mae = mean(abs(float(row.actual_hrs) - row.predicted_hrs) for row in holdout_rows)
    assert mae <= 0.85 * mean(
        abs(float(row.actual_hrs) - medians[row.stage_order]) for row in holdout_rows
    )


def test_predicts_in_range_duration_for_every_holdout_task(spark, data_dir):
    query = "SELECT fact_id FROM fact_catalog_activity WHERE start_date >= '2025-01-01'"
    holdout_ids = load_into_duckdb(data_dir).execute(query).fetchall()
    predictions_df = predict_stage_duration(spark, data_dir)
    assert collect_sorted_rows(predictions_df, "fact_id") == sorted(holdout_ids)
    assert all(
        0 <= hours <= 2_160
        for (hours,) in collect_sorted_rows(predictions_df, "predicted_hrs")
    )


def test_outcome_scores_meet_auc_and_calibration_thresholds_on_holdout(spark, samples):
    scores_pdf = predict_ticket_outcome(spark, samples / "sf0.1").dropna().toPandas()
    num_positive = scores_pdf.label.sum()
    num_negative = (1 - scores_pdf.label).sum()
    rank_sum = scores_pdf.p_completed.rank()[scores_pdf.label == 1].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.75
    assert abs(scores_pdf.p_completed.mean() - scores_pdf.label.mean()) <= 0.06


def test_scores_every_ticket_outside_training_set(spark, data_dir):
    query = f"""SELECT ticket_id FROM ({sql.CURRENT_TICKETS}) WHERE
                (lead_generation_dt < '2025-01-01' AND ticket_status IN {(COMPLETED, *LOST_STATUSES)}) IS NOT TRUE"""
    scores_df = predict_ticket_outcome(spark, data_dir)
    assert collect_sorted_rows(scores_df, "ticket_id") == sorted(
        load_into_duckdb(data_dir).execute(query).fetchall()
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_sorted_rows(scores_df, "p_completed")
    )


@pytest.mark.parametrize(
    ("past", "hours", "score"), [(0, 0.0, 1 / 2), (2, 72.0, 3 / 4)]
)
def test_predictions_handle_empty_or_constant_training_data(
    spark, tmp_path, past, hours, score
):
    days = list(enumerate([date(2024, 1, 1)] * past + [date(2025, 1, 1)]))
    input_dir = write_tables(
        tmp_path,
        fact_catalog_activity=[
            {"fact_id": i, "start_date": day, "duration_hrs": Decimal(72)}
            for i, day in days
        ],
        work_completed=[
            {"ticket_id": str(i), "lead_generation_dt": day, "ticket_status": COMPLETED}
            for i, day in days
        ],
    )
    assert collect_sorted_rows(
        predict_stage_duration(spark, input_dir), "predicted_hrs"
    ) == [(hours,)]
    assert collect_sorted_rows(
        predict_ticket_outcome(spark, input_dir), "p_completed"
    ) == [(score,)]


def test_forecast_outperforms_trailing_four_week_mean(spark, samples):
    uploads = Counter(
        (row["region"], row["uploaded_date_u"])
        for row in read_rows(samples / "sf0.1", WORK_COMPLETED)
    )
    forecast = forecast_daily_uploads(spark, samples / "sf0.1").collect()
    baseline = {
        row.region: mean(
            uploads[row.region, date(2025, 4, day)] for day in range(3, 31)
        )
        for row in forecast
    }
    assert all(
        row.actual_uploads == uploads[row.region, row.forecast_date] for row in forecast
    )
    total_abs_error = sum(
        abs(row.actual_uploads - row.forecast_uploads) for row in forecast
    )
    assert total_abs_error <= 0.6 * sum(
        abs(row.actual_uploads - baseline[row.region]) for row in forecast
    )


def test_every_region_with_history_has_valid_four_week_forecast(spark, data_dir):
    query = "SELECT DISTINCT region FROM work_completed WHERE uploaded_date_u BETWEEN '2022-05-01' AND '2025-04-30'"
    expected_keys = [
        (region, date(2025, 5, day))
        for (region,) in load_into_duckdb(data_dir).execute(query).fetchall()
        for day in range(1, 29)
    ]
    forecast_df = forecast_daily_uploads(spark, data_dir)
    assert collect_sorted_rows(forecast_df, "region", "forecast_date") == in_order(
        expected_keys
    )
    assert all(
        0 <= uploads < math.inf
        for (uploads,) in collect_sorted_rows(forecast_df, "forecast_uploads")
    )


def test_forecast_rejects_training_window_under_two_weeks(spark, empty_dir):
    with pytest.raises(ValueError, match="at least 14 days"):
        forecast_daily_uploads(spark, empty_dir, learn_from=date(2025, 4, 18))


@pytest.mark.parametrize("copies", [1, 10])
def test_groups_remarks_by_theme_regardless_of_input_size(spark, tmp_path, copies):
    # These remarks are synthetic test data.
    remarks = [
        ("On Hold", "Price list is blurred; call back"),
        ("on hold ", "the size chart is BLURRED!"),
        (
            "Rejected",
            f"{' '.join(f'word{i}' for i in range(3_000))} price list is blurred",
        ),
        ("Rejected", "price list missing. Call back"),
        ("Rejected", "photos missing from it, call back, call back"),
        ("On Hold", "brochure missing 🙂"),
        ("On Hold", "owner on holiday"),
        ("On Hold", " - "),
        ("On Hold", None),
        ("To Do", "price list is blurred"),
    ] * copies
    tickets = [
        {"ticket_id": str(i), "ticket_status": status, "remarks_s": text}
        for i, (status, text) in enumerate(remarks)
    ]
    expected = [
        ("is blurred", (3, 3, 2, 1), 3 / 7, "price list is blurred"),
        ("missing", (3, 3, 1, 2), 3 / 7, "brochure missing"),
        (NO_THEME, (1, 1, 1, 0), 1 / 7, "owner on holiday"),
        ("call back", (3, 0, 1, 2), 3 / 7, "call back"),
    ]
    assert remark_themes(
        spark, write_tables(tmp_path, work_in_progress=tickets), min_share=0.2
    ).collect() == [
        (theme, *[copies * count for count in counts], share, "scrape", example)
        for theme, counts, share, example in expected
    ]


def test_each_clause_is_assigned_one_matching_theme_or_fallback(
    spark, data_dir, tmp_path
):
    remark_themes(spark, data_dir, tmp_path)
    themed_df = read_table(spark, tmp_path, THEMED_CLAUSES)
    assert collect_sorted_rows(themed_df.drop("theme")) == collect_sorted_rows(
        extract_remark_clauses(read_table(spark, data_dir, WORK_IN_PROGRESS))
    )
    assert all(
        theme == NO_THEME or f" {theme} " in f" {clause} "
        for clause, theme in collect_sorted_rows(themed_df, "clause", "theme")
    )
