"""Test cleaning, merging and unpivoting against hand-computed expected results."""

import random
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import DataFrame

from stageflow.audits.constraints import KEY_VIOLATIONS, check_keys
from stageflow.audits.stored import file_completed_tickets
from stageflow.functions.rows import differs
from stageflow.operators.cleaning import clean_rows, rejected_rows
from stageflow.operators.constraints import ConstraintError
from stageflow.operators.dimensions import distinct_associates
from stageflow.operators.facts import Dimensions, build_stage_rows
from stageflow.operators.files import plan_file_upserts
from stageflow.operators.merge import ACTION, filter_changed_rows, replace_by_key
from stageflow.operators.tickets import build_ticket_batch, plan_ticket_upserts
from stageflow.plans.facts import reconcile_with_files, stage_delta_rows
from stageflow.plans.files import extract_file_metadata, recover_missed_objects
from stageflow.plans.marks import read_all_watermarks
from stageflow.plans.setup import seed_rows
from stageflow.reports.dashboards import KpiFilter, filter_kpis
from stageflow.schemas import (
    ASSOCIATES,
    CALENDAR,
    CLIENTS,
    FACTS,
    MILESTONE_COLUMNS,
    OBJECTS,
    SCHEMAS,
    SHEET,
    STATUS_LOOKUP,
    TRACKER,
    WORK_IN_PROGRESS,
)
from stageflow.sources.literals import create_literal_table
from stageflow.sources.warehouse import Warehouse, read_table
from stageflow.workflow import INITIAL_WATERMARK
from tests.support.tables import (
    in_order,
    make_object_listing_row,
    collect_sorted_rows,
    make_sheet_export,
    create_table_df,
    write_tables,
)

RUN_TIME = datetime(2025, 7, 1)


def create_raw_sheet_df(spark, *rows: dict) -> DataFrame:
    return create_table_df(spark, SHEET, make_sheet_export(RUN_TIME, *rows))


def test_upload_date_backfills_all_milestones_except_assignment(spark):
    (row,) = clean_rows(
        create_raw_sheet_df(spark, {"uploaded_date_u": "5-Jan-24", "start_dt_c": "TBD"})
    ).collect()
    assert row.ticket_assigned_dt is None
    assert {
        row[name] for name in MILESTONE_COLUMNS if name != "ticket_assigned_dt"
    } == {date(2024, 1, 5)}


def test_cleaning_skips_missing_columns(spark):
    sheet_df = create_raw_sheet_df(spark, {"ticket_id": "T1", "start_dt_u": "5-Jan-24"})
    cleaned_df = clean_rows(
        sheet_df.select("ticket_id", "ticket_status", "start_dt_s", "start_dt_u")
    )
    assert collect_sorted_rows(cleaned_df) == [
        ("T1", "In-progress", date(2024, 1, 5), date(2024, 1, 5))
    ]


def test_row_with_invalid_count_is_rejected_before_deduplication(spark):
    sheet_df = create_raw_sheet_df(
        spark,
        {"ticket_id": "T1", "city": "first"},
        {"ticket_id": " T1\xa0", "city": "second"},
        {
            "ticket_id": "T1",
            "city": "third",
            "no_of_products_s": "many",
            "no_of_categories_u": "1,000",
        },
        {"ticket_id": " "},
        {"ticket_id": None},
    )
    assert collect_sorted_rows(build_ticket_batch(sheet_df), "ticket_id", "city") == [
        ("T1", "second")
    ]
    reason = "no_of_products_s is not a count: many; no_of_categories_u is not a count: 1,000"
    assert collect_sorted_rows(rejected_rows(sheet_df), "sheet_row", "reason") == [
        (4, reason)
    ]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["ticket_id"], "missing columns: ticket_status"),
        (["ticket_status"], "missing columns: ticket_id"),
        (["ticket_id", "ticket_status", "city AS town"], "unknown columns: town"),
        (["ticket_id", "ticket_status", "city", "city"], "repeated columns: city"),
    ],
)
def test_batch_with_invalid_schema_is_rejected(spark, columns, complaint):
    existing_df = create_table_df(spark, WORK_IN_PROGRESS, [])
    with pytest.raises(ConstraintError, match=complaint):
        plan_ticket_upserts(existing_df, existing_df.selectExpr(*columns), RUN_TIME)


def test_upsert_accepts_custom_change_predicate(spark):
    existing_df = create_table_df(
        spark, WORK_IN_PROGRESS, [{"ticket_id": "T1", "city": "old"}]
    )
    batch_df = existing_df.selectExpr("'new' AS city", "ticket_status", "ticket_id")
    assert collect_sorted_rows(
        plan_ticket_upserts(existing_df, batch_df, RUN_TIME), ACTION
    ) == [("unchanged",)]
    assert collect_sorted_rows(
        plan_ticket_upserts(
            existing_df, batch_df, RUN_TIME, partial(differs, column="city")
        ),
        ACTION,
    ) == [("updated",)]


def test_ticket_is_unpivoted_into_four_stage_facts(spark):
    assignees = {
        "catalogue_associate": "Ann",
        "assignee_s": "Zed",
        "assignee_c": " Bob ",
        "assignee_u": "-",
    }
    stage_dates = {
        "start_dt_s": "01-Jan-24",
        "start_dt_c": "03-Jan-24",
        "closed_dt_c": "06-Jan-24",
    }
    stage_progress = {
        "status_s": "completed",
        "status_c": "COMPLETED",
        "no_of_products_s": "10",
        "no_of_products_u": "6",
    }
    ticket_df = build_ticket_batch(
        create_raw_sheet_df(
            spark, {"ticket_id": "T1"} | assignees | stage_dates | stage_progress
        )
    )
    names = [name for (name,) in collect_sorted_rows(distinct_associates(ticket_df))]
    assert names == [" Bob ", "Ann", "Unassigned", "Zed"]
    associates_df = create_literal_table(spark, SCHEMAS[ASSOCIATES], enumerate(names))
    statuses_df = seed_rows(spark, STATUS_LOOKUP)
    calendar_df = seed_rows(spark, CALENDAR)
    facts_df = build_stage_rows(
        ticket_df,
        Dimensions(
            create_table_df(spark, CLIENTS, []), associates_df, statuses_df, calendar_df
        ),
    )
    columns = [
        "stage_order",
        "associate_id",
        "stage_status",
        "closed_date",
        "no_of_products",
        "duration_hrs",
    ]
    assert collect_sorted_rows(facts_df, *columns) == [
        (1, 1, "Completed", date(2024, 1, 3), 10, 48),
        (2, None, "Completed", date(2024, 1, 6), 0, 72),
        (3, 2, "In-Progress", None, 6, None),
        (4, None, "In-Progress", None, 6, None),
    ]


def test_file_upserts_match_sequential_processing(spark):
    rng = random.Random(1)
    existing_rows = []
    object_rows = []
    expected = []
    for vendor in map("V{}".format, range(150)):
        file_id = f"{vendor}_{RUN_TIME}"
        state = rng.choice(
            [None, (None, "Stored"), ("Failed", "Stored"), ("Success", "Stored")]
        )
        if state:
            existing_rows.append(
                {
                    "file_id": file_id,
                    "status": state[0],
                    "qc_done_by": state[1],
                    "insert_date": INITIAL_WATERMARK,
                }
            )
        inserted_at = INITIAL_WATERMARK if state else RUN_TIME
        for attempt in range(rng.randint(1, 5)):
            status = rng.choice(["Failed", "Success", "Pending"])
            object_rows += [
                make_object_listing_row(
                    f"{attempt}/{status}_1/{vendor}$#$P{attempt}.xlsx", RUN_TIME
                )
            ] * rng.randint(1, 2)
            state = state if state and state[0] == status else (status, f"P{attempt}")
        expected.append((file_id, *state, inserted_at))
    rng.shuffle(object_rows)
    tracker_df = create_table_df(spark, TRACKER, existing_rows)
    changes_df = filter_changed_rows(
        plan_file_upserts(
            tracker_df, create_table_df(spark, OBJECTS, object_rows), RUN_TIME
        )
    )
    merged_df = replace_by_key(tracker_df, changes_df, ["file_id"])
    assert collect_sorted_rows(
        merged_df, "file_id", "status", "qc_done_by", "insert_date"
    ) == in_order(expected)


def test_file_metadata_can_be_filtered_by_prefix(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        bucket_objects=[
            make_object_listing_row(name, RUN_TIME)
            for name in ("in/A.xlsx", "out/in/B.xlsx")
        ],
    )
    assert collect_sorted_rows(
        extract_file_metadata(spark, source_dir, prefix="in/"), "filename"
    ) == [("A",)]


def test_empty_filter_list_matches_no_rows_and_unset_filter_matches_all(
    spark, awkward_dir
):
    filters = {
        "nobody": KpiFilter(clients=[]),
        "everybody": KpiFilter(),
        "ann": KpiFilter(associates=["Ann"]),
    }
    kpis_df = filter_kpis(spark, awkward_dir, filters).filter("dashboard = 'associate'")
    assert collect_sorted_rows(
        kpis_df.filter("setting <> 'everybody'"), "setting", "name"
    ) == [("ann", "Ann")]
    assert (None,) in collect_sorted_rows(kpis_df, "name")


def test_key_violations_are_persisted(spark, tmp_path):
    roster = [
        {"line_no": line_no, "associate_name": name}
        for line_no, name in enumerate(["Ann", "Ann", "Ann ", "", None])
    ]
    check_keys(
        spark,
        write_tables(tmp_path / "source", team_roster=roster),
        tmp_path / "target",
    )
    violations_df = read_table(spark, tmp_path / "target", KEY_VIOLATIONS)
    assert collect_sorted_rows(violations_df, "row_count", "rule", "key") == [
        (1, "roster_associate", [None]),
        (2, "roster_associate", ["Ann"]),
    ]


def test_reconciliation_updates_only_statuses_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    reconciled_df = reconcile_with_files(spark, awkward_dir, tmp_path)
    before_df, after_df = (
        read_table(spark, warehouse_dir, FACTS)
        for warehouse_dir in (awkward_dir, tmp_path)
    )
    assert collect_sorted_rows(after_df.drop("ticstatus_id")) == collect_sorted_rows(
        before_df.drop("ticstatus_id")
    )
    assert collect_sorted_rows(
        after_df, "fact_id", "ticstatus_id"
    ) == collect_sorted_rows(reconciled_df, "fact_id", "ticstatus_id")
    assert (
        reconcile_with_files(spark, awkward_dir, tmp_path).filter("changed").isEmpty()
    )


def test_file_recovery_is_idempotent_and_preserves_watermarks(
    spark, awkward_dir, tmp_path
):
    recovered_df = recover_missed_objects(spark, awkward_dir, tmp_path)
    assert not recovered_df.isEmpty()
    assert recover_missed_objects(spark, awkward_dir, tmp_path).isEmpty()
    source = Warehouse(spark, awkward_dir)
    target = Warehouse(spark, tmp_path)
    assert collect_sorted_rows(target.read(TRACKER)) == collect_sorted_rows(
        source.read(TRACKER).union(recovered_df)
    )
    assert read_all_watermarks(target) == read_all_watermarks(source)


def test_file_completed_tickets_match_on_fact_vendor_name(spark, tmp_path):
    # Ticket ID -> (current vendor, fact vendor, fact status ID). The last two are omitted if the ticket has no fact.
    cases = {
        "renamed since": ("Acme Ltd", "Acme", 5),
        "renamed to": ("Acme", "Other", 2),
        "no facts": ("Acme",),
        "not reconciled yet": ("Acme", "Acme", 2),
        "no successful file": ("Zed", "Zed", 5),
    }
    on_hold_fields = {
        "ticket_status": "On Hold",
        "lead_generation_dt": date(2025, 2, 1),
    }
    facts = [
        {
            "fact_id": fact_id,
            "ticket_id": ticket_id,
            "stage_order": 1,
            "vendor_name": case[1],
            "ticstatus_id": case[2],
        }
        for fact_id, (ticket_id, case) in enumerate(cases.items())
        if case[1:]
    ]
    files = [
        {
            "file_id": vendor,
            "filename": vendor,
            "status": status,
            "modified_date": date(2025, 1, 1),
        }
        for vendor, status in {"Acme": "Success", "Zed": "Failed"}.items()
    ]
    tickets = [
        on_hold_fields | {"ticket_id": ticket_id, "vendor_name": case[0]}
        for ticket_id, case in cases.items()
    ]
    source_dir = write_tables(
        tmp_path,
        work_in_progress=tickets,
        fact_catalog_activity=facts,
        file_tracker=files,
    )
    assert collect_sorted_rows(file_completed_tickets(spark, source_dir)) == [
        ("renamed since", None, "Acme", "On Hold", 1, date(2025, 1, 1), True)
    ]


def test_status_id_lookup_requires_exact_match(spark, tmp_path):
    expected_ids = {"Completed": 5, "To Do (Mapping)": 9, "completed": None, None: None}
    tickets = [
        {"ticket_id": str(status), "ticket_status": status, "insert_date": RUN_TIME}
        for status in expected_ids
    ]
    facts_df = stage_delta_rows(spark, write_tables(tmp_path, work_in_progress=tickets))
    assert dict(collect_sorted_rows(facts_df, "ticket_id", "ticstatus_id")) == {
        str(status): status_id for status, status_id in expected_ids.items()
    }
