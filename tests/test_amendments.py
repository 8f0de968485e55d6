"""Tests for workbook merges, lookup extensions, associate transfers and warehouse migration."""

import random
from datetime import date, datetime

import pytest

from stageflow.operators.constraints import ConstraintError
from stageflow.plans.amendments import extend_lookups, move_associates
from stageflow.plans.migration import REJECT_TABLES, migrate_warehouse
from stageflow.plans.setup import ALL_TABLES
from stageflow.plans.tickets import MERGE_REPORT_COLUMNS, merge_workbooks
from stageflow.reports.dashboards import team_kpis
from stageflow.schemas import (
    FACTS,
    TEAM_MAP,
    TICKET_COLUMNS,
    TICKET_TABLES,
    WORK_COMPLETED,
    WORK_IN_PROGRESS,
    WORKBOOKS,
)
from stageflow.sources.warehouse import Warehouse
from stageflow.workflow import DEFAULT_RUN_TIME, INITIAL_WATERMARK, STAGES
from tests.support.sql_warehouse import SqlWarehouse
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    create_table_df,
    write_tables,
)
from tests.support.workbooks import naive_parse_sheet, build_workbook_bytes


def has_tracked_changes(old: dict, new: dict) -> bool:
    column_groups = [
        ["ticket_status"],
        *[[stage.status, stage.closed] for stage in STAGES],
    ]
    return any(
        all(old[column] != new[column] for column in columns)
        for columns in column_groups
    )


def merge_files_sequentially(input_dir: str) -> list[tuple]:
    reference = SqlWarehouse(input_dir)
    reference.take_sheet_from_workbooks()
    tables = {
        name: {row["ticket_id"]: row for row in read_rows(input_dir, name)}
        for name in TICKET_TABLES
    }
    cleaned_query = f"SELECT {', '.join(TICKET_COLUMNS)} FROM cleaned WHERE source_file = ? ORDER BY sheet_row"
    for file in sorted(
        read_rows(input_dir, WORKBOOKS),
        key=lambda file: (file["modified_at"], file["source_file"]),
    ):
        rows = reference.connection.execute(
            cleaned_query, [file["source_file"]]
        ).fetchall()
        rows = [dict(zip(TICKET_COLUMNS, row, strict=True)) for row in rows]
        missing_columns = (
            set(TICKET_COLUMNS) - set(naive_parse_sheet(file)[1][0]) if rows else set()
        )
        for ticket_id, row in {
            (row["ticket_id"] or "").strip(): row for row in rows
        }.items():
            table = (
                WORK_COMPLETED
                if row["ticket_status"] == "Completed"
                else WORK_IN_PROGRESS
            )
            old = tables[table].get(ticket_id)
            if ticket_id and (not old or has_tracked_changes(old, row)):
                preserved = {
                    name: old[name]
                    for name in missing_columns
                    if old and old[name] is not None
                }
                metadata = {
                    "source_file": file["source_file"],
                    "kept_values": len(preserved),
                    "insert_date": DEFAULT_RUN_TIME,
                }
                tables[table][ticket_id] = row | preserved | metadata
            if table == WORK_COMPLETED:
                tables[WORK_IN_PROGRESS].pop(ticket_id, None)
    output_columns = ("source_file", "kept_values", *MERGE_REPORT_COLUMNS)
    return [
        (name, ticket_id, *map(row.get, output_columns))
        for name in tables
        for ticket_id, row in tables[name].items()
    ]


def test_merge_workbooks_matches_sequential_merge(spark, data_dir):
    assert_same_rows(
        collect_sorted_rows(merge_workbooks(spark, data_dir)),
        merge_files_sequentially(data_dir),
    )


def test_partial_workbooks_with_overlapping_tickets_merge_in_order(spark, tmp_path):
    rng, files = random.Random(3), []
    values_by_header = {
        "Client": ["Mart", "Bazaar", None],
        "Vendor Name": ["Acme", "Zed", None],
        "Status (U)": ["Completed", None],
        "Uploaded Date (U)": ["5-Jan-24", "6-Jan-24", None],
        "No. of Products (S)": [3, 4, None],
    }
    for i in range(40):
        headers = rng.sample(sorted(values_by_header), rng.randint(0, 5))
        rows = [
            [
                1,
                f"T{rng.randrange(30)}",
                rng.choice(["To Do", "To Do", "On Hold", "Completed"]),
            ]
            + [rng.choice(values_by_header[header]) for header in headers]
            for _ in range(6)
        ]
        content = build_workbook_bytes(
            [["No", "Ticket ID", "Ticket Status", *headers], *rows]
        )
        modified_at = datetime(2025, 1, rng.randint(1, 9))
        files.append(
            {"source_file": f"{i}.xlsx", "modified_at": modified_at, "content": content}
        )
    existing = [
        {"ticket_id": f"T{i}", "client": "Stored", "gst_details": "G"}
        for i in range(20, 35)
    ]
    input_dir = write_tables(
        tmp_path,
        ticket_workbooks=files,
        work_in_progress=existing,
        work_completed=existing[::2],
    )
    assert_same_rows(
        collect_sorted_rows(merge_workbooks(spark, input_dir)),
        merge_files_sequentially(input_dir),
    )


def test_extend_lookups_backfills_facts_with_new_statuses_and_dates(spark, tmp_path):
    base_row = {"insert_date": INITIAL_WATERMARK}
    early_date = date(2022, 4, 30)
    in_progress = [
        base_row | {"ticket_id": "escalated", "ticket_status": "Escalated"},
        base_row | {"ticket_id": "misspelt", "ticket_status": "escalated"},
        base_row | {"ticket_id": "reopened", "ticket_status": "On Hold"},
        {
            "ticket_id": "recent",
            "ticket_status": "To Do",
            "insert_date": DEFAULT_RUN_TIME,
        },
    ]
    completed_row = base_row | {"ticket_status": "Completed", "closed_dt_s": early_date}
    completed = [
        completed_row | {"ticket_id": "early"},
        completed_row | {"ticket_id": "reopened"},
    ]
    facts = [
        {"fact_id": i, "ticket_id": name, "stage_order": 1}
        for i, name in enumerate(["escalated", "misspelt"])
    ]
    input_dir = write_tables(
        tmp_path,
        work_in_progress=in_progress,
        work_completed=completed,
        fact_catalog_activity=facts,
    )

    kpi_df = extend_lookups(spark, input_dir, tmp_path / "target").filter(
        "stage_order = 1"
    )
    assert collect_sorted_rows(
        kpi_df,
        "ticket_id",
        "stored_fact_id",
        "affected",
        "ticket_status_id",
        "is_final",
        "day_of_week",
    ) == [
        ("early", None, True, 5, True, "Saturday"),
        ("escalated", 0, True, 11, False, None),
        ("misspelt", 1, False, None, None, None),
        ("recent", None, False, 6, False, None),
        ("reopened", None, True, 2, False, None),
    ]
    first_run = Warehouse(spark, tmp_path / "target")
    extend_lookups(spark, input_dir, first_run.root)
    rerun = Warehouse(spark, first_run.root)
    assert [rerun.read(name).count() for name in ALL_TABLES] == [
        first_run.read(name).count() for name in ALL_TABLES
    ]


def test_explicit_transfers_override_roster_and_update_dashboards(spark, tmp_path):
    names = ["Ann", "Bob", "Cy"]
    input_dir = write_tables(
        tmp_path,
        dim_catalog_associates=[
            {"associate_id": i, "associate_name": name} for i, name in enumerate(names)
        ],
        dim_teams=[{"team_id": 1, "team_name": "South"}],
        team_roster=[
            {"line_no": i, "associate_name": name, "team_name": "North"}
            for i, name in enumerate(names)
        ],
        fact_catalog_activity=[{"fact_id": i, "associate_id": i} for i in range(3)],
    )
    new_teams = {"Ann": "South", "Bob": "Nowhere", "Stranger": "South"}
    transfers_df = create_table_df(
        spark,
        TEAM_MAP,
        [
            {"associate_name": name, "team_name": team}
            for name, team in new_teams.items()
        ],
    )
    result_df = move_associates(spark, input_dir, tmp_path / "target", transfers_df)
    assert collect_sorted_rows(result_df, "fact_id", "previous_team", "team_name") == [
        (0, "North", "South"),
        (1, "North", "North"),
        (2, "North", "North"),
    ]
    assert collect_sorted_rows(
        team_kpis(spark, tmp_path / "target"), "team_name", "tasks"
    ) == [("North", 2), ("South", 1)]


def test_migration_quarantines_full_rows_and_enforces_keys_on_later_writes(
    spark, tmp_path
):
    natural_key = {"ticket_id": "T1", "stage_order": 1}
    facts = [
        natural_key
        | {
            "fact_id": 1,
            "client_id": 2,
            "ticstatus_id": 11,
            "closed_date": date(1999, 1, 1),
        },
        natural_key | {"fact_id": 2, "client_id": 1},
        natural_key | {"fact_id": 3, "vendor_name": "Acme"},
    ]
    clients = [
        {"client_id": 1, "client_name": "Mart"},
        {"client_id": 2, "client_name": "Mart"},
    ]
    migrate_warehouse(
        spark,
        write_tables(tmp_path, dim_clients=clients, fact_catalog_activity=facts),
        tmp_path / "new",
    )
    migrated = Warehouse(spark, tmp_path / "new")
    assert all(map(migrated.has, ALL_TABLES)) and collect_sorted_rows(
        migrated.read(FACTS), "fact_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        migrated.read(REJECT_TABLES[FACTS]), "fact_id", "vendor_name", "violations"
    ) == [(1, None, "client,status,closed_date"), (3, "Acme", "duplicate")]
    with pytest.raises(ConstraintError, match="natural key"):
        migrated.append(FACTS, create_table_df(spark, FACTS, facts[2:]))
