"""End-to-end tests for the nightly ETL: results, persisted state, idempotency and failure recovery."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from stageflow.operators.cleaning import clean_rows
from stageflow.plans import nightly, sql
from stageflow.plans.dimensions import sync_dimensions
from stageflow.plans.facts import (
    load_facts,
    rebuild_facts,
    stage_delta_rows,
    update_facts,
)
from stageflow.plans.feed import kpi_change_feed
from stageflow.plans.files import extract_file_metadata, upsert_file_tracker
from stageflow.plans.intake import QUARANTINED_ROWS, SNAPSHOT, ingest_sheet
from stageflow.plans.marks import (
    WATERMARKED_SOURCES,
    MissingWatermarkError,
    read_watermarks,
    write_watermarks,
    read_all_watermarks,
)
from stageflow.plans.nightly import (
    UNFINISHED_RUN,
    RunInputs,
    first_load_from_workbooks,
    read_inputs,
    replay_runs,
    run_etl,
    run_nightly,
)
from stageflow.plans.recovery import RunInterruptedError, resume_stopped_run, stop_after
from stageflow.plans.setup import ALL_TABLES, LOADED_TABLES, initialize
from stageflow.plans.tickets import ROUTE_EXPORTS, sync_tickets
from stageflow.reports.dashboards import team_kpis
from stageflow.schemas import (
    ASSOCIATES,
    CLIENTS,
    FACTS,
    KPI,
    WATERMARKS,
    OBJECTS,
    ROSTER,
    SHEET,
    STAGE_LOOKUP,
    TEAM_MAP,
    TICKET_COLUMNS,
    TICKET_SCHEMA,
    TICKET_TABLES,
    TRACKER,
    WORK_IN_PROGRESS,
)
from stageflow.sources.csv_files import read_csv
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_table
from stageflow.workflow import DEFAULT_RUN_TIME, INITIAL_WATERMARK
from tests.support.awkward_data import EXPORT_TIMES
from tests.support.sql_warehouse import (
    KPI_WITHOUT_IDS,
    SURROGATE_KEY_COLUMNS,
    SqlWarehouse,
)
from tests.support.tables import (
    append_rows,
    assert_matches_sql,
    make_object_listing_row,
    collect_sorted_rows,
    make_sheet_export,
    load_into_duckdb,
    create_table_df,
    write_tables,
)
from tests.support.workbooks import build_workbook_bytes

TICKET_LOCATIONS_SQL = """
SELECT ticket_id, ticket_id IN (SELECT ticket_id FROM work_completed) AS in_completed,
    ticket_id IN (SELECT ticket_id FROM work_in_progress) AS in_progress, count(fact_id) AS facts,
    max(ticstatus_id) AS ticstatus_id, max(last_updated_at) AS last_updated_at,
    max(no_of_products) FILTER (stage_order = 4) AS upload_products
FROM (SELECT ticket_id FROM work_completed UNION SELECT ticket_id FROM work_in_progress)
FULL JOIN fact_catalog_activity USING (ticket_id) GROUP BY ticket_id
"""


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(warehouse.read(name))
        for name in (*ALL_TABLES, KPI, QUARANTINED_ROWS)
    }


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by one uninterrupted ETL run."""
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    run_etl(spark, awkward_dir, warehouse_dir)
    return Warehouse(spark, warehouse_dir)


def test_run_etl_matches_sequential_sql_steps(spark, data_dir, tmp_path):
    expected = SqlWarehouse(data_dir)
    expected.run()
    assert_matches_sql(
        run_etl(spark, data_dir, tmp_path).drop(*SURROGATE_KEY_COLUMNS),
        expected.connection,
        KPI_WITHOUT_IDS,
    )
    for name in (*TICKET_TABLES, TRACKER, WATERMARKS):
        assert_matches_sql(
            read_table(spark, tmp_path, name), expected.connection, f"FROM {name}"
        )


def test_initial_load_starts_from_empty_warehouse(spark, data_dir):
    expected = SqlWarehouse(data_dir)
    expected.start_empty()
    expected.take_sheet_from_workbooks()
    expected.run()
    kpi_df = first_load_from_workbooks(spark, data_dir)
    assert_matches_sql(
        kpi_df.drop(*SURROGATE_KEY_COLUMNS), expected.connection, KPI_WITHOUT_IDS
    )
    for dimension in ("client", "associate", "team"):
        members = set(
            collect_sorted_rows(kpi_df, f"{dimension}_id", f"{dimension}_name")
        )
        assert (
            len(members)
            == len({member_id for member_id, _ in members})
            == len({name for _, name in members})
        )
        assert all((member_id is None) == (name is None) for member_id, name in members)


def test_run_etl_reads_workbook_directory_and_lists_bucket(spark, tmp_path):
    sheet = [
        ["No", "Ticket ID", "Ticket Status", "Vendor Name"],
        [1, "T1", "On Hold", "Acme"],
        [2, "T2", None, "Zed"],
    ]
    files = {
        "desk/a.xlsx": build_workbook_bytes(sheet),
        "bucket/in/Success_1/Acme.xlsx": b"",
        "bucket/Success/Zed.xlsx": b"",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    append_rows(tmp_path / "tables", ROSTER, [])
    kpi_df = run_etl(
        spark,
        tmp_path / "tables",
        workbook_dir=tmp_path / "desk",
        bucket=tmp_path / "bucket",
        prefix="in/",
    )
    assert (
        collect_sorted_rows(kpi_df, "ticket_id", "ticket_status")
        == [("T1", "Completed")] * 4 + [("T2", "In-progress")] * 4
    )


def test_new_dimension_members_do_not_reuse_orphaned_foreign_keys(loaded):
    (new_client,) = loaded.read(CLIENTS).filter("client_name = 'New Client'").collect()
    (new_associate,) = (
        loaded.read(ASSOCIATES).filter("associate_name = 'Dee'").collect()
    )
    assert min(new_client.client_id, new_associate.associate_id) > 9_000


def test_run_reconciles_sheet_row_counts_and_exports_all_columns(
    spark, awkward_dir, loaded
):
    sheet_df = read_table(spark, awkward_dir, SHEET)
    connection = load_into_duckdb(awkward_dir)
    snapshot_df = read_csv(spark, *loaded.paths(SNAPSHOT), clean_rows(sheet_df).schema)
    assert_matches_sql(snapshot_df, connection, sql.CLEANED_ROWS)
    assert (
        0
        < loaded.read(QUARANTINED_ROWS).count()
        == sheet_df.count() - snapshot_df.count()
    )
    for table, export in ROUTE_EXPORTS.items():
        query = f"SELECT {', '.join(TICKET_COLUMNS)} FROM ({sql.ROUTED_BATCH}) WHERE table_name = '{table}'"
        assert_matches_sql(
            read_csv(spark, *loaded.paths(export), TICKET_SCHEMA), connection, query
        )


def test_team_map_uses_first_roster_line_per_known_associate(awkward_dir, loaded):
    known_associates = {
        name
        for (name,) in collect_sorted_rows(loaded.read(ASSOCIATES), "associate_name")
    }
    first_lines = (
        load_into_duckdb(awkward_dir).execute(sql.FIRST_ROSTER_LINES).fetchall()
    )
    assert collect_sorted_rows(loaded.read(TEAM_MAP)) == sorted(
        (name, team) for name, team in first_lines if name in known_associates and team
    )


def test_rerun_is_idempotent_and_does_not_rewrite_tables(spark, awkward_dir, loaded):
    before = snapshot_warehouse(loaded)
    assert kpi_change_feed(spark, awkward_dir, loaded.root).isEmpty()
    after = Warehouse(spark, loaded.root)
    assert snapshot_warehouse(after) == before
    assert list(map(after.paths, ALL_TABLES)) == list(map(loaded.paths, ALL_TABLES))


def test_incremental_run_preserves_columns_tickets_and_teams(spark, tmp_path):
    """The second run has different workbook columns, the same run time as the first, and an empty roster."""
    base_headers = ["No", "Ticket ID", "Ticket Status"]
    all_headers = [
        *base_headers,
        "Client",
        "Catalogue Associate",
        "No. of Products (S)",
    ]
    roster = [{"line_no": 1, "associate_name": "Ann", "team_name": "North"}]
    first_batch = {
        "a": [
            all_headers,
            [1, "T1", "To Do", "Mart", "Ann", 10],
            [2, "T2", "To Do", "Mart", "Ann", 20],
        ]
    }
    second_batch = {
        "a": [base_headers, [1, "T1", "On Hold"], [2, "T9", "To Do"]],
        "b": [[*base_headers, "Client"], [1, "T2", "On Hold"]],
    }
    for input_dir, (sheets, roster_rows) in {
        tmp_path / "first": (first_batch, roster),
        tmp_path / "second": (second_batch, []),
    }.items():
        write_tables(input_dir, team_roster=roster_rows)
        for name, sheet in sheets.items():
            (input_dir / f"{name}.xlsx").write_bytes(build_workbook_bytes(sheet))
        kpi_df = run_etl(
            spark, input_dir, tmp_path / "warehouse", workbook_dir=input_dir
        ).filter("stage_order = 1")
    assert collect_sorted_rows(
        kpi_df,
        "ticket_id",
        "ticket_status",
        "client_name",
        "team_name",
        "no_of_products",
    ) == [
        ("T1", "On Hold", "Mart", "North", 10),
        ("T2", "On Hold", None, "North", 20),
        ("T9", "To Do", None, None, None),
    ]


def test_file_arriving_between_failure_and_restart_is_not_skipped(spark, tmp_path):
    early_time = datetime(2025, 6, 1)
    late_time = datetime(2025, 6, 2)
    warehouse_dir = tmp_path / "warehouse"
    input_dir = write_tables(
        tmp_path / "tables",
        bucket_objects=[make_object_listing_row("Success_1/A.xlsx", early_time)],
    )
    with pytest.raises(RunInterruptedError):
        run_nightly(
            Warehouse(spark, warehouse_dir),
            read_inputs(spark, input_dir),
            late_time,
            partial(stop_after, "sources"),
        )
    append_rows(
        input_dir, OBJECTS, [make_object_listing_row("Success_1/Z.xlsx", late_time)]
    )
    run_etl(spark, input_dir, warehouse_dir, late_time)
    assert read_all_watermarks(Warehouse(spark, warehouse_dir))[TRACKER] == early_time
    assert collect_sorted_rows(
        upsert_file_tracker(spark, input_dir, warehouse_dir), "filename"
    ) == [("A",), ("Z",)]


def test_reports_read_a_loaded_warehouse(spark, loaded):
    assert (
        sum(
            tasks
            for (tasks,) in collect_sorted_rows(team_kpis(spark, loaded.root), "tasks")
        )
        == loaded.read(KPI).count()
    )


def test_resumed_run_matches_uninterrupted_run(spark, awkward_dir, loaded, tmp_path):
    expected = SqlWarehouse(awkward_dir)
    expected.run()
    assert_matches_sql(
        resume_stopped_run(spark, awkward_dir, tmp_path),
        expected.connection,
        TICKET_LOCATIONS_SQL,
    )
    assert snapshot_warehouse(Warehouse(spark, tmp_path)) == snapshot_warehouse(loaded)


def test_watermarks_advance_after_data_is_written_and_steps_are_idempotent(
    spark, awkward_dir, loaded, tmp_path
):
    warehouse = open_target_warehouse(spark, awkward_dir, tmp_path, *LOADED_TABLES)
    inputs = read_inputs(spark, awkward_dir)
    watermarks = read_all_watermarks(warehouse)
    for step, table, pending_sources in (
        ("sources", TRACKER, WATERMARKED_SOURCES),
        ("facts", FACTS, TICKET_TABLES),
    ):
        with pytest.raises(RunInterruptedError):
            run_nightly(
                warehouse,
                inputs,
                DEFAULT_RUN_TIME,
                after_step=partial(stop_after, step),
            )
        warehouse = Warehouse(spark, tmp_path)
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            loaded.read(table)
        )
        assert read_watermarks(warehouse, *pending_sources) == {
            source: watermarks[source] for source in pending_sources
        }
        warehouse.record(UNFINISHED_RUN, {})
    run_nightly(warehouse, inputs, DEFAULT_RUN_TIME)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


def test_replay_persists_tables_and_watermarks_between_runs(spark, samples):
    expected = SqlWarehouse(samples / "sf0.01")
    for run_time in expected.times():
        expected.run(run_time)
    assert_matches_sql(
        replay_runs(spark, samples / "sf0.01").drop(*SURROGATE_KEY_COLUMNS),
        expected.connection,
        KPI_WITHOUT_IDS,
    )


def test_replay_does_not_rewrite_unchanged_tickets_on_every_run(
    spark, tmp_path, monkeypatch
):
    existing = [
        {"ticket_id": ticket_id, "insert_date": datetime(2024, 1, 1)}
        for ticket_id in ("idle", "active")
    ]
    statuses = dict(enumerate(["To Do", "On Hold", "In-progress"], start=1))
    sheet = [
        row
        for day, status in statuses.items()
        for row in make_sheet_export(
            datetime(2025, 6, day), {"ticket_id": " active", "ticket_status": status}
        )
    ]
    idle_files, active_statuses = set(), []

    def capture_ticket_state(warehouse, run_time):
        tickets_df = warehouse.read(WORK_IN_PROGRESS).select(
            "ticket_id", "ticket_status", "_metadata.file_path"
        )
        (_, status, _), (_, _, idle_file) = collect_sorted_rows(tickets_df)
        active_statuses.append(status)
        idle_files.add(idle_file)

    monkeypatch.setattr(nightly, "load_facts", capture_ticket_state)
    replay_runs(
        spark, write_tables(tmp_path, work_in_progress=existing, ticket_sheet=sheet)
    )
    assert active_statuses == list(statuses.values())
    assert len(idle_files) == 1


def test_replay_without_missed_runs_returns_empty_kpi_table(spark, empty_dir):
    assert replay_runs(spark, empty_dir).count() == 0


def test_failed_replay_resumes_after_last_completed_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    load_times = []

    def fail_third_load(warehouse, run_time):
        load_times.append(run_time)
        if len(load_times) == 3:
            raise OSError("storage went away")
        load_facts(warehouse, run_time)

    monkeypatch.setattr(nightly, "load_facts", fail_third_load)
    with pytest.raises(OSError, match="storage went away"):
        replay_runs(spark, awkward_dir, tmp_path)
    expected = SqlWarehouse(awkward_dir)
    after_failure = Warehouse(spark, tmp_path)
    for run_time in expected.times()[:2]:
        expected.run(run_time)
    assert_matches_sql(
        after_failure.read(KPI).drop(*SURROGATE_KEY_COLUMNS),
        expected.connection,
        KPI_WITHOUT_IDS,
    )
    assert all(map(after_failure.has, (SNAPSHOT, *ROUTE_EXPORTS.values())))

    kpi_df = replay_runs(spark, awkward_dir, tmp_path)
    assert load_times == [*EXPORT_TIMES[:3], *EXPORT_TIMES[2:]]
    for run_time in expected.times()[2:]:
        expected.run(run_time)
    assert_matches_sql(
        kpi_df.drop(*SURROGATE_KEY_COLUMNS), expected.connection, KPI_WITHOUT_IDS
    )


def test_ticket_lifecycle(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    row = {"ticket_id": "T1"}
    # Each step: (update, insert_date day in the completed table, same for in-progress, fact status ID, product count).
    steps = [
        ({"vendor_name": "First Name", "no_of_products_s": "10"}, [], [1], 1, 10),
        (
            {
                "vendor_name": "Second Name",
                "no_of_products_s": "12",
                "status_qc": "Completed",
            },
            [],
            [1],
            1,
            10,
        ),
        ({"closed_date_qc": "03-Jan-25"}, [], [3], 1, 12),
        ({"ticket_status": "Completed"}, [4], [], 5, 12),
        ({"ticket_status": "On Hold"}, [4], [5], 2, 12),
        ({"ticket_status": "Completed"}, [4], [], 2, 12),
    ]
    distinct_facts = set()
    for day, (
        update,
        completed_days,
        in_progress_days,
        status_id,
        product_count,
    ) in enumerate(steps, start=1):
        row = row | update
        run_time = datetime(2025, 1, day)
        ingested = ingest_sheet(
            create_table_df(spark, SHEET, make_sheet_export(run_time, row))
        )
        inputs = RunInputs(
            ingested,
            create_table_df(spark, OBJECTS, []),
            create_table_df(spark, ROSTER, []),
        )
        run_nightly(warehouse, inputs, run_time)
        insert_days = [
            [ticket.insert_date.day for ticket in warehouse.read(name).collect()]
            for name in TICKET_TABLES
        ]
        facts_df = warehouse.read(FACTS)
        assert insert_days == [completed_days, in_progress_days]
        assert collect_sorted_rows(
            facts_df.filter("stage_order = 1"), "ticstatus_id", "no_of_products"
        ) == [(status_id, product_count)]
        distinct_facts |= set(
            collect_sorted_rows(facts_df, "fact_id", "stage_order", "vendor_name")
        )
    assert sorted(fact[1:] for fact in distinct_facts) == [
        (order, "First Name") for order in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize(
    "job",
    [
        extract_file_metadata,
        stage_delta_rows,
        update_facts,
        upsert_file_tracker,
        run_etl,
    ],
)
def test_job_raises_on_missing_watermark(spark, tmp_path, job):
    with pytest.raises(MissingWatermarkError):
        job(spark, write_tables(tmp_path, etl_metadata=[]))


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (sync_tickets, WORK_IN_PROGRESS),
        (sync_dimensions, TEAM_MAP),
        (update_facts, WATERMARKS),
        (rebuild_facts, WATERMARKS),
    ],
)
def test_job_commits_nothing_when_last_write_fails(
    spark, awkward_dir, loaded, tmp_path, monkeypatch, job, last_table
):
    tables = (*ALL_TABLES, KPI)
    original_write = DataFrameWriter.parquet
    before = open_target_warehouse(spark, awkward_dir, tmp_path, *LOADED_TABLES)
    before.declare(TEAM_MAP)
    before.adopt(loaded, *tables)

    def fail_on_last_table(writer, path):
        if path.startswith(f"{before.root}/{last_table}/"):
            raise OSError("storage went away")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_last_table)
    with pytest.raises(OSError, match="storage went away"):
        job(spark, awkward_dir, tmp_path)
    assert list(map(Warehouse(spark, tmp_path).paths, tables)) == list(
        map(before.paths, tables)
    )


def test_empty_input_preserves_tables_and_watermarks_but_overwrites_exports(
    spark, awkward_dir, empty_dir, tmp_path
):
    before = open_target_warehouse(spark, awkward_dir, tmp_path, *LOADED_TABLES)
    sync_tickets(spark, empty_dir, tmp_path)
    upsert_file_tracker(spark, empty_dir, tmp_path)
    after = Warehouse(spark, tmp_path)
    assert list(map(after.paths, LOADED_TABLES)) == list(
        map(before.paths, LOADED_TABLES)
    )
    for export in ROUTE_EXPORTS.values():
        assert collect_sorted_rows(spark.read.text(after.paths(export))) == [
            (",".join(TICKET_COLUMNS),)
        ]


def test_initialize_adds_only_missing_tables_and_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    watermark = datetime(2024, 1, 1)
    write_watermarks(warehouse, {TRACKER: watermark, "other_source": watermark})
    warehouse.write(
        STAGE_LOOKUP,
        create_table_df(
            spark,
            STAGE_LOOKUP,
            [{"stage": "S", "stage_order": 1, "stage_color": "pink"}],
        ),
    )
    assert initialize(warehouse) == set(ALL_TABLES) - {WATERMARKS, STAGE_LOOKUP}
    table_paths = list(map(warehouse.paths, ALL_TABLES))
    assert initialize(warehouse) == set()
    assert list(map(warehouse.paths, ALL_TABLES)) == table_paths
    assert read_all_watermarks(warehouse) == dict.fromkeys(
        TICKET_TABLES, INITIAL_WATERMARK
    ) | {TRACKER: watermark, "other_source": watermark}
    assert collect_sorted_rows(warehouse.read(STAGE_LOOKUP), "stage_color") == [
        ("black",),
        ("blue",),
        ("pink",),
        ("purple",),
    ]
