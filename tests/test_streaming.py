"""Test that streaming results are independent of batching, arrival order and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stageflow.operators.cleaning import rejected_rows
from stageflow.plans import sql as plan_sql
from stageflow.plans.intake import QUARANTINED_FILES, QUARANTINED_ROWS
from stageflow.schemas import OBJECTS, SHEET, TICKET_TABLES, WORK_COMPLETED, WORKBOOKS
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_table
from stageflow.streaming import sql
from stageflow.streaming.confirmations import CONFIRMATIONS, stream_upload_confirmations
from stageflow.streaming.files import (
    BURSTS,
    LIVE_TRACKER,
    stream_file_tracker,
    stream_hourly_uploads,
    stream_reupload_bursts,
)
from stageflow.streaming.tickets import (
    LATEST_WORKBOOK_ROWS,
    TICKET_STATES,
    stream_client_progress,
    stream_ticket_sync,
    stream_workbook_intake,
)
from tests.support.awkward_data import EXPORT_TIMES
from tests.support.sql_warehouse import SqlWarehouse
from tests.support.tables import (
    append_rows,
    assert_matches_sql,
    make_object_listing_row,
    read_rows,
    collect_sorted_rows,
    make_sheet_export,
    load_into_duckdb,
    write_tables,
)
from tests.support.workbooks import naive_parse_sheet

ORDER_INDEPENDENT_STREAMS = {
    stream_file_tracker: sql.LIVE_FILE_TRACKER,
    stream_hourly_uploads: sql.HOURLY_UPLOADS,
    stream_reupload_bursts: sql.REUPLOAD_BURSTS,
    stream_client_progress: sql.CLIENT_PROGRESS,
    stream_upload_confirmations: sql.UPLOAD_CONFIRMATIONS,
}


def split_into_shuffled_batches(
    source_dir: str, table: str, num_batches: int
) -> list[list[dict]]:
    rows = read_rows(source_dir, table)
    random.Random(5).shuffle(rows)
    return [rows[batch_index::num_batches] for batch_index in range(num_batches)]


def delete_last_checkpoint_commit(target: Path) -> None:
    """Simulate a crash after a batch is published but before Spark commits it to the checkpoint."""
    (commits_dir,) = target.glob("_checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_STREAMS, ids=lambda job: job.__name__)
def test_out_of_order_input_with_restarts_matches_batch_result(
    spark, awkward_dir, tmp_path, job
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    batches = {
        table: split_into_shuffled_batches(awkward_dir, table, 3)
        for table in (SHEET, OBJECTS)
    }
    for arrivals in (
        [(SHEET, 0), (OBJECTS, 0)],
        [(OBJECTS, 1), (OBJECTS, 2)],
        [(SHEET, 1), (SHEET, 2)],
    ):
        for table, batch_index in arrivals:
            append_rows(source, table, batches[table][batch_index])
        job(spark, source, target, files_per_batch=1)
        delete_last_checkpoint_commit(target)
    manifests = sorted(target.glob("_manifests/*"))
    assert_matches_sql(
        job(spark, source, target),
        load_into_duckdb(awkward_dir),
        ORDER_INDEPENDENT_STREAMS[job],
    )
    assert sorted(target.glob("_manifests/*")) == manifests


def test_batch_failing_before_commit_is_applied_exactly_once_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(Warehouse, "record", raise_storage_error)
        stream_reupload_bursts(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        stream_reupload_bursts(spark, awkward_dir, tmp_path),
        load_into_duckdb(awkward_dir),
        sql.REUPLOAD_BURSTS,
    )


@pytest.mark.parametrize(
    "job",
    [*ORDER_INDEPENDENT_STREAMS, stream_workbook_intake],
    ids=lambda job: job.__name__,
)
def test_stream_starts_with_empty_source_dir(spark, tmp_path, job):
    assert job(spark, tmp_path).isEmpty()


def test_missing_checkpoint_raises_instead_of_skipping_batches(
    spark, awkward_dir, tmp_path
):
    Warehouse(spark, tmp_path).record(f"{BURSTS}_batch", 3)
    with pytest.raises(FileNotFoundError):
        stream_reupload_bursts(spark, awkward_dir, tmp_path)


def test_late_upload_merges_two_bursts_without_affecting_other_vendors(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    start_time = datetime(2025, 6, 1, 12)
    end_time = start_time + timedelta(minutes=50)
    append_rows(
        source,
        OBJECTS,
        [
            make_object_listing_row("Failed/A.xlsx", start_time),
            make_object_listing_row("Success/A.xlsx", end_time),
            make_object_listing_row("Failed/B.xlsx", start_time),
        ],
    )
    assert stream_reupload_bursts(spark, source, target).count() == 3
    append_rows(
        source,
        OBJECTS,
        [make_object_listing_row("Failed/A.xlsx", start_time + timedelta(minutes=25))],
    )
    assert collect_sorted_rows(stream_reupload_bursts(spark, source, target)) == [
        ("A", start_time, end_time, 3, 2, True),
        ("B", start_time, start_time, 1, 1, False),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_file_tracker, LIVE_TRACKER),
        (stream_reupload_bursts, BURSTS),
        (stream_client_progress, TICKET_STATES),
        (stream_upload_confirmations, CONFIRMATIONS),
        (stream_ticket_sync, WORK_COMPLETED),
    ],
)
def test_insert_only_batch_does_not_rewrite_existing_files(spark, tmp_path, job, table):
    source = write_tables(tmp_path / "source")
    target = tmp_path / "target"
    file_snapshots = []
    for event_time in (datetime(2025, 1, 1), datetime(2025, 6, 1)):
        ticket = {
            "ticket_id": f"T{event_time.month}",
            "ticket_status": "Completed",
            "vendor_name": "Acme",
        }
        append_rows(source, SHEET, make_sheet_export(event_time, ticket))
        append_rows(
            source, OBJECTS, [make_object_listing_row("Success/Acme.xlsx", event_time)]
        )
        job(spark, source, target)
        file_snapshots.append(
            set(
                collect_sorted_rows(
                    read_table(spark, target, table), "_metadata.file_path"
                )
            )
        )
    assert file_snapshots[0] < file_snapshots[1]


def sync_exports_sequentially(source_dir: str) -> SqlWarehouse:
    expected = SqlWarehouse(source_dir)
    for exported_at in expected.times(with_listings=False):
        expected.sync_tickets(exported_at)
    return expected


def test_exports_in_same_batch_are_applied_sequentially(spark, data_dir):
    summary_sql = f"SELECT table_name, {plan_sql.SUMMARY_SELECT_LIST} FROM ({plan_sql.STORED_TICKETS})"
    assert_matches_sql(
        stream_ticket_sync(spark, data_dir),
        sync_exports_sequentially(data_dir).connection,
        summary_sql,
    )


def test_ticket_tables_are_independent_of_export_batching(spark, awkward_dir, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    sheet_rows = read_rows(awkward_dir, SHEET)
    open_target_warehouse(spark, awkward_dir, target, *TICKET_TABLES)
    for export_times in (EXPORT_TIMES[:1], EXPORT_TIMES[1:3], EXPORT_TIMES[3:]):
        append_rows(
            source,
            SHEET,
            [row for row in sheet_rows if row["exported_at"] in export_times],
        )
        stream_ticket_sync(spark, source, target)
        delete_last_checkpoint_commit(target)
    expected = sync_exports_sequentially(awkward_dir)
    for table in TICKET_TABLES:
        assert_matches_sql(
            read_table(spark, target, table), expected.connection, f"FROM {table}"
        )
    rejected_df = rejected_rows(read_table(spark, awkward_dir, SHEET))
    assert collect_sorted_rows(
        read_table(spark, target, QUARANTINED_ROWS)
    ) == collect_sorted_rows(rejected_df)


def test_latest_workbook_row_is_kept_regardless_of_arrival_order(
    spark, data_dir, tmp_path
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    for batch in split_into_shuffled_batches(data_dir, WORKBOOKS, 2):
        append_rows(source, WORKBOOKS, batch)
        latest_df = stream_workbook_intake(spark, source, target)
    expected = SqlWarehouse(data_dir)
    expected.take_sheet_from_workbooks()
    batch_sql = plan_sql.ROUTED_BATCH.replace(plan_sql.CLEANED_ROWS, "FROM cleaned")
    assert_matches_sql(
        latest_df,
        expected.connection,
        f"SELECT table_name AS {', '.join(latest_df.columns)} FROM ({batch_sql})",
    )
    stored_df = read_table(spark, target, LATEST_WORKBOOK_ROWS)
    assert_matches_sql(
        stored_df,
        expected.connection,
        f"SELECT * EXCLUDE (table_name) FROM ({batch_sql})",
    )
    rejected_files = [
        (file["source_file"],)
        for file in read_rows(data_dir, WORKBOOKS)
        if naive_parse_sheet(file)[0][0] != "ok"
    ]
    assert collect_sorted_rows(
        read_table(spark, target, QUARANTINED_FILES), "source_file"
    ) == sorted(rejected_files)
