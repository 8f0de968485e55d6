"""Replay full pipeline runs step by step in DuckDB, using each job's SQL statement."""

from datetime import datetime

from stageflow.plans import sql
from stageflow.plans.setup import LOADED_TABLES
from stageflow.schemas import (
    ASSOCIATES,
    CLIENTS,
    FACTS,
    WATERMARKS,
    SHEET,
    TEAMS,
    TICKET_COLUMNS,
    TICKET_TABLES,
    TRACKER,
    WORKBOOKS,
)
from tests.support.tables import create_arrow_table, read_rows, load_into_duckdb
from tests.support.workbooks import naive_parse_sheet

SURROGATE_KEY_COLUMNS = ("fact_id", "client_id", "associate_id", "team_id")
KPI_WITHOUT_IDS = (
    f"SELECT * EXCLUDE ({', '.join(SURROGATE_KEY_COLUMNS)}) FROM ({sql.KPI_TABLE})"
)
CHANGED_TICKETS_PREDICATE = (
    "(source_table, ticket_id) IN (SELECT (table_name, ticket_id) FROM changed)"
)


class SqlWarehouse:
    """A DuckDB copy of a directory's tables, updated in place by each pipeline step."""

    def __init__(self, data_dir: str):
        self.connection = load_into_duckdb(data_dir)
        self._folder = data_dir
        self._store("cleaned", sql.CLEANED_ROWS)
        self._store("all_objects", "FROM bucket_objects")

    def times(self, with_listings: bool = True) -> list[datetime]:
        listings_sql = (
            "UNION SELECT listed_at FROM all_objects" if with_listings else ""
        )
        return sorted(
            batch_time
            for (batch_time,) in self.connection.execute(
                f"SELECT DISTINCT exported_at FROM ticket_sheet {listings_sql}"
            ).fetchall()
        )

    def take_sheet_from_workbooks(self) -> None:
        """Rebuild the ``cleaned`` table from the rows of the valid workbooks."""
        sheets = [
            rows
            for workbook in read_rows(self._folder, WORKBOOKS)
            if (rows := naive_parse_sheet(workbook)[1])
        ]
        self.connection.register(
            "decoded",
            create_arrow_table(SHEET, [row for rows in sheets for row in rows]),
        )
        self._store("ticket_sheet", "FROM decoded")
        self._store("cleaned", sql.CLEANED_ROWS)
        for first_row, *_ in sheets:
            if null_assignments := ", ".join(
                f"{name} = NULL" for name in TICKET_COLUMNS if name not in first_row
            ):
                self.connection.execute(
                    f"UPDATE cleaned SET {null_assignments} WHERE source_file = ?",
                    [first_row["source_file"]],
                )

    def start_empty(self) -> None:
        for table_name in set(LOADED_TABLES) - {WATERMARKS}:
            self.connection.execute(f"DELETE FROM {table_name}")
        self.connection.execute("UPDATE etl_metadata SET last_loaded_at = '1900-01-01'")

    def sync_tickets(self, batch_time: datetime | None = None) -> None:
        batch_sql = (
            f"FROM cleaned WHERE exported_at = '{batch_time}'"
            if batch_time
            else "FROM cleaned"
        )
        self._store(
            "synced",
            sql.SYNCED_TICKET_TABLES.replace(sql.CLEANED_ROWS, batch_sql),
            batch_time,
        )
        self._store("changed", f"FROM synced EXCEPT FROM ({sql.STORED_TICKETS})")
        for table_name in TICKET_TABLES:
            self._store(
                table_name,
                f"SELECT * EXCLUDE (table_name) FROM synced WHERE table_name = '{table_name}'",
            )

    def run(self, batch_time: datetime | None = None) -> None:
        """Run the pipeline on all input at the default run time, or at ``batch_time`` on that batch only."""
        self.sync_tickets(batch_time)
        self._store(
            "bucket_objects",
            (
                f"FROM all_objects WHERE listed_at = '{batch_time}'"
                if batch_time
                else "FROM all_objects"
            ),
        )
        self._store(TRACKER, sql.UPSERT_FILE_TRACKER, batch_time)
        max_updated_sql = f"(SELECT max(updated) FROM ({sql.EXTRACT_FILE_METADATA}))"
        self._set_marks(f"coalesce({max_updated_sql}, last_loaded_at)", "file_tracker")
        self._store(
            "members", f"FROM ({sql.DIMENSION_MEMBERS}) WHERE stored_id IS NULL"
        )
        for dimension, table_name in {
            "client": CLIENTS,
            "associate": ASSOCIATES,
            "team": TEAMS,
        }.items():
            select_list = f"{self._new_id(dimension, table_name)}, name{', team_lead' if dimension == 'team' else ''}"
            self.connection.execute(
                f"INSERT INTO {table_name} SELECT {select_list} FROM members WHERE dimension = '{dimension}'"
            )
        fact_id_sql = (
            f"coalesce(stored_fact_id, {self._new_id('fact', FACTS)}) AS fact_id"
        )
        facts_sql = sql.UPDATED_FACTS.replace(
            sql.STAGE_DELTA_ROWS,
            f"{sql.STAGE_DELTA_ROWS} OR {CHANGED_TICKETS_PREDICATE}",
        )
        self._store(
            FACTS,
            f"SELECT {fact_id_sql}, * EXCLUDE (stored_fact_id) FROM ({facts_sql})",
            batch_time,
        )
        self._set_marks(
            f"TIMESTAMP '{batch_time}'" if batch_time else sql.RUN_TIME, "work_%"
        )

    @staticmethod
    def _new_id(key_prefix: str, table_name: str) -> str:
        return f"(SELECT greatest(max({key_prefix}_id), 1000000000) FROM {table_name}) + row_number() OVER ()"

    def _set_marks(self, watermark_sql: str, table_pattern: str) -> None:
        self.connection.execute(
            f"UPDATE etl_metadata SET last_loaded_at = {watermark_sql} WHERE table_name LIKE '{table_pattern}'"
        )

    def _store(
        self, table_name: str, query: str, run_time: datetime | None = None
    ) -> None:
        rendered_query = (
            query.replace(sql.RUN_TIME, f"TIMESTAMP '{run_time}'")
            if run_time
            else query
        )
        self.connection.execute(
            f"CREATE OR REPLACE TABLE {table_name} AS {rendered_query}"
        )
