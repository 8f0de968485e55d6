"""Helpers for building small test tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stageflow.plans.marks import WATERMARKED_SOURCES
from stageflow.plans.setup import LOADED_TABLES
from stageflow.schemas import WATERMARKS, OBJECTS, ROSTER, SCHEMAS, SHEET, WORKBOOKS
from stageflow.workflow import INITIAL_WATERMARK

INPUT_TABLES = (SHEET, WORKBOOKS, OBJECTS, ROSTER, *LOADED_TABLES)
INITIAL_WATERMARKS = [
    {"table_name": source, "last_loaded_at": INITIAL_WATERMARK}
    for source in WATERMARKED_SOURCES
]


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_rows(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table. Omitted tables are empty, except watermarks, which get their initial values."""
    for table_name in INPUT_TABLES:
        append_rows(
            data_dir,
            table_name,
            tables.get(
                table_name, INITIAL_WATERMARKS if table_name == WATERMARKS else []
            ),
        )
    return str(data_dir)


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def make_sheet_export(exported_at: datetime, *rows: dict) -> list[dict]:
    """Build one sheet export, adding source metadata and sequential row numbers."""
    metadata = {
        "source_file": f"sheet-{exported_at:%Y%m%d%H%M%S}.xlsx",
        "exported_at": exported_at,
    }
    return [
        metadata | {"sheet_row": row_number} | row
        for row_number, row in enumerate(rows, start=2)
    ]


def make_object_listing_row(
    name: str, updated: datetime, listed_at: datetime | None = None
) -> dict:
    return {
        "name": name,
        "time_created": updated,
        "updated": updated,
        "listed_at": listed_at or updated,
    }


def load_into_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Copy the input tables into a new in-memory DuckDB database and return its connection."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    cursor = connection.execute(query)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(collect_sorted_rows(df), cursor.fetchall())


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    return (
        math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
        if isinstance(got, float)
        else got == wanted
    )


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
