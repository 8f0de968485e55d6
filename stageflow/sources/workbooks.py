"""Read ticket workbooks as DataFrames: decode on the executors, then normalize, validate and align columns in Spark.

The ticket sheet is a workbook's second tab. Row 1 holds free-text headers, and column A is ignored.
Every block of decoded rows includes its file's headers, so no step after decoding needs a join.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from stageflow.functions.object_names import is_workbook
from stageflow.functions.text import normalize_header
from stageflow.operators.merge import replace_by_key
from stageflow.schemas import (
    ABSENT_COLUMNS,
    BIGINT,
    BOOLEAN,
    INT,
    REQUIRED_COLUMNS,
    TEXT,
    TICKET_COLUMNS,
    TIMESTAMP,
    build_schema,
)
from stageflow.sources import xlsx
from stageflow.sources.listing import list_objects, with_content
from stageflow.sources.storage import estimate_size_bytes, materialize

TICKET_TAB = 1

# Keep blocks small, because Spark reads thousands of them into memory at a time.
BLOCK_ROWS = 25
BLOCKS_PER_BATCH = 200

# Lower bound on the target shard size, since each shard gets a full copy of the workbook.
SHARE_BYTES = 2**19

# Strings that spreadsheets and their users write for missing values.
NULL_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

OK = "ok"

BLOCK_SCHEMA = build_schema(
    source_file=TEXT,
    modified_at=TIMESTAMP,
    shares=INT,
    is_first=BOOLEAN,
    fault=TEXT,
    headers=ArrayType(TEXT),
    rows=ArrayType(build_schema(sheet_row=BIGINT, cells=ArrayType(TEXT))),
)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every workbook under a folder, regardless of name or size, into a materialized DataFrame."""
    files = with_content(
        list_objects(spark, folder).where(is_workbook(F.col("name"))), folder
    )
    return materialize(
        files.selectExpr("name AS source_file", "updated AS modified_at", "content")
    )


def decode_workbooks(
    workbooks: DataFrame, sheet_index: int = TICKET_TAB, keep_cells: bool = True
) -> DataFrame:
    """Decode one sheet of every workbook into blocks of ``rows`` without column A, each with its file's ``verdict``.

    Small workbooks are decoded without a shuffle, and larger ones are repartitioned by file. A workbook is split
    into row shards only if it exceeds the input bytes per core and would otherwise become a straggler task.

    One block per file has ``is_first`` set. A file that cannot be read in full yields only that block, with its
    ``fault``, and does not fail the other files. If ``keep_cells`` is false, blocks keep a row count but no rows.
    """
    size = F.zeroifnull(F.length("content"))
    parallelism = workbooks.sparkSession.sparkContext.defaultParallelism
    num_shards = (
        F.floor(
            size
            / float(max(estimate_size_bytes(workbooks) // parallelism, SHARE_BYTES))
        )
        + 1
    )
    files = workbooks.select(
        "source_file",
        "modified_at",
        "content",
        F.least(num_shards, F.lit(parallelism)).alias("shares"),
    )
    shards = files.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    repartitioned = shards.where(size >= SHARE_BYTES).repartition(
        "source_file", "share"
    )
    decoded = _decode_shards(
        repartitioned.union(shards.where(size < SHARE_BYTES)), sheet_index
    )
    validated = _with_header_validation(
        decoded.withColumn("names", F.transform("headers", normalize_header))
    )
    if keep_cells:
        blocks = _with_row_count(materialize(validated))
    else:
        blocks = materialize(_with_row_count(validated).drop("rows"))
    failed_shards = blocks.where((F.col("shares") > 1) & F.col("fault").isNotNull())
    if failed_shards.isEmpty():
        return blocks
    return replace_by_key(
        blocks, materialize(failed_shards.distinct()), ["source_file", "modified_at"]
    )


def _decode_shards(shares: DataFrame, sheet_index: int) -> DataFrame:
    """Decode shards into blocks. Every shard reads the header row; a file's other rows are assigned round-robin."""
    arrow_schema = to_arrow_schema(BLOCK_SCHEMA)

    def decode_shard(content: bytes, shard_id: int, shares: int) -> Iterator[dict]:
        try:
            rows = dict(
                xlsx.Worksheet(content, sheet_index).rows(
                    lambda row_num: row_num == 1 or row_num % shares == shard_id
                )
            )
        except xlsx.SheetNotFoundError:
            yield {"is_first": True, "fault": "no_second_sheet"}
        except xlsx.CORRUPT_FILE_ERRORS:
            yield {"is_first": True, "fault": "unreadable"}
        else:
            headers = rows.pop(1, [])[1:]
            data_rows = [
                {"sheet_row": row_num, "cells": cells[1:]}
                for row_num, cells in rows.items()
            ]
            for start in range(0, max(len(data_rows), 1), BLOCK_ROWS):
                yield {
                    "is_first": shard_id == start == 0,
                    "headers": headers,
                    "rows": data_rows[start : start + BLOCK_ROWS],
                }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (shard for batch in batches for shard in batch.to_pylist())
        blocks = (
            shard | block
            for shard in shards
            for block in decode_shard(shard["content"], shard["share"], shard["shares"])
        )
        for block_batch in batched(blocks, BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(block_batch), arrow_schema)

    return shares.mapInArrow(decode_batches, BLOCK_SCHEMA)


def _with_header_validation(blocks: DataFrame) -> DataFrame:
    """Validate headers, adding the first error as ``verdict``, the offending column names and the absent columns."""
    actual = F.col("_given")
    expected = F.lit(list(TICKET_COLUMNS))
    violations = {
        "duplicate_column": F.array_distinct(
            F.filter(actual, lambda name, i: name == F.get(actual, i + 1))
        ),
        "missing_required": F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), actual),
        "unknown_column": F.array_except(actual, expected),
    }
    first_error = F.coalesce(
        *[
            F.when(
                F.size(names) > 0,
                F.struct(
                    F.lit(error).alias("verdict"),
                    F.array_join(names, ",").alias("names"),
                ),
            )
            for error, names in violations.items()
        ]
    )
    return (
        blocks.withColumn("_given", F.sort_array(F.array_compact("names")))
        .withColumns(
            {"_fault": first_error, ABSENT_COLUMNS: F.array_except(expected, actual)}
        )
        .withColumns(
            {
                "verdict": F.coalesce("fault", "_fault.verdict", F.lit(OK)),
                "offending": F.col("_fault.names"),
            }
        )
        .drop("_given", "_fault")
    )


def _has_value(cell: Column) -> Column:
    return cell.isNotNull() & ~cell.isin(*NULL_VALUES)


def _is_data_row(row: Column) -> Column:
    """Check whether a row has a value in at least one named column."""
    named_cells = F.zip_with(
        row["cells"], "names", lambda cell, name: F.when(name.isNotNull(), cell)
    )
    return F.exists(named_cells, _has_value)


def _with_row_count(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("data_rows", F.array_size(F.filter("rows", _is_data_row)))


def extract_sheet_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its position and normalized column name."""
    rows = blocks.select("source_file", "names", F.inline("rows"))
    cells = rows.select("*", F.posexplode("cells").alias("at", "value"))
    return cells.where(_has_value(F.col("value"))).select(
        "source_file",
        "sheet_row",
        (F.col("at") + 2).alias("column_no"),
        F.get("names", F.col("at")).alias("column_name"),
        "value",
    )


def extract_sheet_headers(blocks: DataFrame) -> DataFrame:
    """Return one row per file and distinct ``header`` text."""
    header = F.explode(F.array_distinct(F.array_compact("headers"))).alias("header")
    return blocks.where("is_first").select("source_file", "modified_at", header)


def summarize_file_validation(blocks: DataFrame) -> DataFrame:
    """Return each file's validation result, offending columns, and counts of absent columns and data rows."""
    by_file = blocks.groupBy(
        "source_file",
        "verdict",
        "offending",
        F.array_size(ABSENT_COLUMNS).alias("absent_columns"),
    )
    return by_file.agg(F.sum("data_rows").alias("data_rows"))


def get_rejected_files(blocks: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the rejection reason."""
    rejected = blocks.where(F.col("is_first") & (F.col("verdict") != OK))
    return rejected.select("source_file", "modified_at", "verdict", "offending")


def extract_sheet_rows(blocks: DataFrame) -> DataFrame:
    """Return the data rows of all valid files as a raw ticket sheet.

    Columns are matched by name, regardless of order. ``absent`` lists the columns missing from the source file.
    """
    positions = F.transform(
        F.lit(list(TICKET_COLUMNS)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    rows = (
        blocks.where(F.col("verdict") == OK)
        .withColumn("positions", positions)
        .select(
            "source_file",
            "modified_at",
            ABSENT_COLUMNS,
            "positions",
            F.inline(F.filter("rows", _is_data_row)),
        )
        .withColumn(
            "cells", F.transform("cells", lambda cell: F.when(_has_value(cell), cell))
        )
    )
    column_exprs = [
        f"get(cells, positions[{i}]) AS {name}" for i, name in enumerate(TICKET_COLUMNS)
    ]
    return rows.selectExpr(
        "source_file",
        "sheet_row",
        "modified_at AS exported_at",
        *column_exprs,
        ABSENT_COLUMNS,
    )
