"""Distributed directory listing and file reading.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and collect the full
listing on the driver. This module instead lists breadth-first, with one Spark job per directory level.
Tasks access storage through PyArrow filesystems, which get credentials from the executor's environment.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from stageflow.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP, build_schema
from stageflow.sources.literals import create_literal_table
from stageflow.sources.storage import materialize, qualify_path

ENTRY_SCHEMA = build_schema(
    name=TEXT, is_folder=BOOLEAN, size_bytes=BIGINT, updated=TIMESTAMP
)
ENTRIES_PER_BATCH = 10_000

# Checksum files, job success markers and directory markers generated by the storage layer.
METADATA_FILE_PATTERN = r"(\A|/)(\.[^/]*\.crc|_SUCCESS|[^/]*_\$folder\$)\z"


def _arrow_uri(root: str) -> str:
    return quote(re.sub("^s3a:", "s3:", root), safe="/:@")


def _list_children(directories: DataFrame, root: str) -> DataFrame:
    """List each directory's immediate children. Names are relative to ``root``; directory names end in ``/``."""
    arrow_schema = to_arrow_schema(ENTRY_SCHEMA)
    root_uri = _arrow_uri(root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        entries = (
            {
                "name": directory
                + entry.base_name
                + ("/" if entry.type == FileType.Directory else ""),
                "is_folder": entry.type == FileType.Directory,
                "size_bytes": entry.size,
                "updated": entry.mtime,
            }
            for batch in batches
            for directory in batch["name"].to_pylist()
            for entry in fs.get_file_info(FileSelector(f"{base_path}/{directory}"))
        )
        for entry_batch in batched(entries, ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(entry_batch), arrow_schema)

    num_partitions = directories.sparkSession.sparkContext.defaultParallelism
    return (
        directories.select("name")
        .repartition(num_partitions, "name")
        .mapInArrow(list_entries, ENTRY_SCHEMA)
    )


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List all files under ``root`` whose relative path starts with ``prefix``, in the tracker's input format.

    Directories that cannot contain a match are pruned. The listing provides no creation time, so
    ``time_created`` is set to ``updated``.
    """
    root = qualify_path(spark, root)
    name = F.col("name")
    may_match = name.startswith(prefix) | F.lit(prefix).startswith(name)
    level_listings = []
    directories = create_literal_table(spark, build_schema(name=TEXT), [("",)])
    while not directories.isEmpty():
        level_listings.append(
            materialize(_list_children(directories, root).where(may_match))
        )
        directories = level_listings[-1].where("is_folder")
    return (
        reduce(DataFrame.union, level_listings)
        .where(
            ~F.col("is_folder")
            & name.startswith(prefix)
            & ~name.rlike(METADATA_FILE_PATTERN)
        )
        .select("name", "size_bytes", F.col("updated").alias("time_created"), "updated")
    )


def with_content(objects: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with each listed file's bytes, or null if the file no longer exists."""
    root_uri = _arrow_uri(qualify_path(objects.sparkSession, root))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for file_row in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            try:
                with fs.open_input_file(f"{base_path}/{file_row['name'][0]}") as stream:
                    content = stream.read()
            except FileNotFoundError:
                content = None
            yield file_row.append_column("content", pa.array([content], pa.binary()))

    schema = StructType([*objects.schema, StructField("content", BinaryType())])
    num_partitions = objects.sparkSession.sparkContext.defaultParallelism
    return objects.repartition(num_partitions, "name").mapInArrow(read_files, schema)
