"""A directory of named Parquet tables and CSV exports with atomic multi-table commits.

Spark cannot overwrite a table that it is reading, and it cannot write two tables atomically. So every
write goes to a new directory, and a small versioned manifest, written last, lists the current files::

    <root>/work_completed/<id>/part-*.parquet
    <root>/_manifests/0000000012.json
    <root>/published/kpi_table/part-*.parquet

Files that no manifest references are never read, so partial writes are harmless. After a commit, outputs for
downstream consumers are moved to a stable path under ``published``, and the previous version is archived with
the other superseded ones. Nothing is overwritten or deleted. A plain directory of ``<table>.parquet`` files is
also a valid warehouse that has no manifest yet. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from posixpath import dirname
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators.constraints import (
    conform_to_schema,
    require_no_new_repeats,
    require_unique_key,
)
from stageflow.operators.joins import split_by_bloom_filter
from stageflow.schemas import KPI, KPI_CHANGES, NATURAL_KEYS, PRIMARY_KEYS, SCHEMAS
from stageflow.session import run_concurrently
from stageflow.sources import storage
from stageflow.sources.csv_files import write_csv
from stageflow.sources.literals import create_literal_table

log = logging.getLogger(__name__)

MANIFESTS = "_manifests"
PUBLISHED = "published"
PUBLISHED_TABLES = (KPI, KPI_CHANGES)

# Once a table has this many small files, the next write compacts them.
MAX_SMALL_FILES = 24
SMALL_FILE_BYTES = 4 * 2**20


@dataclass
class Manifest:
    """Warehouse metadata: each table's data paths, job progress, published paths and the key enforcement flag."""

    folders: dict[str, list[str]]
    progress: dict[str, object] = field(default_factory=dict)
    published: dict[str, str] = field(default_factory=dict)
    enforce_keys: bool = False


class Warehouse:
    """A snapshot of the tables under ``root`` at open time, plus the changes made through this instance.

    With ``enforce_keys``, a write is rejected if it has a null or duplicate primary key or introduces a duplicate
    natural key. Once committed, the setting is persisted and applies to all later writers.
    """

    def __init__(self, spark: SparkSession, root: str, enforce_keys: bool = False):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self._in_transaction = False
        manifests = [
            name
            for name in storage.list_child_names(spark, f"{self.root}/{MANIFESTS}")
            if name.endswith(".json")
        ]
        self._version = int(max(manifests, default="0").removesuffix(".json"))
        if self._version:
            self._manifest = Manifest(
                **json.loads(
                    storage.read_text(spark, self._manifest_path(self._version))
                )
            )
        else:
            tables = [
                name
                for name in storage.list_child_names(spark, self.root)
                if name.endswith(".parquet")
            ]
            self._manifest = Manifest(
                {name.removesuffix(".parquet"): [name] for name in tables}
            )
        self._manifest.enforce_keys |= enforce_keys

    def has(self, name: str) -> bool:
        """Return whether the table or export exists."""
        return name in self._manifest.folders

    def paths(self, name: str) -> list[str]:
        """Return the directories and individual files that currently make up the table or export."""
        if not self.has(name):
            raise LookupError(f"{self.root} has no table {name}")
        if name in self._manifest.published and not self._is_staged(name):
            return [self._absolute(self._manifest.published[name])]
        return [self._absolute(path) for path in self._manifest.folders[name]]

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        return self._scan(name, self.paths(name))

    def read_or_empty(
        self, name: str, template_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a table or, if missing, return an empty DataFrame with the declared or ``template_df`` schema."""
        if self.has(name):
            return self.read(name)
        return create_literal_table(
            self.spark, SCHEMAS[name] if template_df is None else template_df.schema
        )

    def progress(self, job: str, default=None):
        """Return the job's last recorded progress."""
        return self._manifest.progress.get(job, default)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back if it raises. Nested transactions join the outer one."""
        if self._in_transaction:
            yield
            return
        previous_manifest, self._in_transaction = deepcopy(self._manifest), True
        try:
            yield
            if self._manifest != previous_manifest:
                manifest_json = json.dumps(asdict(self._manifest), indent=1)
                storage.create_text(
                    self.spark, self._manifest_path(self._version + 1), manifest_json
                )
                self._version += 1
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False
        self._move_into_place()

    def together(self, *operations: Callable[[], object]) -> None:
        """Run independent operations concurrently in one transaction."""
        with self.transaction():
            run_concurrently(self.spark, operations)

    def declare(self, *names: str) -> None:
        """Register missing tables as empty, without writing any data files."""
        with self.transaction():
            self._manifest.folders.update(
                {name: [] for name in names if not self.has(name)}
            )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored result."""
        self._store(name, df, kept=[], replaced=self._paths_or_none(name))
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently in one transaction."""
        self.together(*[partial(self.write, name, df) for name, df in tables.items()])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows with new primary keys. ``df`` is evaluated twice; an empty append to existing data is a no-op."""
        kept, replaced = self._paths_or_none(name), []
        if kept and df.isEmpty():
            return
        if len(kept) >= MAX_SMALL_FILES:
            kept, replaced = self._sort_files(name, outdated=None)
        self._store(
            name,
            df.unionByName(self._scan(name, replaced)) if replaced else df,
            kept,
            replaced,
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` on ``keys``, delete existing rows whose key is in ``removed``, and return the upserted rows.

        Only files containing an affected key are rewritten, so the cost scales with the change, not the table.
        """
        if not self._paths_or_none(name):
            return self.write(name, df)
        df = storage.materialize(df, self.spark)
        affected_keys = (
            df.select(*keys)
            if removed is None
            else df.select(*keys).union(removed.select(*keys))
        )
        kept, replaced = self._sort_files(name, affected_keys)
        if replaced:
            unchanged_rows = self._scan(name, replaced).join(
                affected_keys, list(keys), "left_anti"
            )
            self._store(name, df.unionByName(unchanged_rows), kept, replaced)
        elif not df.isEmpty():
            self._store(name, df, kept, replaced)
        return df

    def set_apart(self, name: str, keys: DataFrame) -> None:
        """Cluster the rows with these keys into separate files, so that upserting them rewrites few other rows.

        Only the file layout changes. Does nothing if the table is missing.
        """
        if not (replaced := self._paths_or_none(name)):
            return
        matched, unmatched = split_by_bloom_filter(self.read(name), keys)
        with self.transaction():
            self._store(name, unmatched, [], replaced)
            self._store(name, matched, self.paths(name), replaced)

    def export(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite a CSV export. No files from earlier exports remain in its published directory."""
        folder = self._new_folder(name)
        write_csv(df, folder, partition_by)
        self._set_paths(name, [folder], is_published=True)

    def adopt(self, source: "Warehouse", *names: str) -> None:
        """Shallow-clone the named tables that exist only in ``source``. Their files are referenced, not copied."""
        missing_tables = [
            name for name in names if source.has(name) and not self.has(name)
        ]
        with self.transaction():
            self._manifest.folders.update(
                {name: source.paths(name) for name in missing_tables}
            )

    def forget(self, *names: str) -> None:
        """Drop tables from the manifest without deleting their files."""
        with self.transaction():
            for name in names:
                self._manifest.folders.pop(name, None)
                self._manifest.published.pop(name, None)

    def record(self, job: str, progress) -> None:
        """Record a job's progress as a JSON value. In a transaction, it is committed atomically with the data."""
        with self.transaction():
            self._manifest.progress[job] = progress

    def superseded_folders(self) -> list[str]:
        """List old versions and uncommitted writes, for a retention job to delete while no load is running."""
        current_paths = {
            path for name in self._manifest.folders for path in self.paths(name)
        }
        table_dirs = [f"{self.root}/{name}" for name in self._manifest.folders]
        all_paths = {
            f"{path}/{child}"
            for path in table_dirs
            for child in storage.list_child_names(self.spark, path)
        }
        return sorted(all_paths - current_paths - set(map(dirname, current_paths)))

    def _sort_files(
        self, name: str, outdated: DataFrame | None
    ) -> tuple[list[str], list[str]]:
        """Return the paths to keep and the files to rewrite or compact. Only key columns are scanned."""
        table, is_outdated = self.read(name), F.lit(False)
        rows = table.select("*", "_metadata.file_path", "_metadata.file_size")
        if outdated is not None:
            rows = rows.join(
                outdated.withColumn("_outdated", F.lit(True)), outdated.columns, "left"
            )
            is_outdated = F.col("_outdated").isNotNull()
        file_stats = sorted(
            rows.groupBy("file_path", "file_size").agg(F.bool_or(is_outdated)).collect()
        )
        needs_compaction = (
            sum(size < SMALL_FILE_BYTES for _, size, _ in file_stats) >= MAX_SMALL_FILES
        )
        kept, replaced = [], []
        for uri, size, has_outdated in file_stats:
            (
                replaced
                if has_outdated or needs_compaction and size < SMALL_FILE_BYTES
                else kept
            ).append(unquote(uri))
        unchanged_dirs = set(self.paths(name)) - set(map(dirname, replaced))
        return (
            sorted(
                {
                    dirname(path) if dirname(path) in unchanged_dirs else path
                    for path in kept
                }
            ),
            replaced,
        )

    def _store(
        self, name: str, df: DataFrame, kept: list[str], replaced: list[str]
    ) -> None:
        folder = self._new_folder(name)
        log.info("writing %s to %s, next to %d kept paths", name, folder, len(kept))
        (conform_to_schema(df, SCHEMAS[name]) if name in SCHEMAS else df).write.parquet(
            folder
        )
        if self._manifest.enforce_keys and name in PRIMARY_KEYS:
            written = self._scan(name, [folder])
            checks = [partial(require_unique_key, written, PRIMARY_KEYS[name], name)]
            if name in NATURAL_KEYS:
                existing = self._scan(name, kept), self._scan(name, replaced)
                checks.append(
                    partial(
                        require_no_new_repeats,
                        *existing,
                        written,
                        NATURAL_KEYS[name],
                        name,
                    )
                )
            run_concurrently(self.spark, checks)
        self._set_paths(name, [*kept, folder], is_published=name in PUBLISHED_TABLES)

    def _set_paths(self, name: str, paths: list[str], is_published: bool) -> None:
        """Record a table's paths. Those under the root are relative, so the warehouse can be moved or restored."""
        with self.transaction():
            self._manifest.folders[name] = [
                path.removeprefix(f"{self.root}/") for path in paths
            ]
            if is_published:
                self._manifest.published[name] = f"{PUBLISHED}/{name}"

    def _is_staged(self, name: str) -> bool:
        return storage.exists(
            self.spark, self._absolute(self._manifest.folders[name][0])
        )

    def _move_into_place(self) -> None:
        """Move staged outputs to their published paths. After a crash, the next transaction completes the move."""
        for name in filter(self._is_staged, self._manifest.published):
            published_path = self._absolute(self._manifest.published[name])
            if storage.exists(self.spark, published_path):
                storage.move(self.spark, published_path, self._new_folder(name))
            storage.move(self.spark, *self.paths(name), published_path)

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_table(self.spark, SCHEMAS[name])
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(*paths)

    def _paths_or_none(self, name: str) -> list[str]:
        return self.paths(name) if self.has(name) else []

    def _absolute(self, path: str) -> str:
        return path if ":" in path else f"{self.root}/{path}"

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid4().hex}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS}/{version:010d}.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a warehouse or a plain directory of Parquet tables."""
    return Warehouse(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot."""
    source = Warehouse(spark, data_dir)
    return [source.read(name) for name in names]


def open_target_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    *seed_tables: str,
    enforce_keys: bool = False,
) -> Warehouse:
    """Open a job's target warehouse at ``warehouse_dir``, or create one in the shared scratch directory.

    Any ``seed_tables`` missing from the target are initialized from ``data_dir``.
    """
    target = Warehouse(
        spark,
        warehouse_dir or storage.new_scratch_path(spark, "warehouse"),
        enforce_keys,
    )
    if seed_tables:
        target.adopt(Warehouse(spark, data_dir), *seed_tables)
    return target
