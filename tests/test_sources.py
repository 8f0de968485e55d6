"""Test the warehouse, CSV I/O, directory listings and the database sink."""

import os
import shutil
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.operators.constraints import ConstraintError
from stageflow.operators.joins import can_broadcast
from stageflow.reports.dashboards import team_kpis
from stageflow.schemas import CLIENTS, SCHEMAS, TEAMS, TEXT, build_schema
from stageflow.sources import storage
from stageflow.sources.csv_files import read_csv, write_csv
from stageflow.sources.listing import list_objects
from stageflow.sources.literals import create_literal_table
from stageflow.sources.storage import materialize, new_scratch_path, get_checkpoint_dir
from stageflow.sources.warehouse import Warehouse, read_table
from tests.support.tables import in_order, collect_sorted_rows, create_table_df


def clients(spark, *names: str) -> DataFrame:
    return create_literal_table(spark, SCHEMAS[CLIENTS], enumerate(names))


def create_failing_df(spark) -> DataFrame:
    team_id = F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("lost"))
    return spark.range(100, numPartitions=4).select(team_id.alias("team_id"))


def test_multi_table_write_is_atomic(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.write(CLIENTS, clients(spark, "old"))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.write_all(
            {CLIENTS: clients(spark, "new"), TEAMS: create_failing_df(spark)}
        )
    for reader in (warehouse, Warehouse(spark, tmp_path)):
        assert collect_sorted_rows(reader.read(CLIENTS)) == [(0, "old")]
        assert not reader.has(TEAMS)


def test_reads_are_snapshot_isolated_and_conflicting_writes_fail(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    writer.write(CLIENTS, clients(spark, "old"))
    stale_warehouse = Warehouse(spark, tmp_path)
    writer.write(CLIENTS, writer.read(CLIENTS).replace("old", "new"))
    assert collect_sorted_rows(stale_warehouse.read(CLIENTS)) == [(0, "old")]
    assert writer.superseded_folders() == stale_warehouse.paths(CLIENTS)
    with pytest.raises(FileExistsError):
        stale_warehouse.write(CLIENTS, clients(spark, "rival"))
    assert collect_sorted_rows(read_table(spark, tmp_path, CLIENTS)) == [(0, "new")]


def test_warehouse_can_be_restored_to_another_path(spark, tmp_path):
    original = Warehouse(spark, tmp_path / "here")
    original.append(CLIENTS, clients(spark, "a"))
    original.append(CLIENTS, clients(spark, "b"))
    restored = Warehouse(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "the #2 copy")
    )
    assert all(path.startswith(restored.root) for path in restored.paths(CLIENTS))
    assert collect_sorted_rows(restored.read(CLIENTS), "client_name") == [
        ("a",),
        ("b",),
    ]
    assert can_broadcast(restored.read(CLIENTS))


def test_small_appends_are_compacted_into_one_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stageflow.sources.warehouse.MAX_SMALL_FILES", 2)
    warehouse = Warehouse(spark, tmp_path)
    for name in "abc":
        warehouse.append(CLIENTS, clients(spark, name))
    assert len(warehouse.paths(CLIENTS)) == 1
    assert collect_sorted_rows(warehouse.read(CLIENTS), "client_name") == [
        ("a",),
        ("b",),
        ("c",),
    ]


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_primary_key_violation_prevents_commit(spark, tmp_path, ids):
    with pytest.raises(ConstraintError, match="client_id"):
        Warehouse(spark, tmp_path, enforce_keys=True).write(
            CLIENTS,
            create_table_df(
                spark, CLIENTS, [{"client_id": client_id} for client_id in ids]
            ),
        )
    with pytest.raises(LookupError):
        read_table(spark, tmp_path, CLIENTS)


def test_natural_key_allows_existing_duplicates_but_rejects_new_ones(spark, tmp_path):
    Warehouse(spark, tmp_path).write(CLIENTS, clients(spark, "twice", "twice", "once"))
    Warehouse(spark, tmp_path, enforce_keys=True).upsert(
        CLIENTS, clients(spark, "twice"), ["client_id"]
    )
    reopened = Warehouse(spark, tmp_path)
    reopened.append(
        CLIENTS, create_table_df(spark, CLIENTS, [{"client_id": 7}, {"client_id": 8}])
    )
    for name in ("once", "twice"):
        with pytest.raises(ConstraintError, match=name):
            reopened.append(
                CLIENTS,
                create_table_df(
                    spark, CLIENTS, [{"client_id": 9, "client_name": name}]
                ),
            )
    assert read_table(spark, tmp_path, CLIENTS).count() == 5


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "the #1 root")
    original_files = set(
        warehouse.write(
            CLIENTS, clients(spark, *"abcdefgh").repartitionByRange(4, "client_id")
        ).inputFiles()
    )
    warehouse.upsert(CLIENTS, clients(spark), ["client_id"])
    assert (
        set(warehouse.read(CLIENTS).inputFiles()) == original_files
        and len(original_files) == 4
    )
    warehouse.upsert(CLIENTS, clients(spark, "A"), ["client_id"])
    assert len(original_files - set(warehouse.read(CLIENTS).inputFiles())) == 1
    warehouse.upsert(
        CLIENTS,
        clients(spark),
        ["client_id"],
        removed=create_table_df(spark, CLIENTS, [{"client_id": 7}]),
    )
    assert len(original_files - set(warehouse.read(CLIENTS).inputFiles())) == 2
    assert collect_sorted_rows(read_table(spark, warehouse.root, CLIENTS)) == list(
        enumerate("Abcdefg")
    )
    assert warehouse.superseded_folders() == []


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_read_table_does_not_modify_session_config(spark, empty_dir):
    session = spark.newSession()
    for key in (
        "spark.sql.codegen.maxFields",
        "spark.sql.adaptive.forceOptimizeSkewedJoin",
    ):
        session.conf.unset(key)
    original_conf = session.conf.getAll
    read_table(session, empty_dir, CLIENTS)
    assert session.conf.getAll == original_conf


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(' ,"\\\n\r\t#é😀\0\xa0', max_size=6)] * 3),
        max_size=40,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    schema = build_schema(first=TEXT, middle=TEXT, last=TEXT)
    csv_dir = new_scratch_path(spark, "csv")
    rows = [*rows, ("x" * 40_000, None, "007")]
    write_csv(create_literal_table(spark, schema, rows), csv_dir)
    assert collect_sorted_rows(read_csv(spark, csv_dir, schema)) == in_order(rows)


def test_interrupted_export_is_published_on_next_commit(spark, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    def read_export(export_dir: str) -> list[tuple]:
        return collect_sorted_rows(read_csv(spark, export_dir, SCHEMAS[CLIENTS]))

    Warehouse(spark, tmp_path).export("names", clients(spark, "old"))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(storage, "move", raise_storage_error)
        Warehouse(spark, tmp_path).export("names", clients(spark, "new"))
    reopened = Warehouse(spark, tmp_path)
    assert read_export(*reopened.paths("names")) == [(0, "new")]
    reopened.record("any_job", 1)
    assert read_export(f"{tmp_path}/published/names") == [(0, "new")]


@pytest.mark.parametrize("prefix", ["", "a/", "a/old d", "nowhere/"])
def test_list_objects_returns_exactly_the_files_under_prefix(
    spark, tmp_path, unhelpful_session, prefix
):
    root, updated_at = tmp_path / "the #1 root", datetime(2025, 3, 9, 2, 30)
    file_sizes = {
        "top.xlsx": 3,
        "a/empty": 0,
        "a/old desk/é #1 %20.xlsx": 5,
        "a/old desk/b/c/[x]:1": 1,
        "_drafts/.hidden": 2,
    }
    for name, size in (file_sizes | {"a/.empty.crc": 8, "a/_SUCCESS": 0}).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(bytes(size))
        os.utime(root / name, (updated_at.replace(tzinfo=UTC).timestamp(),) * 2)
    (root / "no files").mkdir()
    expected = [
        (name, size, updated_at, updated_at)
        for name, size in sorted(file_sizes.items())
        if name.startswith(prefix)
    ]
    assert collect_sorted_rows(list_objects(spark, str(root), prefix)) == expected
