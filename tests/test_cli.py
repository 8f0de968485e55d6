"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from stageflow.cli import build_parser, main
from stageflow.jobs import JOBS
from stageflow.plans.marks import read_watermarks
from stageflow.schemas import FACTS, TICKET_TABLES
from stageflow.sources.warehouse import Warehouse


def test_every_job_has_help(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    with pytest.raises(SystemExit):
        parser.parse_args(["run_etl", "--help"])
    assert "--warehouse-dir" in capsys.readouterr().out


def test_passes_options_to_job_and_converts_run_time_to_utc(
    spark, awkward_dir, tmp_path
):
    warehouse_dir = str(tmp_path / "target")
    output_dir = str(tmp_path / "output")
    main(
        [
            "update_facts",
            awkward_dir,
            "--warehouse-dir",
            warehouse_dir,
            "--run-time",
            "2025-08-01T02:00+02:00",
            "--output",
            output_dir,
        ]
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert read_watermarks(warehouse, *TICKET_TABLES) == dict.fromkeys(
        TICKET_TABLES, datetime(2025, 8, 1)
    )
    assert spark.read.parquet(output_dir).count() == warehouse.read(FACTS).count()


def test_propagates_job_errors(spark, tmp_path):
    with pytest.raises(LookupError, match=FACTS):
        main(["client_kpis", str(tmp_path)])
