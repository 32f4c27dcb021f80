"""Tests for the CLI commands, in the order an operator would run them."""

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, collect_sorted_rows
from wardlake.cli import main
from wardlake.datasets import LOTS, YEAR_COL
from wardlake.jobs import discover_jobs, get_job_parameters, parse_job_settings
from wardlake.portable_sql import load_statement
from wardlake.sources.inputs import read_raw
from wardlake.sources.stored import StoredTable

pytestmark = pytest.mark.usefixtures("spark")


def test_yearly_workflow_end_to_end(tiny_dir, tmp_path, capsys):
    def run_cli(command, *args):
        # Use a separate schema prefix per command to simulate a new process with an empty catalog.
        exit_code = main(
            [command, "--root", str(tmp_path), "--schema-prefix", f"{command}_", *args]
        )
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    run_date_args = ("--run-date", "2026-01-01")
    assert run_cli("adopt", "--data", tiny_dir) == (0, "")
    adopted_paths = set(tmp_path.rglob("*"))
    assert (
        run_cli("adopt", "--data", tiny_dir) == (0, "")
        and set(tmp_path.rglob("*")) == adopted_paths
    )
    exit_code, output = run_cli("audit", *run_date_args)
    assert exit_code == 1 and "for lots/2026" in output

    exit_code, output = run_cli(
        "ingest", *run_date_args, "--responses", f"{tiny_dir}/api_pages.parquet"
    )
    assert exit_code == 0 and all(
        action in output for action in ("skip", "resume", "load")
    )
    assert run_cli("compact", "lots")[0] == 0
    assert len(run_cli("unused")[1].splitlines()) == 4
    assert run_cli("transform")[0] == 0

    exit_code, output = run_cli("check")
    assert exit_code == 1 and "not_null on merge_requests.request_id" in output
    exit_code, output = run_cli(
        "sql",
        "SELECT max_by(zip_code, complaint_count) FROM sql_marts.complaints_by_zip",
    )
    assert exit_code == 0 and "19500" in output


def test_adopt_imports_external_year_directories(spark, tmp_path):
    for year, columns in {
        "2024": {"bbl": ["1"]},
        "2025": {"bbl": ["2"], "flood": ["yes"]},
    }.items():
        (tmp_path / "tax-lots" / year).mkdir(parents=True)
        pq.write_table(pa.table(columns), tmp_path / "tax-lots" / year / "data.parquet")
    assert (
        main(
            [
                "adopt",
                "--root",
                f"{tmp_path}/city",
                "--years",
                f"lots={tmp_path}/tax-lots",
            ]
        )
        == 0
    )
    lots_df = read_raw(spark, f"{tmp_path}/city", LOTS)
    assert collect_sorted_rows(lots_df, "bbl", "flood", YEAR_COL) == [
        ("1", None, "2024"),
        ("2", "yes", "2025"),
    ]


def test_lists_describes_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "zip_scorecard: Each ZIP's" in capsys.readouterr().out
    assert main(["jobs", "zip_scorecard"]) == 0
    assert "one row per ZIP" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "scorecard", "--data", tiny_dir])
    assert (
        main(
            [
                "run",
                "zip_scorecard",
                "--data",
                tiny_dir,
                "--output",
                f"{tmp_path}/scorecard",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/scorecard"),
        tiny_dir,
        load_statement("zip_scorecard"),
    )


def test_job_applies_settings_and_persists_tables(spark, tiny_dir, tmp_path, capsys):
    backfill_args = ["run", "backfill_complaint_mart", "--data", tiny_dir, "--set"]
    assert main([*backfill_args, f"output_dir={tmp_path}", "years=2023,2025"]) == 0
    history_df = StoredTable(spark, f"{tmp_path}/complaint_mart_history").read()
    assert set(collect_sorted_rows(history_df, "as_of_year")) == {(2023,), (2025,)}
    with pytest.raises(SystemExit, match="no setting year; it has output_dir, years"):
        main([*backfill_args, "year=2023"])
    with pytest.raises(SystemExit, match="last"):
        main([*backfill_args, "years=last"])
    assert main(["jobs", "yearly_ingest"]) == 0
    assert (
        f"Settings: output_dir=None run_date={date.today()}" in capsys.readouterr().out
    )


def test_default_settings_round_trip_through_strings():
    for job in discover_jobs().values():
        defaults = {
            name: param.default
            for name, param in get_job_parameters(job).items()
            if param.default is not None
        }
        settings = parse_job_settings(
            job, [f"{name}={value}" for name, value in defaults.items()]
        )
        assert settings == {
            name: param.default for name, param in get_job_parameters(job).items()
        }


def test_live_api_requires_resource_id_for_every_dataset(tmp_path):
    with pytest.raises(SystemExit, match="licenses, requests"):
        main(
            [
                "ingest",
                "--root",
                str(tmp_path),
                "--api-url",
                "https://api.invalid",
                "--resource",
                "lots=aaaa-1111",
            ]
        )
