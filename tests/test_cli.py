"""Tests for the command-line interface."""

from datetime import date

import pytest

from martwright.cli import build_parser, main
from martwright.commands import COMMANDS
from martwright.jobs import JOBS
from martwright.plans.warehouse import get_daily_models
from tests.tables import create_df, tuples, write_raw_tables


@pytest.mark.parametrize("command", [None, *COMMANDS, *JOBS])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__, "--help"] if command else ["--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_parses_options_using_type_annotations():
    command_line = (
        "build_dedupe_merge --data-dir raw --earlier-runs 2024-01-01 2024-01-02"
    )
    options = build_parser(JOBS).parse_args(command_line.split())
    assert options.earlier_runs == [date(2024, 1, 1), date(2024, 1, 2)]


def test_writes_report_for_as_of_date(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "report")
    job_args = ["arr_mart", "--data-dir", sample_dir, "--as-of", "2023-06-15"]
    assert main(["--output", output_path, *job_args]) == 0
    assert max(tuples(spark.read.parquet(output_path), "arr_month")) == (
        date(2023, 5, 1),
    )


def test_daily_run_builds_all_models_with_valid_keys(sample_dir, warehouse):
    assert main(["run", "--data-dir", sample_dir, "--warehouse", warehouse.path]) == 0
    built_models_df = warehouse.table("run_results").read().filter("row_count > 0")
    assert built_models_df.count() == len(get_daily_models(date(2024, 2, 1)))


def test_failed_data_test_returns_nonzero_exit_code(tmp_path):
    data_dir = write_raw_tables(tmp_path, subscription_charges=[{"charge_id": None}])
    assert main(["mrr_fact", "--data-dir", data_dir]) == 1


def test_extract_and_export_commands_succeed(sample_dir, warehouse, tmp_path):
    manifest = tmp_path / "manifest.toml"
    manifest.write_text('[crm_accounts]\nkey = "account_id"')
    target_args = ["--warehouse", warehouse.path]
    extract_args = [
        "--manifest",
        str(manifest),
        "--load-type",
        "full_copy",
        "--source",
        sample_dir,
    ]
    window_args = [
        "--begin",
        "2024-01-01",
        "--end",
        "2024-02-01",
        "--time-column",
        "system_modstamp",
    ]
    export_args = [
        "--model",
        "crm_accounts",
        "--folder",
        str(tmp_path),
        "--single-file",
    ]
    assert (
        main(["extract", *target_args, *extract_args])
        == main(["export", *target_args, *window_args, *export_args])
        == 0
    )
    assert len((tmp_path / "2024_02_01__000000.csv").read_text().splitlines()) > 1


def test_check_golden_fails_on_changed_record(warehouse, tmp_path):
    golden_path = str(tmp_path / "golden")
    create_df("id int, size int", (1, 5)).write.parquet(golden_path)
    args = [
        "check_golden",
        "--golden",
        golden_path,
        "--warehouse",
        warehouse.path,
        "--key",
        "id",
    ]
    for size, exit_code in [(5, 0), (6, 1)]:
        warehouse.table("sizes").replace(create_df("id int, size int", (1, size)))
        assert main([*args, "--model", "sizes"]) == exit_code


def test_compaction_preserves_rows_and_progress(warehouse):
    table = warehouse.table("events")
    for batch_id in range(3):
        table.append(create_df("id int", (batch_id,)), {"batch_id": batch_id})
    assert main(["compact", "--warehouse", warehouse.path, "--table", "events"]) == 0
    assert (tuples(table.read()), table.progress()) == (
        [(0,), (1,), (2,)],
        {"batch_id": 2},
    )
    assert len(table.current_folders()) == 1
