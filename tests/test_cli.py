"""Test each CLI command using the shared test Spark session."""

import shutil

import pytest

from staffspan import cli
from staffspan.catalog import QUERIES
from staffspan.streaming.tracker import LiveTracker
from tests.checks import diff_against_reference

TWO_DAY_CALENDAR_ARGS = "--calendar 2024-08-31 2024-09-01"


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


def test_every_query_is_listed_with_its_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())
    assert all("\n\n" in run(f"describe {name}") for name in QUERIES)


def test_run_writes_query_result_to_output_path(spark, run, small_dir, tmp_path):
    run(f"run position_staffing --data {small_dir} --output {tmp_path}/out")
    assert (
        diff_against_reference(
            spark.read.parquet(f"{tmp_path}/out"), "position_staffing", small_dir
        )
        == {}
    )


def test_backfill_writes_requested_months_then_missing_months(run, small_dir, tmp_path):
    command = (
        f"backfill --extract {small_dir}/hr_transactions.parquet --output {tmp_path}"
    )
    assert (
        run(f"{command} {TWO_DAY_CALENDAR_ARGS} --month 2024-09-01")
        == "wrote 1 months; 1 are missing\n"
    )
    assert (
        run(f"{command} {TWO_DAY_CALENDAR_ARGS}") == "wrote 1 months; 0 are missing\n"
    )


def test_invalid_input_schema_exits_with_clear_message(run, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="person_id is missing"):
        run(f"backfill --extract {small_dir}/position_list.parquet --output {tmp_path}")


def test_restate_reports_changed_days(run, small_dir, tmp_path):
    report = run(
        f"restate --extract {small_dir}/hr_transactions.parquet {TWO_DAY_CALENDAR_ARGS} "
        f"--changes {small_dir}/hr_updates.parquet --output {tmp_path}"
    )
    assert "days_changed" in report and "2024-09-01" in report


def test_follow_updates_stored_table_from_feed(spark, run, small_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copyfile(
        f"{small_dir}/position_files.parquet", tmp_path / "feed" / "first.parquet"
    )
    path_args = f"--feed {tmp_path}/feed --state {tmp_path}/state --data {small_dir}"
    run(f"follow stream_tracker_files {path_args}")
    stored = LiveTracker(spark, f"{tmp_path}/state").read().drop("delivered_at")
    assert diff_against_reference(stored, "stream_tracker_files", small_dir) == {}
