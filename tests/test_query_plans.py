"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from staffspan.catalog import QUERIES
from staffspan.operators.history import build_validity_spans
from staffspan.reports import queries
from staffspan.sources.inputs import load_transactions
from staffspan.sources.workspace import get_workspace_folder, stage_to_parquet
from tests.activity import recorded


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def list_plan_operators(plan):
    """Return the plan's operator names, from the root down to the scans."""
    return re.findall(r"([A-Za-z][\w ]*?) +\(\d+\)$", plan, re.MULTILINE)


def test_unskewed_records_need_one_shuffle_and_one_sort(spark, small_dir, plan_of):
    plan = plan_of(queries.leave_spells(spark, small_dir))
    assert (
        list_plan_operators(plan).count("Exchange"),
        list_plan_operators(plan).count("Sort"),
    ) == (1, 1)
    assert "remarks" not in plan
    assert plan.count("RLIKE") == 1


def test_window_group_limit_precedes_shuffle_for_skewed_records(
    crowded, small_dir, plan_of
):
    operators = list_plan_operators(
        plan_of(build_validity_spans(load_transactions(crowded, small_dir)))
    )
    assert operators[::-1].index("WindowGroupLimit") < operators[::-1].index("Exchange")


def test_sunset_notice_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(queries.transaction_flags(spark, small_dir))
    assert "EqualTo(reason_descr,Sunset Program)" in plan


@pytest.mark.parametrize(
    "query",
    [queries.daily_category_row, queries.term_months, queries.acting_home_positions],
)
def test_plans_avoid_broadcast_cartesian_and_python_operators(
    crowded, small_dir, tmp_path, query
):
    with recorded(crowded, tmp_path) as activity:
        query(crowded, small_dir).collect()
    assert not re.search("Broadcast|Cartesian|Python", " ".join(activity.operators()))
    for plan in activity.plans:
        for i, node in enumerate(plan):
            if "SinglePartition" in node["simpleString"]:
                assert any(
                    "partial_" in child["simpleString"] for child in plan[i + 1 : i + 3]
                )


@pytest.mark.parametrize("name", ["service_breaks"])
def test_job_runs_skew_detection_on_extract_once(crowded, small_dir, tmp_path, name):
    with recorded(crowded, tmp_path) as activity:
        QUERIES[name](crowded, small_dir).collect()
    extract_plans = [
        str(plan) for plan in activity.plans if "hr_transactions" in str(plan[-1])
    ]
    assert sum("_lanes" in plan for plan in extract_plans) == 1
    assert len(activity.scans_of("hr_transactions")) <= 4


def test_intermediate_results_are_staged_in_shared_workspace(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    staged_path = (
        stage_to_parquet(spark.range(1)).select(F.input_file_name()).first()[0]
    )
    assert checkpoint_dir in get_workspace_folder(spark)
    assert get_workspace_folder(spark).removeprefix("file:") in staged_path
