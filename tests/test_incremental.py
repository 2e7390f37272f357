"""Stored tables reach the same state when loads are reordered, repeated or interrupted."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staffspan.operators import beliefs
from staffspan.operators.beliefs import as_known_history
from staffspan.plans.office_files import StoredPositionList, TrackerNumberHistory
from staffspan.settings import Period
from staffspan.sources import inputs, schemas
from tests.activity import recorded
from tests.checks import diff_against_reference, collect_sorted_rows
from tests.samples import (
    make_change,
    make_extract_df,
    make_df,
    iso,
    txn,
    format_source_date,
)

PERIOD_AROUND_EXTRACT_DATE = Period(iso("2024-09-10"), iso("2024-10-20"))


def test_correction_closes_and_reopens_versions_of_other_rows(either_session):
    extract = make_extract_df(either_session, [txn("1/1/2024"), txn("3/1/2024")])
    changes = [
        make_change(5, "insert", 3, "2/1/2024"),
        make_change(
            6, "update", 3, "2/1/2024", remarks="alters nothing that is believed"
        ),
        make_change(7, "update", 3, "3/1/2024"),
        make_change(8, "update", 3, "3/1/2024", person_id=2),
        make_change(9, "delete", 3, "3/1/2024"),
    ]
    change_log = make_df(either_session, schemas.CHANGES_SCHEMA, changes[::-1] * 2)
    history = as_known_history(*map(inputs.with_parsed_dates, (extract, change_log)))
    march = iso("2024-03-01")
    columns = [
        "txn_id",
        "from_change_id",
        "until_change_id",
        "person_id",
        "next_eff_date",
    ]
    assert collect_sorted_rows(history, *columns) == [
        (1, None, 5, 1, march),
        (1, 5, 7, 1, iso("2024-02-01")),
        (1, 7, None, 1, march),
        (2, None, 7, 1, None),
        (2, 8, None, 1, None),
        (3, 5, 7, 1, march),
        (3, 7, 8, 1, None),
        (3, 8, 9, 2, None),
    ]


def test_long_history_is_not_duplicated_per_correction(spark, tmp_path):
    dates = [
        format_source_date(iso("2020-01-01") + timedelta(days=n)) for n in range(300)
    ]
    changes = [
        make_change(n, "update", n, dates[n - 1], position_no=11)
        for n in range(3, 301, 3)
    ]
    tables = make_extract_df(spark, list(map(txn, dates))), make_df(
        spark, schemas.CHANGES_SCHEMA, changes
    )
    with recorded(spark, tmp_path) as activity:
        history = as_known_history(*map(inputs.with_parsed_dates, tables)).collect()
    assert len(history) == len(dates) + len(changes)
    assert max(activity.counters.values()) < 10 * len(history)


def test_shuffled_rows_per_task_stay_bounded_for_large_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(beliefs, "_ROWS_PER_TASK", 100)
    extract = make_extract_df(
        spark, [txn("1/1/2024", person_id=n) for n in range(1, 2_501)]
    )
    changes = [
        make_change(n, "update", n, "2/1/2024", person_id=n) for n in range(1, 501)
    ]
    tables = extract, make_df(spark, schemas.CHANGES_SCHEMA, changes)
    with recorded(spark, tmp_path) as activity:
        assert (
            len(as_known_history(*map(inputs.with_parsed_dates, tables)).collect())
            == 3_000
        )
    assert activity.most_rows_shuffled_to_a_task() < 300


def test_position_file_merge_is_order_independent(spark, awkward_dir, tmp_path):
    deliveries = inputs.load_deliveries(spark, awkward_dir)
    table = StoredPositionList(spark, str(tmp_path))
    table.load(inputs.load_position_list(spark, awkward_dir))
    for batch_filter in ("file_id >= 15", "file_id < 25"):
        table.merge(deliveries.filter(batch_filter))
    assert (
        diff_against_reference(table.read(), "merge_position_files", awkward_dir) == {}
    )
    quarantined = table.quarantine.read().filter(F.isnotnull("file_id"))
    assert set(collect_sorted_rows(quarantined, "reason")) == {
        ("colliding_names",),
        ("missing_position_code",),
    }
    assert quarantined.count() == quarantined.distinct().count()


def test_late_or_duplicate_file_renumbers_versions(spark, awkward_dir, tmp_path):
    history = TrackerNumberHistory(spark, str(tmp_path))
    for batch_filter in ("file_id >= 15", "file_id < 25"):
        history.load(inputs.load_deliveries(spark, awkward_dir).filter(batch_filter))
    assert (
        diff_against_reference(history.read(), "tracker_number_history", awkward_dir)
        == {}
    )
