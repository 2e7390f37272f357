"""Check the business rules of the four reporting tables against hand-computed cases."""

from staffspan import codes
from staffspan.functions.categories import DAILY_CATEGORIES
from staffspan.operators.spans import build_calendar
from staffspan.reports.daily import category_spells, transaction_flags
from staffspan.settings import CALENDAR, Period
from tests.checks import collect_sorted_rows
from tests.samples import (
    SUNSET_NOTICE,
    OUTSIDE_PROGRAM,
    TERM_CLASS,
    make_df,
    iso,
    make_transactions_df,
    txn,
)

FIVE_DAYS = Period(iso("2024-09-14"), iso("2024-09-18"))

PLACED = codes.TEMPORARILY_PLACED
NOT_OURS = codes.NOT_PROGRAM_SUBSTANTIVE
PERM = codes.INDETERMINATE
SUNSET = codes.SUNSET_TERM


def test_calendar_includes_start_and_end_dates(spark):
    days = collect_sorted_rows(build_calendar(spark, CALENDAR))
    assert (len(days), days[0], days[-1]) == (2556, (CALENDAR.start,), (CALENDAR.end,))


def test_sunset_notice_flags_later_rows_with_same_program_status_even_if_superseded(
    spark,
):
    rows = [
        txn("4/30/2023"),
        txn("5/1/2023", **SUNSET_NOTICE),
        txn("5/1/2023", eff_seq=1),
        txn("6/1/2023", empl_record=1, appt_type="Secondment In"),
        txn("6/1/2023", **OUTSIDE_PROGRAM),
        txn("7/1/2023", in_program=None, **SUNSET_NOTICE),
        txn(None),
    ]
    flags = transaction_flags(make_transactions_df(spark, rows))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            flags, "txn_id", "sunset", "substantive", "secondment"
        )
    ] == [
        ("F", 2, 0),
        ("T", 2, 0),
        ("T", 2, 0),
        ("T", 0, 1),
        ("F", 1, 0),
        ("F", 1, 0),
        ("F", 2, 0),
    ]


def test_sunset_notice_applies_to_other_record_from_its_next_transaction(spark):
    rows = [
        txn("1/1/2024"),
        txn("9/17/2024"),
        txn("9/15/2024", empl_record=1, **SUNSET_NOTICE),
    ]
    spells = category_spells(make_transactions_df(spark, rows), FIVE_DAYS).filter(
        "empl_record = 0"
    )
    assert collect_sorted_rows(spells, "first_day", "category") == [
        (iso("2024-09-14"), "Term"),
        (iso("2024-09-17"), SUNSET),
    ]


def test_category_rules_assign_expected_labels_where_they_differ(spark):
    schema = {
        "empl_class": "string",
        "in_program": "string",
        "appt_type": "string",
        "sunset": "string",
        "substantive_indicator": "int",
        "substantive_old_indicator": "int",
        "secondment_indicator": "int",
    }
    # Label order: row, substantive old, current status, program substantive, non-substantive.
    expected = {
        (TERM_CLASS, "Y", "Substantive", "F", 2, 1, 0): ("Term",) * 5,
        (TERM_CLASS, "Y", "Acting", "T", 1, 0, 0): (
            SUNSET,
            PLACED,
            PLACED,
            SUNSET,
            SUNSET,
        ),
        (TERM_CLASS, "Y", "Acting", "F", 1, 0, 0): (
            "Term",
            PLACED,
            PLACED,
            NOT_OURS,
            "Term",
        ),
        (TERM_CLASS, "N", "Acting", "T", 2, 0, 1): (
            SUNSET,
            SUNSET,
            SUNSET,
            NOT_OURS,
            SUNSET,
        ),
        (PERM, "Y", "Substantive", "T", 2, 1, 0): (PERM, PERM, PERM, PERM, "Other"),
        (PERM, "N", "Acting", "F", 2, 0, 0): (
            "Acting/Assignment",
            PERM,
            PLACED,
            PERM,
            "Other",
        ),
        (PERM, "Y", None, "F", 2, 1, 0): (PERM, PERM, "Other", NOT_OURS, "Other"),
        (PERM, "N", "Substantive", "F", 1, 1, 0): (
            PERM,
            PLACED,
            PLACED,
            NOT_OURS,
            PERM,
        ),
        ("Casual", "N", "Assignment", "F", 0, 0, 1): (
            "Other",
            PLACED,
            PLACED,
            NOT_OURS,
            "Other",
        ),
        (None, None, None, "F", 0, 0, 0): (
            "Other",
            "Other",
            "Other",
            NOT_OURS,
            "Other",
        ),
    }
    category_columns = {name: rule() for name, rule in DAILY_CATEGORIES.items()}
    labelled = collect_sorted_rows(
        make_df(spark, schema, expected).withColumns(category_columns)
    )
    assert {row[: len(schema)]: row[len(schema) :] for row in labelled} == expected
