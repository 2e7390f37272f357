"""Tests for continuous term service, using hand-calculated cases and dense random histories."""

import random
from datetime import date, timedelta

import pytest

from staffspan.catalog import QUERIES
from staffspan.reports.service import (
    continuous_term_start,
    service_breaks,
    term_watchlist,
)
from staffspan.sources.schemas import TABLE_SCHEMAS
from tests.checks import diff_against_reference, collect_sorted_rows
from tests.samples import (
    CASUAL,
    SUNSET_NOTICE,
    TERM_CLASS,
    TERM_END,
    iso,
    make_transactions_df,
    txn,
    format_source_date,
    write_tables,
)

HIRED = txn("1/4/2021")
ENDED = txn("6/30/2021", **TERM_END)
ENDS_FOR_GOOD = txn("6/30/2025", **TERM_END)

ON_LEAVE = txn("7/1/2021", pay_status="Leave With Pay")

# Maps each scenario to its transactions and expected continuous service start date.
HISTORIES = {
    "no break": ([HIRED, txn("1/4/2022")], "2021-01-04"),
    "60 days away": ([HIRED, ENDED, txn("8/29/2021"), ENDS_FOR_GOOD], "2021-01-04"),
    "61 days away": ([HIRED, ENDED, txn("8/30/2021"), ENDS_FOR_GOOD], "2021-08-30"),
    "the last end opens no break": ([HIRED, ENDED, txn("2/1/2022")], "2021-01-04"),
    "a casual spell": (
        [HIRED, txn("5/1/2021", **CASUAL), txn("1/1/2022")],
        "2022-01-01",
    ),
    "a null class": (
        [HIRED, txn("5/1/2021", empl_class=None), txn("1/1/2022")],
        "2022-01-01",
    ),
    "casual before the first term": ([txn("1/1/2020", **CASUAL), HIRED], "2021-01-04"),
    "an end replaces an open break": (
        [
            HIRED,
            txn("5/1/2021", **CASUAL),
            txn("12/1/2021", **CASUAL, **TERM_END),
            txn("1/1/2022"),
        ],
        "2021-01-04",
    ),
    "leave closes no break": (
        [HIRED, ENDED, ON_LEAVE, txn("1/1/2022"), ENDS_FOR_GOOD],
        "2022-01-01",
    ),
    "a side job opens a break": (
        [
            HIRED,
            txn("5/1/2021"),
            txn("5/1/2021", empl_record=1, **CASUAL),
            txn("1/1/2022"),
        ],
        "2022-01-01",
    ),
}


def test_includes_future_transactions_unless_disabled(spark):
    transactions = make_transactions_df(
        spark, [HIRED, txn("10/1/2024", **CASUAL), txn("3/1/2025")]
    )
    assert continuous_term_start(transactions).first().start_date == iso("2025-03-01")
    without_future_df = continuous_term_start(transactions, include_future=False)
    assert without_future_df.first().start_date == iso("2021-01-04")


def test_breaks_are_listed_with_their_causes(either_session):
    rows = [
        HIRED,
        ENDED,
        txn("6/30/2021", eff_seq=1),
        txn("1/1/2022", **CASUAL),
        txn("3/3/2022"),
    ]
    rows += [ENDS_FOR_GOOD, txn("7/1/2025", **CASUAL)]
    assert collect_sorted_rows(
        service_breaks(make_transactions_df(either_session, rows)).drop("person_id")
    ) == [
        (1, iso("2021-06-30"), "term_end", iso("2021-06-30"), 0, False),
        (2, iso("2022-01-01"), "class_change", iso("2022-03-03"), 61, True),
        (3, iso("2025-07-01"), "class_change", None, None, False),
    ]


def test_watchlist_assigns_first_matching_status(spark):
    histories = {
        "paused": [HIRED, txn("1/3/2024", **SUNSET_NOTICE)],
        "reached": [txn("9/16/2021")],
        "ends_first": [txn("9/16/2022"), ENDS_FOR_GOOD],
        "due": [txn("9/16/2022")],
        "later": [txn("9/17/2022")],
    }
    rows = [
        {**row, "person_id": n}
        for n, rows in enumerate(histories.values())
        for row in rows
    ]
    watchlist = term_watchlist(make_transactions_df(spark, rows))
    assert collect_sorted_rows(watchlist, "person_id", "status") == list(
        enumerate(histories)
    )


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write many same-day transactions, where daily aggregation and row-by-row logic may differ."""
    rng = random.Random(3)
    days = [
        format_source_date(date(2022, 1, 1) + timedelta(days=n))
        for n in (0, 1, 31, 61, 122, 300, 1200)
    ]
    rows = [
        txn("1/1/2023", person_id=person_id, empl_record=9) for person_id in range(400)
    ]
    rows += [
        txn(
            rng.choice(days),
            person_id=rng.randrange(400),
            empl_record=rng.randrange(2),
            eff_seq=rng.randrange(2),
            empl_class=rng.choice([TERM_CLASS, TERM_CLASS, "Casual"]),
            pay_status=rng.choice(["Active", "Active", "Terminated"]),
            reason_descr=rng.choice(["Hire", "Hire", TERM_END["reason_descr"]]),
        )
        for _ in range(5000)
    ]
    rows_with_ids = [{**row, "txn_id": txn_id} for txn_id, row in enumerate(rows)]
    tables = dict.fromkeys(TABLE_SCHEMAS, []) | {"hr_transactions": rows_with_ids}
    return write_tables(tmp_path_factory.mktemp("dense"), tables)


@pytest.mark.parametrize("name", ["term_gap_scenarios", "service_breaks"])
def test_daily_aggregation_matches_row_by_row_reference(spark, dense_dir, name):
    assert (
        diff_against_reference(QUERIES[name](spark, dense_dir), name, dense_dir) == {}
    )
