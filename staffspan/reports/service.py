"""Length-of-service reports for the program's current term employees."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.functions.categories import first_match
from staffspan.functions.dates import day
from staffspan.operators import terms
from staffspan.operators.history import (
    PERSON_KEY,
    ExtractProfile,
    filter_dated_rows,
    get_history,
    profile_extract,
    report_day,
    get_rows_as_of,
    select_rule_columns,
)
from staffspan.settings import ACCUMULATION_CUTOFF, ALLOWED_GAP_DAYS

SCENARIO_GAPS = (0, 30, 60, 90, 180)

# Watchlist threshold in months of continuous service, and the lead time for the "due" status.
THRESHOLD_MONTHS = 36
DUE_WITHIN_DAYS = 365


def term_bounds(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each term employee's first term date, last term end date and first sunset notice."""
    bounds = (
        filter_dated_rows(transactions).groupBy(*PERSON_KEY).agg(*terms.term_bounds())
    )
    return _get_term_employees(transactions, report_day(transactions, as_of)).join(
        bounds, list(PERSON_KEY)
    )


def continuous_term_start(
    transactions: DataFrame,
    as_of: date | None = None,
    allowed_gap: int = ALLOWED_GAP_DAYS,
    include_future: bool = True,
) -> DataFrame:
    """Find the start date of each term employee's latest continuous service.

    Rows after ``as_of`` hold the planned end date and are used unless ``include_future`` is false.
    """
    profile = profile_extract(transactions)
    as_of = profile.report_day(as_of)
    history = _get_term_history(transactions, as_of, profile)
    return terms.continuous_terms(
        history if include_future else filter_dated_rows(history, as_of), allowed_gap
    )


def term_months(
    transactions: DataFrame,
    as_of: date | None = None,
    cutoff: date = ACCUMULATION_CUTOFF,
) -> DataFrame:
    """Compute the length of each continuous term and the months accumulated by ``cutoff``."""
    return continuous_term_start(transactions, as_of).withColumns(
        terms.service_months(cutoff)
    )


def service_breaks(
    transactions: DataFrame,
    as_of: date | None = None,
    allowed_gap: int = ALLOWED_GAP_DAYS,
) -> DataFrame:
    """List each term employee's breaks in service, and whether each reset continuous service."""
    profile = profile_extract(transactions)
    summaries = terms.service_summaries(_get_term_history(transactions, as_of, profile))
    return terms.breaks_in_service(transactions, summaries, allowed_gap, profile)


def term_gap_scenarios(
    transactions: DataFrame,
    as_of: date | None = None,
    allowed_gaps: Sequence[int] = SCENARIO_GAPS,
    cutoff: date = ACCUMULATION_CUTOFF,
) -> DataFrame:
    """Compute start date, accumulated months and days gained over current policy for each gap."""
    return (
        terms.service_summaries(
            _get_term_history(transactions, as_of, profile_extract(transactions))
        )
        .withColumn("present_start", F.element_at(terms.service_starts(), -1))
        .withColumn("allowed_gap", F.explode(F.lit(list(allowed_gaps))))
        .withColumn(
            "start_date", F.element_at(terms.service_starts(F.col("allowed_gap")), -1)
        )
        .withColumns(terms.service_months(cutoff))
        .withColumn("days_gained", F.datediff("present_start", "start_date"))
        .select(
            *PERSON_KEY,
            "allowed_gap",
            "start_date",
            "accumulated_months",
            "days_gained",
        )
    )


def term_watchlist(
    transactions: DataFrame,
    as_of: date | None = None,
    threshold_months: int = THRESHOLD_MONTHS,
) -> DataFrame:
    """Return each term employee's threshold date, flagging an earlier sunset notice or term end."""
    profile = profile_extract(transactions)
    as_of = profile.report_day(as_of)
    threshold_date = F.add_months("start_date", threshold_months)
    days_left = F.datediff(threshold_date, day(as_of))
    status_rules = [
        (F.col("sunset_date") < threshold_date, "paused"),
        (days_left <= 0, "reached"),
        (
            (F.col("end_date") > day(as_of)) & (F.col("end_date") < threshold_date),
            "ends_first",
        ),
        (days_left <= DUE_WITHIN_DAYS, "due"),
    ]
    return terms.continuous_terms(
        _get_term_history(transactions, as_of, profile)
    ).select(
        *PERSON_KEY,
        "start_date",
        threshold_date.alias("threshold_date"),
        days_left.alias("days_left"),
        first_match(status_rules, "later").alias("status"),
    )


def _get_term_employees(transactions: DataFrame, as_of: date) -> DataFrame:
    return terms.term_employees(get_rows_as_of(transactions, as_of))


def _get_term_history(
    transactions: DataFrame, as_of: date | None, profile: ExtractProfile
) -> DataFrame:
    employees = _get_term_employees(transactions, profile.report_day(as_of))
    return get_history(
        employees, select_rule_columns(transactions), PERSON_KEY, profile
    )
