"""Cohort retention, survival analysis and tenure projections for program staff."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.categories import first_match, tenure
from staffspan.functions.dates import day
from staffspan.functions.status import is_in_program, is_on_strength, is_serving
from staffspan.operators.history import (
    PERSON_KEY,
    record_window,
    report_day,
    find_spells,
    merge_unchanged_spans,
)
from staffspan.operators.spans import merge_overlapping_spans
from staffspan.settings import CALENDAR, Period, latest_month_end, month_end

RETENTION_MONTHS = (3, 6, 12, 24, 36)

_OFF, _OUTSIDE = "Off", "Outside"
_STATES = (_OFF, _OUTSIDE, codes.TERM, codes.INDETERMINATE, codes.OTHER)


def cohort_retention(
    transactions: DataFrame,
    since: date = CALENDAR.start,
    as_of: date | None = None,
    months: Sequence[int] = RETENTION_MONTHS,
) -> DataFrame:
    """Compute each quarterly cohort's retention after each of ``months``, allowing service gaps."""
    as_of = report_day(transactions, as_of)
    stays = merge_overlapping_spans(
        find_spells(transactions, Period.until(as_of), is_serving()), PERSON_KEY
    )
    entry_date = F.col("entry")
    observation_date = F.add_months(entry_date, F.col("months_after"))
    return (
        stays.withColumn(
            "entry", F.min("first_day").over(Window.partitionBy(*PERSON_KEY))
        )
        .filter(entry_date >= day(since))
        .withColumn("months_after", F.explode(F.lit(list(months))))
        .filter(observation_date <= day(as_of))
        .groupBy(F.trunc(entry_date, "quarter").alias("cohort_start"), "months_after")
        .agg(
            F.count_if(F.col("first_day") == entry_date).alias("observed"),
            F.count_if(
                observation_date.between(F.col("first_day"), F.col("last_day"))
            ).alias("retained"),
        )
        .withColumn("rate", F.col("retained") / F.col("observed"))
    )


def program_stay_survival(
    transactions: DataFrame, since: date = CALENDAR.start, as_of: date | None = None
) -> DataFrame:
    """Estimate Kaplan-Meier curves of records' stays by entry tenure, censoring ongoing stays."""
    as_of = report_day(transactions, as_of)
    stays = find_spells(transactions, Period.until(as_of), is_serving())
    stay_days = F.datediff(F.coalesce("next_eff_date", day(as_of)), "first_day")
    tenure_window = Window.partitionBy("tenure")
    conditional_survival = 1 - F.col("exits") / F.col("at_risk")
    return (
        stays.filter(F.col("first_day") >= day(since))
        .groupBy(tenure().alias("tenure"), stay_days.alias("stay_days"))
        .agg(F.count("*").alias("stays"), F.count("next_eff_date").alias("exits"))
        .withColumn(
            "at_risk", F.sum("stays").over(tenure_window.orderBy(F.desc("stay_days")))
        )
        .filter("exits > 0")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(tenure_window.orderBy("stay_days")),
        )
        .select("tenure", "stay_days", "at_risk", "exits", "survival")
    )


def tenure_mix_projection(
    transactions: DataFrame,
    as_of: date | None = None,
    months_back: int = 12,
    months_ahead: int = 36,
) -> DataFrame:
    """Project record counts per state from past monthly transition rates, assuming no new hires.

    Records are aggregated into a single row holding the transition matrix for the Markov chain.
    """
    period_end = latest_month_end(report_day(transactions, as_of))
    transition_counts = _count_state_transitions(
        transactions, Period(month_end(period_end, -months_back), period_end)
    )
    state_indices = range(len(_STATES))

    def compute_transition_rates(counts: Column, source: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)
        return F.transform(
            counts,
            lambda n, target: F.coalesce(
                F.try_divide(n, total), (target == source).cast("double")
            ),
        )

    def advance_one_month(state_counts: Column, _: Column) -> Column:
        return F.transform(
            state_counts,
            lambda _, target: reduce(
                add,
                (state_counts[s] * F.col("rates")[s][target] for s in state_indices),
            ),
        )

    steps = F.array_repeat(F.lit(0), F.col("months_ahead"))
    expected_counts = F.posexplode(F.aggregate(steps, "present", advance_one_month))
    return (
        transition_counts.withColumn(
            "rates", F.transform("moves", compute_transition_rates)
        )
        .withColumn(
            "months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months_ahead)))
        )
        .select("months_ahead", expected_counts.alias("state", "expected_records"))
        .withColumn("state", F.get(F.lit(list(_STATES)), "state"))
    )


def _count_state_transitions(transactions: DataFrame, period: Period) -> DataFrame:
    """Return one row of month-end transition counts (``moves``) and state counts (``present``)."""
    state = first_match(
        [(~is_on_strength(), _OFF), (~is_in_program(), _OUTSIDE)], tenure()
    )
    with_state = transactions.withColumn("state", state)
    state_spans = merge_unchanged_spans(
        with_state, period, "state", noticed_on=F.last_day("eff_date")
    )
    month_end_count = F.months_between(
        F.trunc(F.date_add("last_day", 1), "month"), F.trunc("first_day", "month")
    )
    transition_counts = (
        state_spans.withColumn("next_state", F.lead("state").over(record_window()))
        .groupBy("state", "next_state")
        .agg(
            F.count("*").cast("double").alias("runs"),
            F.sum(month_end_count - 1).alias("stayed"),
        )
    )

    def sum_for_state(
        column: str, source: str, condition: Column | bool = True
    ) -> Column:
        predicate = (F.col("state") == source) & condition
        return F.zeroifnull(F.sum(F.when(predicate, F.col(column))))

    def count_transitions(source: str, target: str) -> Column:
        if source == target:
            return sum_for_state("stayed", source)
        return sum_for_state("runs", source, F.col("next_state") == target)

    count_matrix = [
        F.array(*(count_transitions(source, target) for target in _STATES))
        for source in _STATES
    ]
    current_counts = [
        sum_for_state("runs", source, F.isnull("next_state")) for source in _STATES
    ]
    return transition_counts.agg(
        F.array(*count_matrix).alias("moves"), F.array(*current_counts).alias("present")
    )
