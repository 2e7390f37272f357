"""Daily flags and categories, and the aggregates derived from them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffspan.functions.categories import first_match
from staffspan.functions.status import (
    appointment_codes,
    is_active,
    is_in_program,
    is_on_strength,
)
from staffspan.operators.history import (
    PERSON_KEY,
    RECORD_KEY,
    report_day,
    select_rule_columns,
    build_validity_spans,
)
from staffspan.operators.indicators import (
    build_category_spans,
    label_spans,
    with_indicators,
    with_sunset,
)
from staffspan.operators.skew import find_skewed_keys
from staffspan.operators.spans import (
    repartition_by_day_count,
    day_count,
    explode_days,
    merge_adjacent_spans,
    sum_overlapping_spans,
)
from staffspan.settings import CALENDAR, Period

_CURRENT_STATUS = "category_current_status"


def transaction_flags(transactions: DataFrame) -> DataFrame:
    """Return sunset flags and codes for all transactions, including undated and superseded ones."""
    columns = ["txn_id", *PERSON_KEY, "eff_date"]
    deduplicated = transactions.select(*columns, "in_program", "appt_type").distinct()
    code_columns = appointment_codes()
    flagged = with_sunset(
        deduplicated, transactions, find_skewed_keys(transactions, PERSON_KEY)
    )
    return flagged.withColumns(code_columns).select(
        *columns, "sunset_date", "sunset", *code_columns
    )


def person_day_indicators(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Return one row per record and day, with indicators across all the person's jobs that day."""
    columns = [
        *RECORD_KEY,
        "txn_id",
        "in_program",
        "appt_type",
        "first_day",
        "last_day",
    ]
    spans = build_validity_spans(transactions, calendar).select(*columns)
    indicator_spans = with_indicators(spans, find_skewed_keys(transactions, PERSON_KEY))
    return explode_days(
        repartition_by_day_count(
            indicator_spans.drop("in_program", "appt_type"), RECORD_KEY
        )
    ).select(
        *RECORD_KEY,
        "calendar_date",
        "txn_id",
        "substantive_indicator",
        "substantive_old_indicator",
        "secondment_indicator",
    )


def daily_category_counts(
    transactions: DataFrame, rule: str = _CURRENT_STATUS, calendar: Period = CALENDAR
) -> DataFrame:
    """Count all records, and persons active in the program, per day and ``rule`` category."""
    # Only active rows need grouping by person; the rest are pre-aggregated before the shuffle.
    active_person = F.when(is_in_program() & is_active(), F.col("person_id"))
    spans = build_category_spans(transactions, calendar, rule).withColumn(
        "active_person", active_person
    )
    per_person = sum_overlapping_spans(
        spans, ["active_person", "category"], records=F.lit(1)
    )
    is_active_person = F.expr("active_person IS NOT NULL AND records > 0")
    totals = sum_overlapping_spans(
        per_person,
        ["category"],
        records=F.col("records"),
        active_persons=is_active_person,
    )
    daily_counts = explode_days(totals.filter("records > 0"))
    return daily_counts.select("calendar_date", "category", "records", "active_persons")


def current_active_roster(
    transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the records that are active in the program, with their current status."""
    as_of = report_day(transactions, as_of)
    detail_columns = ["position_no", "work_region"]
    current_spans = build_validity_spans(
        select_rule_columns(transactions, *detail_columns), Period(as_of, as_of)
    )
    return (
        label_spans(current_spans, transactions, [_CURRENT_STATUS])
        .filter(is_in_program() & is_active())
        .withColumnRenamed(_CURRENT_STATUS, "category")
        .select(
            *RECORD_KEY,
            "txn_id",
            "eff_date",
            "next_eff_date",
            *detail_columns,
            "category",
        )
    )


def category_spells(transactions: DataFrame, calendar: Period = CALENDAR) -> DataFrame:
    """Merge each record's consecutive spans that share a current status and pay status."""
    state_columns = ["category", "pay_status"]
    spells = merge_adjacent_spans(
        build_category_spans(transactions, calendar, _CURRENT_STATUS),
        RECORD_KEY,
        state_columns,
    )
    return spells.select(
        *RECORD_KEY,
        "first_day",
        "last_day",
        *state_columns,
        day_count().alias("day_count"),
    )


def category_transitions(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Count record state transitions between consecutive January 1 snapshots in ``calendar``."""
    override_rules = [
        (~is_on_strength(), "Off strength"),
        (~is_in_program(), "Outside"),
    ]
    first_year = F.year(F.date_sub("first_day", 1)) + 1
    last_year = F.year("last_day")
    yearly_states = (
        build_category_spans(transactions, calendar, _CURRENT_STATUS)
        .filter(first_year <= last_year)
        .select(
            *RECORD_KEY,
            F.explode(F.sequence(first_year - 1, last_year - 1)).alias("from_year"),
            first_match(override_rules, F.col("category")).alias("to_state"),
        )
    )
    previous_state = F.lag("to_state", default="Not hired").over(
        Window.partitionBy(*RECORD_KEY).orderBy("from_year")
    )
    min_from_year = calendar.start.year + (
        calendar.start > date(calendar.start.year, 1, 1)
    )
    from_state_window = Window.partitionBy("from_year", "from_state")
    return (
        yearly_states.withColumn("from_state", previous_state)
        .filter(F.col("from_year") >= min_from_year)
        .groupBy("from_year", "from_state", "to_state")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "share", F.col("records") / F.sum("records").over(from_state_window)
        )
    )
