"""The history of each employment record: intervals, leaves, conversions and concurrent jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.categories import first_match
from staffspan.functions.dates import day
from staffspan.functions.status import (
    has_code,
    is_end_of_term,
    is_indeterminate,
    is_in_program,
    is_on_leave,
    is_on_strength,
    is_serving,
    is_substantive,
    is_sunset_notice,
    is_term,
)
from staffspan.operators.history import (
    PERSON_KEY,
    RECORD_KEY,
    record_window,
    differs_from_previous,
    report_day,
    find_spells,
    standing_rows,
    merge_unchanged_spans,
    build_validity_spans,
)
from staffspan.operators.skew import salted_join
from staffspan.operators.spans import (
    day_count,
    find_min_covering_value,
    merge_adjacent_spans,
    sum_overlapping_spans,
)
from staffspan.settings import ALL_TIME, CALENDAR, Period
from staffspan.sources.workspace import checkpoint

_TIMELINE_FIELDS = ("position_no", "empl_class", "pay_status")


def validity_intervals(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Return each effective row with the next effective date and its day count in ``calendar``."""
    overlap = F.datediff(
        F.least("last_day", day(calendar.end)),
        F.greatest("first_day", day(calendar.start)),
    )
    return build_validity_spans(transactions).select(
        *RECORD_KEY,
        "eff_date",
        "next_eff_date",
        "txn_id",
        "pay_status",
        "position_no",
        F.greatest(overlap + 1, F.lit(0)).alias("calendar_days"),
    )


def record_timelines(transactions: DataFrame) -> DataFrame:
    """Return one row per record with a sorted array of position, class and pay status changes."""
    has_changed = differs_from_previous(_TIMELINE_FIELDS, record_window())
    return (
        standing_rows(transactions)
        .withColumn(
            "entry", F.when(has_changed, F.struct("eff_date", *_TIMELINE_FIELDS))
        )
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("standing_rows"),
            F.sort_array(F.collect_list("entry")).alias("timeline"),
        )
    )


def leave_spells(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each paid or unpaid leave started by ``as_of``, with its duration and next status."""
    as_of = report_day(transactions, as_of)
    status_spans = merge_unchanged_spans(
        transactions, Period.until(as_of), "pay_status"
    )
    return (
        status_spans.withColumn(
            "next_status", F.lead("pay_status").over(record_window())
        )
        .filter(is_on_leave())
        .select(
            *RECORD_KEY,
            F.col("eff_date").alias("start_date"),
            F.col("pay_status").alias("leave_kind"),
            F.col("next_eff_date").alias("ended_on"),
            "next_status",
            day_count().alias("leave_days"),
        )
    )


def term_conversions(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each direct term-to-permanent conversion, with the preceding term service."""
    is_on_term = is_on_strength() & is_term()
    permanent_row = F.when(
        is_on_strength() & is_indeterminate(), F.struct("eff_date", "in_program")
    )
    # Gaps and islands: the running count of non-term rows identifies each run of term rows.
    # Only the last row of a run can be followed by a permanent row.
    window_columns = {
        "run": F.count_if(~is_on_term).over(record_window()),
        "conversion": F.lead(permanent_row).over(record_window()),
    }
    term_runs = (
        standing_rows(transactions, report_day(transactions, as_of))
        .withColumns(window_columns)
        .filter(is_on_term)
        .groupBy(*RECORD_KEY, "run")
        .agg(
            F.max("conversion").alias("conversion"),
            F.min("eff_date").alias("term_since"),
            F.count_if(has_code("reason_descr", codes.EXTENSION)).alias("extensions"),
            F.bool_or(is_sunset_notice()).alias("had_sunset"),
        )
    )
    return term_runs.filter(F.isnotnull("conversion")).select(
        *RECORD_KEY,
        F.col("conversion.eff_date").alias("converted_on"),
        "conversion.in_program",
        "term_since",
        F.datediff("conversion.eff_date", "term_since").alias("term_days"),
        "extensions",
        "had_sunset",
    )


def upcoming_changes(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Classify rows dated after ``as_of`` by their effect on the program's headcount."""
    as_of = report_day(transactions, as_of)
    lag_columns = {
        "served": F.lag(is_serving(), default=False).over(record_window()),
        "previous_position_no": F.lag("position_no").over(record_window()),
    }
    effect_rules = [
        (~F.col("served"), "arrival"),
        (is_serving(), "stays"),
        (is_end_of_term(), "term_end"),
    ]
    return (
        build_validity_spans(transactions, Period(as_of, date.max))
        .withColumns(lag_columns)
        .filter((F.col("eff_date") > day(as_of)) & (F.col("served") | is_serving()))
        .select(
            *RECORD_KEY,
            "eff_date",
            "txn_id",
            first_match(effect_rules, "departure").alias("effect"),
            F.datediff("eff_date", day(as_of)).alias("days_ahead"),
            "position_no",
            "previous_position_no",
        )
    )


def open_ended_terms(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Find serving term records with no later termination, conversion or exit from the program.

    Every term must end, so these records are missing a row and inflate all future headcounts.
    """
    as_of = report_day(transactions, as_of)
    return (
        find_spells(transactions, Period(as_of, date.max), is_serving() & is_term())
        .filter((F.col("first_day") == day(as_of)) & F.isnull("next_eff_date"))
        .select(*RECORD_KEY, "txn_id", "eff_date", "position_no", "empl_class")
    )


def double_substantive_spells(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Find periods in which a person is on strength in multiple substantive jobs at once."""
    substantive_spells = find_spells(
        transactions, calendar, is_on_strength() & is_substantive()
    )
    overlaps = sum_overlapping_spans(
        substantive_spells, PERSON_KEY, jobs=F.lit(1)
    ).filter("jobs >= 2")
    return merge_adjacent_spans(overlaps, PERSON_KEY, peak_records=F.max("jobs"))


def acting_home_positions(transactions: DataFrame) -> DataFrame:
    """Look up the person's substantive (home) job as of each temporary appointment's start date.

    If several jobs match, the one with the lowest ``empl_record`` is used. ``movement`` indicates
    whether the program borrows or lends the person.
    """
    is_temporary = has_code(
        "appt_type", codes.ACTING, codes.ASSIGNMENT, codes.SECONDMENT_IN
    )
    in_program = is_in_program().alias("inside")
    job = F.struct("empl_record", "position_no", in_program)
    role_columns = {
        "placement": F.when(is_on_strength() & is_temporary, F.col("txn_id")),
        "home": F.when(is_on_strength() & is_substantive(), job),
    }
    spans = checkpoint(
        merge_unchanged_spans(
            transactions.withColumns(role_columns), ALL_TIME, *role_columns
        )
        .dropna(how="all", subset=list(role_columns))
        .select(
            *RECORD_KEY,
            *role_columns,
            "position_no",
            in_program,
            "first_day",
            "last_day",
        )
    )
    placements = spans.dropna(subset="placement").selectExpr(
        "placement AS txn_id",
        *RECORD_KEY,
        "first_day AS eff_date",
        "position_no",
        "inside",
    )
    home_jobs = find_min_covering_value(
        spans.dropna(subset="home"), placements, PERSON_KEY, on="eff_date", value="home"
    )
    placement_in_program = F.col("inside")
    home_in_program = F.col("home.inside")
    movement_rules = [
        (F.isnull("home"), "no_home"),
        (placement_in_program & home_in_program, "within"),
        (placement_in_program, "borrowed"),
        (home_in_program, "lent"),
    ]
    return salted_join(
        placements, home_jobs, [*PERSON_KEY, "eff_date"], "left", spread_by=["txn_id"]
    ).select(
        "txn_id",
        *RECORD_KEY,
        "eff_date",
        "position_no",
        F.col("home.empl_record").alias("home_record"),
        F.col("home.position_no").alias("home_position_no"),
        first_match(movement_rules, "outside").alias("movement"),
    )
