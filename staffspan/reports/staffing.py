"""Reports on position staffing status, vacancies and turnover."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan.functions.categories import first_match
from staffspan.functions.dates import day, parse_date
from staffspan.functions.positions import (
    creation_status,
    transaction_position_number,
    staffing_status,
)
from staffspan.functions.status import is_on_strength
from staffspan.functions.text import empty_as_null
from staffspan.operators.history import report_day, find_spells
from staffspan.operators.positions import (
    POSITION_KEY,
    blanks_as_null,
    enrich_positions,
    count_incumbents_as_of,
    join_tracker_lookup,
    find_staffed_runs,
)
from staffspan.operators.skew import find_skewed_keys, salted_join
from staffspan.operators.spans import clip_spans, explode_days, sum_overlapping_spans
from staffspan.settings import CALENDAR, Period

_MOVING_AVERAGE_DAYS = 28
_HOLDER_COUNT_COLUMNS = ["holders", "active_holders", "substantive_holders"]


def position_staffing(
    tracker: DataFrame, transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each tracker row's status and incumbent counts.

    Rows that share a position number each get the full counts for that number.
    """
    staffing = _with_staffing(tracker, transactions, as_of)
    return staffing.select(
        "pn_id", "position_created", "position_staffed", *_HOLDER_COUNT_COLUMNS
    )


def staffing_funnel(
    tracker: DataFrame, transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count planned, staffed and vacant tracker rows by branch and region, with subtotals."""
    is_planned = F.col("position_created") == "planned"
    is_staffed = F.col("holders") > 0
    grain = F.get(
        F.lit(["branch_region", "branch", "region", "total"]), F.grouping_id()
    )
    group_columns = ["branch_name", "work_region"]
    counts = {
        "tracked": F.count("*"),
        "planned": F.count_if(is_planned),
        "staffed": F.count_if(is_staffed),
        "vacant": F.count_if(~is_planned & ~is_staffed),
    }
    return (
        _with_staffing(tracker, transactions, as_of)
        .withColumns({name: empty_as_null(name) for name in group_columns})
        .rollup(*group_columns)
        .agg(
            grain.alias("grain"), *(count.alias(name) for name, count in counts.items())
        )
        .select("grain", *group_columns, *counts)
        .withColumn(
            "fill_rate", F.try_divide("staffed", F.col("staffed") + F.col("vacant"))
        )
    )


def vacancy_by_city_and_class(
    position_list: DataFrame,
    tracker: DataFrame,
    transactions: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Count tracked and vacant positions per classification and city; rank cities by vacancies."""
    incumbent_counts = count_incumbents_as_of(
        transactions, report_day(transactions, as_of)
    )
    tracker_keys = tracker.select(
        empty_as_null("position_ref").alias("position_text")
    ).distinct()
    tracked_positions = tracker_keys.join(incumbent_counts, list(POSITION_KEY), "left")
    group_columns = ["classification", "city"]
    listed_positions = enrich_positions(blanks_as_null(position_list)).select(
        *POSITION_KEY, *group_columns
    )
    rank_window = Window.partitionBy("classification").orderBy(F.desc("vacant"))
    skewed_keys = find_skewed_keys(listed_positions, POSITION_KEY)
    return (
        salted_join(
            listed_positions.distinct(),
            tracked_positions,
            POSITION_KEY,
            spread_by=group_columns,
            heavy=skewed_keys,
        )
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.isnull("holders")).alias("vacant"),
        )
        .withColumn("vacancy_rate", F.col("vacant") / F.col("positions"))
        .withColumn("city_rank", F.rank().over(rank_window))
    )


def position_occupancy_spells(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Return each position's spells of constant incumbent count, from its first staffed day."""
    is_incumbent = is_on_strength() & F.isnotnull("position_no")
    incumbent_spells = find_spells(transactions, calendar, is_incumbent, "position_no")
    span_counts = sum_overlapping_spans(
        incumbent_spells, ["position_no"], through=calendar.end, holders=F.lit(1)
    )
    occupancy_rules = [
        (F.col("holders") == 0, "vacant"),
        (F.col("holders") == 1, "single"),
    ]
    return span_counts.withColumn(
        "occupancy", first_match(occupancy_rules, "double_banked")
    )


def daily_vacancy_trend(
    tracker: DataFrame, transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Count created and vacant positions per branch and day, with a 28-day vacancy moving average.

    A position counts from its approval date, or for the whole calendar if that is null or invalid.
    """
    start = day(calendar.start)
    end = day(calendar.end)
    created_positions = _filter_created_positions(tracker).select(
        "pn_id",
        "position_ref",
        _normalize_branch_name(),
        F.greatest(_parse_approval_date(), start).alias("counts_from"),
    )
    staffed_runs = join_tracker_lookup(
        created_positions, find_staffed_runs(transactions, calendar), "inner"
    )
    spans_by_metric = {
        "whole_calendar": created_positions.withColumns(
            {"first_day": start, "last_day": end}
        ),
        "positions": created_positions.withColumns(
            {"first_day": F.col("counts_from"), "last_day": end}
        ),
        "staffed": clip_spans(staffed_runs, F.col("counts_from"), end),
    }
    calendar_spans, position_spans, staffed_spans = (
        spans.select("branch_name", "first_day", "last_day", F.lit(name).alias("layer"))
        for name, spans in spans_by_metric.items()
    )
    all_spans = (
        calendar_spans.union(position_spans)
        .union(staffed_spans)
        .filter("first_day <= last_day")
    )
    span_counts = sum_overlapping_spans(
        all_spans,
        ["branch_name"],
        **{name: F.col("layer") == name for name in spans_by_metric}
    )
    vacant_count = F.col("positions") - F.col("staffed")
    branch_window = Window.partitionBy("branch_name").orderBy("calendar_date")
    return explode_days(span_counts).select(
        "calendar_date",
        "branch_name",
        "positions",
        vacant_count.alias("vacant"),
        F.avg(vacant_count)
        .over(branch_window.rowsBetween(1 - _MOVING_AVERAGE_DAYS, 0))
        .alias("vacant_avg_28"),
    )


def time_to_staff(
    tracker: DataFrame, transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the days from each position's approval until it is first staffed."""
    as_of = report_day(transactions, as_of)
    approved_date = F.col("approved_date")
    approved_positions = _filter_created_positions(tracker).withColumn(
        "approved_date", _parse_approval_date()
    )
    # Match each approval to the first staffed run ending on or after it, or else to the last run.
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("first_day")
    staffed_runs = find_staffed_runs(transactions, Period.until(as_of)).withColumns(
        {
            "answers_after": F.lag("last_day").over(position_window),
            "is_last": F.lead("first_day").over(position_window).isNull(),
        }
    )
    matches_earlier_run = approved_date <= F.col("answers_after")
    matches_later_run = (approved_date > F.col("last_day")) & ~F.col("is_last")
    filled_on = F.when(
        approved_date <= F.col("last_day"), F.greatest("first_day", approved_date)
    )
    return (
        join_tracker_lookup(
            approved_positions.filter(approved_date <= day(as_of)), staffed_runs
        )
        .filter(~F.coalesce(matches_earlier_run | matches_later_run, F.lit(False)))
        .select(
            "pn_id",
            "approved_date",
            filled_on.alias("filled_on"),
            F.datediff(F.coalesce(filled_on, day(as_of)), approved_date).alias(
                "days_open"
            ),
        )
    )


def vacancy_outlook(
    tracker: DataFrame, transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Derive each created position's scheduled staffing changes from future-dated rows.

    ``vacant_from`` is the first day on which a currently staffed position will have no incumbent.
    ``filled_on`` is the day on which that vacancy, or a current one, is scheduled to end.
    """
    as_of = report_day(transactions, as_of)
    is_current_run = F.col("first_day") == day(as_of)
    has_scheduled_end = is_current_run & (F.col("last_day") < day(date.max))
    scheduled_changes = (
        find_staffed_runs(transactions, Period(as_of, date.max))
        .groupBy(*POSITION_KEY)
        .agg(
            F.bool_or(is_current_run).alias("is_staffed"),
            F.min(F.when(has_scheduled_end, F.date_add("last_day", 1))).alias(
                "vacant_from"
            ),
            F.min(F.when(~is_current_run, F.col("first_day"))).alias("filled_on"),
        )
    )
    outlook_rules = [
        (F.isnotnull("vacant_from"), "falls_vacant"),
        (F.col("is_staffed"), "stays_staffed"),
        (F.isnotnull("filled_on"), "being_filled"),
    ]
    return join_tracker_lookup(
        _filter_created_positions(tracker), scheduled_changes
    ).select(
        "pn_id",
        first_match(outlook_rules, "stays_vacant").alias("outlook"),
        "vacant_from",
        "filled_on",
    )


def top_turnover_positions(
    tracker: DataFrame,
    transactions: DataFrame,
    since: date = CALENDAR.start,
    as_of: date | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return each branch's ``top_n`` tracker rows, ranked by how often the position was filled."""
    as_of = report_day(transactions, as_of)
    is_incumbent = is_on_strength() & F.isnotnull("position_no")
    arrival_counts = (
        find_spells(transactions, Period.until(as_of), is_incumbent, "position_no")
        .filter(F.col("first_day") >= day(since))
        .groupBy(transaction_position_number().alias("position_text"))
        .agg(
            F.count("*").alias("arrivals"),
            F.count_distinct("person_id").alias("persons"),
        )
    )
    rank_window = Window.partitionBy("branch_name").orderBy(F.desc("arrivals"), "pn_id")
    return (
        join_tracker_lookup(
            tracker.select("pn_id", "position_ref", _normalize_branch_name()),
            arrival_counts,
            "inner",
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("branch_name", "place", "pn_id", "arrivals", "persons")
    )


def _with_staffing(
    tracker: DataFrame, transactions: DataFrame, as_of: date | None
) -> DataFrame:
    incumbent_counts = count_incumbents_as_of(
        transactions, report_day(transactions, as_of)
    )
    status_columns = {
        "position_created": creation_status(),
        "position_staffed": staffing_status(F.col("holders") > 0),
    }
    return (
        join_tracker_lookup(tracker, incumbent_counts)
        .fillna(0, _HOLDER_COUNT_COLUMNS)
        .withColumns(status_columns)
    )


def _filter_created_positions(tracker: DataFrame) -> DataFrame:
    return tracker.filter(F.col("position_ref") != "")


def _normalize_branch_name() -> Column:
    return empty_as_null("branch_name").alias("branch_name")


def _parse_approval_date() -> Column:
    return parse_date("approved_on")
