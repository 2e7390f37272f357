"""Program headcount over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.categories import tenure
from staffspan.functions.dates import day, fiscal_year, fiscal_year_start
from staffspan.functions.status import has_code, is_in_program, is_serving
from staffspan.operators.history import (
    PERSON_KEY,
    PRECEDENCE,
    RECORD_KEY,
    filter_dated_rows,
    repartition_by_record,
    report_day,
    find_spells,
)
from staffspan.operators.spans import (
    build_calendar,
    clip_spans,
    merge_overlapping_spans,
    day_count,
    explode_month_ends,
    sum_overlapping_spans,
)
from staffspan.settings import CALENDAR, Period, month_start

FULL_TIME_HOURS = 37.5

_GRAINS = {
    "region_tenure": ("work_region", "tenure"),
    "region": ("work_region",),
    "tenure": ("tenure",),
    "total": (),
}


def month_end_headcount(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Count serving records and distinct persons at month end, by region, tenure and in total.

    Distinct person counts are not additive across groups, so each grain is aggregated separately.
    """
    dimensions = _GRAINS["region_tenure"]
    serving_spells = find_spells(
        transactions.withColumn("tenure", tenure()),
        calendar,
        is_serving(),
        *dimensions,
        noticed_on=F.last_day("eff_date"),
    )
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(
                (F.col(name) if name in grain_columns else F.lit(None)).alias(name)
                for name in dimensions
            ),
        )
        for grain, grain_columns in _GRAINS.items()
    ]
    grain_spells = serving_spells.select(
        *PERSON_KEY, "first_day", "last_day", F.inline(F.array(*grouping_sets))
    )
    group_columns = ["grain", *dimensions]
    per_person = sum_overlapping_spans(
        grain_spells, [*PERSON_KEY, *group_columns], records=F.lit(1)
    )
    totals = sum_overlapping_spans(
        per_person,
        group_columns,
        records=F.col("records"),
        persons=F.col("records") > 0,
    )
    month_ends = explode_month_ends(totals.filter("records > 0"))
    return month_ends.select("month_end", *group_columns, "records", "persons")


def fiscal_year_person_years(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Sum paid days and full-time-equivalent (FTE) years per fiscal year and region."""
    is_paid = is_in_program() & has_code("pay_status", codes.ACTIVE, codes.PAID_LEAVE)
    paid_spells = find_spells(
        transactions, calendar, is_paid, "work_region", "weekly_hours"
    )
    years = F.explode(F.sequence(fiscal_year("first_day"), fiscal_year("last_day")))
    year_start, next_year_start = (
        fiscal_year_start(F.col("fiscal_year") + offset) for offset in (0, 1)
    )
    hours = F.coalesce("weekly_hours", F.lit(FULL_TIME_HOURS).cast("decimal(4,2)"))
    fte_days = F.sum(hours * day_count()).cast("double") / FULL_TIME_HOURS
    return (
        clip_spans(
            paid_spells.withColumn("fiscal_year", years),
            year_start,
            F.date_sub(next_year_start, 1),
        )
        .groupBy("fiscal_year", "work_region")
        .agg(
            F.sum(day_count()).alias("paid_days"),
            (fte_days / F.datediff(next_year_start, year_start)).alias("person_years"),
        )
    )


def monthly_joiners_leavers(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Return each month's opening headcount, joiners, leavers and closing headcount."""
    first_month = month_start(calendar.start)
    # Start a day early so existing staff count as joiners in the prior month, which is filtered out.
    period = Period(first_month - timedelta(days=1), calendar.end)
    serving_spells = merge_overlapping_spans(
        find_spells(transactions, period, is_serving()), PERSON_KEY
    )
    boundaries = F.posexplode(F.array("first_day", F.date_add("last_day", 1)))
    events = serving_spells.select(
        boundaries.alias("is_exit", "calendar_date")
    ).unionByName(
        build_calendar(transactions.sparkSession, period), allowMissingColumns=True
    )
    monthly_counts = (
        events.filter(F.col("calendar_date") <= day(period.end))
        .groupBy(F.trunc("calendar_date", "month").alias("month_start"))
        .agg(
            F.count_if(F.col("is_exit") == 0).alias("joins"),
            F.count_if(F.col("is_exit") == 1).alias("exits"),
        )
    )
    net_change = F.col("joins") - F.col("exits")
    closing = F.sum(net_change).over(Window.orderBy("month_start"))
    return monthly_counts.select(
        "month_start",
        (closing - net_change).alias("opening"),
        "joins",
        "exits",
        closing.alias("closing"),
    ).filter(F.col("month_start") >= day(first_month))


def headcount_restatement(
    transactions: DataFrame, since: date = CALENDAR.start, as_of: date | None = None
) -> DataFrame:
    """Compare month-end headcount as known at the time with the count restated from all rows."""
    period = Period(since, report_day(transactions, as_of))
    is_restated = F.col("in_hindsight")
    per_person = sum_overlapping_spans(
        _build_restatement_spans(transactions, period),
        PERSON_KEY,
        known=~is_restated,
        final=is_restated,
    )
    in_known = F.col("known") > 0
    in_final = F.col("final") > 0
    measures = {
        "known_persons": in_known,
        "final_persons": in_final,
        "missed": in_final & ~in_known,
        "overstated": in_known & ~in_final,
    }
    headcounts = explode_month_ends(sum_overlapping_spans(per_person, [], **measures))
    month_ends = (
        build_calendar(transactions.sparkSession, period)
        .filter(F.col("calendar_date") == F.last_day("calendar_date"))
        .toDF("month_end")
    )
    return month_ends.join(headcounts, "month_end", "left").fillna(0)


def _build_restatement_spans(transactions: DataFrame, period: Period) -> DataFrame:
    """Build spans covering each record's serving month ends, both as known and as restated.

    ``in_hindsight`` marks the restated view. In the as-known view, a row is visible from the first
    month end on which it is both effective and entered, unless a row with higher precedence is
    already visible.
    """
    entry_date = F.when(~F.col("in_hindsight"), F.col("entered_on"))
    visible_from = F.last_day(F.greatest("eff_date", entry_date, day(period.start)))
    window = Window.partitionBy(*RECORD_KEY, "in_hindsight").orderBy("first_day")
    last_day = F.least(F.date_sub(F.lead("first_day").over(window), 1), day(period.end))
    return (
        filter_dated_rows(repartition_by_record(transactions), period.end)
        .withColumn("in_hindsight", F.explode(F.lit([False, True])))
        .groupBy(*RECORD_KEY, "in_hindsight", visible_from.alias("first_day"))
        .agg(F.max(F.struct(*PRECEDENCE, is_serving().alias("serves"))).alias("row"))
        .withColumns({"row": F.max("row").over(window), "last_day": last_day})
        .filter("row.serves AND first_day <= last_day")
    )
