"""Operators on spans: rows that are valid from ``first_day`` to ``last_day``, inclusive.

A span typically covers a hundred days or more, so reports aggregate spans first and explode them
to daily rows last, if at all. Daily rows are never shuffled.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan.functions.dates import day
from staffspan.functions.windows import over
from staffspan.settings import Period
from staffspan.sources.workspace import checkpoint

# Tasks exceed the target size only when there would otherwise be too many to schedule.
DAYS_PER_TASK = 10_000_000
MAX_TASKS = 200_000

# Days since 0001-01-01 fit in this many bits.
_DAY_BITS = date.max.toordinal().bit_length()


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build the calendar dimension, with one ``calendar_date`` for each day of ``period``."""
    offsets = spark.range((period.end - period.start).days + 1, numPartitions=1)
    dates = F.date_add(day(period.start), F.col("id").cast("int"))
    return offsets.select(dates.alias("calendar_date"))


def day_count() -> Column:
    return F.expr("datediff(last_day, first_day) + 1")


def clip_spans(spans: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    """Clip spans to the range from ``start`` to ``end``, dropping those entirely outside it."""
    bounds = {
        "first_day": F.greatest("first_day", start),
        "last_day": F.least("last_day", end),
    }
    return spans.withColumns(bounds).filter("first_day <= last_day")


def explode_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``calendar_date``."""
    days = F.explode(F.sequence("first_day", "last_day"))
    return spans.withColumn("calendar_date", days).drop("first_day", "last_day")


def repartition_by_day_count(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition spans for ``explode_days``, sorting each group for better compression.

    Spark would size tasks by the spans, which have about a hundred times fewer rows than the output.
    """
    spans = checkpoint(spans)
    total_days = spans.agg(F.sum(day_count())).first()[0] or 0
    parallelism = spans.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(
        1, math.ceil(min(total_days / DAYS_PER_TASK, MAX_TASKS) / parallelism)
    )
    return spans.repartition(tasks_per_core * parallelism, *by).sortWithinPartitions(
        *by, "first_day"
    )


def explode_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per month it overlaps, identified by ``month_start``."""
    first_month = F.trunc("first_day", "month")
    last_month = F.trunc("last_day", "month")
    offsets = F.sequence(
        F.lit(0), F.months_between(last_month, first_month).cast("int")
    )
    months_df = spans.withColumn("month_start", F.explode(offsets))
    return months_df.withColumn(
        "month_start", F.add_months(first_month, F.col("month_start"))
    )


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and add ``month_start``."""
    return clip_spans(explode_months(spans), "month_start", F.last_day("month_start"))


def split_by_year(spans: DataFrame) -> DataFrame:
    """Split spans at year boundaries."""
    years = F.explode(F.sequence(F.year("first_day"), F.year("last_day")))
    bounds = F.expr("make_date(_year, 1, 1)"), F.expr("make_date(_year, 12, 31)")
    return clip_spans(spans.withColumn("_year", years), *bounds).drop("_year")


def explode_month_ends(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``month_end`` it covers."""
    months_df = explode_months(spans).withColumn("month_end", F.last_day("month_start"))
    return months_df.filter("month_end <= last_day").drop(
        "month_start", "first_day", "last_day"
    )


def sum_overlapping_spans(
    spans: DataFrame,
    by: Sequence[str],
    *,
    through: date | None = None,
    **weights: Column,
) -> DataFrame:
    """Sum each of ``weights`` across overlapping spans without exploding them to daily rows.

    Returns each group's maximal spans of constant totals, from its first day with a nonzero total
    to its last, or up to ``through``. This is a sweep line: each span emits a positive delta on its
    first day and a negative delta after its last. Deltas are pre-aggregated per day before the
    shuffle, so the running sum processes at most one row per day regardless of group size.
    """
    daily_deltas = (
        spans.withColumns(weights)
        .selectExpr(
            *by,
            *weights,
            "stack(2, first_day, 1, last_day + 1, -1) AS (first_day, _sign)",
        )
        .groupBy(*by, "first_day")
        .agg(*(F.expr(f"sum(_sign * bigint({name})) AS {name}") for name in weights))
        .filter(" OR ".join(f"{name} != 0" for name in weights))
    )
    over_clause = over(by, ["first_day"])
    running_totals = [f"sum({name}) {over_clause} AS {name}" for name in weights]
    last_day = f"lead(first_day) {over_clause} - 1 AS last_day"
    totals_df = daily_deltas.selectExpr(*by, "first_day", last_day, *running_totals)
    if through is not None:
        totals_df = totals_df.withColumn(
            "last_day", F.coalesce("last_day", day(through))
        )
    return totals_df.filter("first_day <= last_day")


def merge_adjacent_spans(
    spans: DataFrame,
    by: Sequence[str],
    match_columns: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Merge each group's adjacent spans that match on ``match_columns``, using null-safe equality.

    Spans within a group must not overlap. ``aggregates`` are computed over each set of merged spans.
    """
    over_clause = over(by, ["first_day"])
    match_conditions = [
        f"{name} <=> lag({name}) {over_clause}" for name in match_columns
    ]
    continues_previous = " AND ".join(
        [f"first_day - 1 <=> lag(last_day) {over_clause}", *match_conditions]
    )
    return (
        spans.withColumn("_begins_run", F.expr(f"NOT ({continues_previous})"))
        .withColumn("_run", F.expr(f"count_if(_begins_run) {over_clause}"))
        .groupBy(*by, "_run", *match_columns)
        .agg(
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .drop("_run")
    )


def merge_overlapping_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping or adjacent spans into maximal contiguous spans."""
    return merge_adjacent_spans(
        sum_overlapping_spans(spans, by, depth=F.lit(1)).filter("depth > 0"), by
    )


def split_into_segment_tree_blocks(
    df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Split each row's inclusive integer range from ``start`` to ``end`` into segment tree blocks.

    Block ``_block`` at ``_level`` k covers the 2^k integers starting at ``_block`` * 2^k. Each row
    produces at most two blocks per level.
    """
    levels = F.sequence(F.lit(0), F.ceil(F.log2(end - start + 1)).cast("int"))
    block_bounds = {
        "_low": F.expr("shiftright(_first - 1, _level) + 1"),
        "_high": F.expr("shiftright(_last + 1, _level) - 1"),
    }
    low, high = F.col("_low"), F.col("_high")
    boundary_blocks = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 0, high))
    return (
        df.withColumns({"_first": start, "_last": end, "_level": F.explode(levels)})
        .withColumns(block_bounds)
        .filter(low <= high)
        .withColumn("_block", F.explode(boundary_blocks))
        .filter(F.isnotnull("_block"))
        .drop("_first", "_last", *block_bounds)
    )


def find_min_covering_value(
    spans: DataFrame, probes: DataFrame, by: Sequence[str], on: str, value: str
) -> DataFrame:
    """Return the minimum ``value`` of the spans covering each group and date ``on`` in ``probes``.

    Dates that no span covers are omitted. A direct range join would be quadratic per group, so this
    uses an equi-join on segment tree blocks instead. Each span is split into aligned blocks of 1,
    2, 4, ... days (at most two per size), the minimum is computed per block, and each date is
    joined to the one block of each size that contains it.
    """

    def get_leaf_index(date_column: str) -> Column:
        return F.datediff(date_column, day(date.min)) + 2**_DAY_BITS

    # The leaf offset gives blocks binary heap indices, so an index also determines the level.
    span_blocks = split_into_segment_tree_blocks(
        spans, get_leaf_index("first_day"), get_leaf_index("last_day")
    )
    block_minimums = span_blocks.groupBy(*by, "_block").agg(F.min(value).alias(value))
    levels = F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS))).alias("_level")
    return (
        probes.select(*by, on)
        .distinct()
        .select(*by, on, get_leaf_index(on).alias("_leaf"), levels)
        .withColumn("_block", F.expr("shiftright(_leaf, _level)"))
        .join(block_minimums, [*by, "_block"])
        .groupBy(*by, on)
        .agg(F.min(value).alias(value))
    )
