"""Category inputs derived from other rows: sunset notices and the person's other jobs."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffspan.functions.categories import DAILY_CATEGORIES
from staffspan.functions.status import (
    is_in_program,
    is_secondment,
    is_substantive,
    is_sunset_notice,
    is_term,
    to_tf_flag,
)
from staffspan.operators.history import (
    PERSON_KEY,
    RECORD_KEY,
    ExtractProfile,
    filter_dated_rows,
    get_heavy_keys,
    merge_unchanged_spans,
)
from staffspan.operators.skew import SkewedKeys, salted_join
from staffspan.operators.spans import (
    clip_spans,
    merge_adjacent_spans,
    sum_overlapping_spans,
)
from staffspan.settings import Period
from staffspan.sources.workspace import checkpoint

_CATEGORY_CODES = ("in_program", "appt_type", "empl_class", "pay_status")

# ``_side`` wraps ``in_program`` in a struct to make the join key null-safe.
_PERSON_PROGRAM_KEY = (*PERSON_KEY, "_side")


def label_spans(
    spans: DataFrame,
    transactions: DataFrame,
    categories: Collection[str] = tuple(DAILY_CATEGORIES),
    profile: ExtractProfile | None = None,
) -> DataFrame:
    """Add the ``sunset`` flag, the person's indicators and ``categories`` to validity spans.

    The result is a run-length encoded daily table: all values are constant within a span. Values
    derived from other rows are combined into one narrow lookup and joined once. Building the lookup
    rereads a few columns of ``spans``, so materialize ``spans`` first if it is costly to compute.
    """
    sunset_by_program = F.map_from_entries(
        F.collect_list(F.struct("in_program", "sunset_date"))
    )
    notices = _get_first_sunset_notices(transactions).dropna(subset="in_program")
    sunset_dates = notices.groupBy(*PERSON_KEY).agg(sunset_by_program.alias("_sunsets"))
    job_spans = spans.select(
        *PERSON_KEY, "in_program", "appt_type", "first_day", "last_day"
    )
    runs = (
        _build_person_program_runs(checkpoint(job_spans))
        if "category_row" in categories
        else _build_person_runs(job_spans)
    )
    lookup = runs.join(sunset_dates, list(PERSON_KEY), "left")
    flagged = (
        _split_spans_by_runs(
            spans, lookup, get_heavy_keys(transactions, PERSON_KEY, profile)
        )
        .withColumn("sunset_date", F.try_element_at("_sunsets", "in_program"))
        .withColumn("sunset", _sunset_flag())
        .drop("_sunsets")
    )
    return flagged.withColumns({name: DAILY_CATEGORIES[name]() for name in categories})


def build_category_spans(
    transactions: DataFrame, period: Period, rule: str
) -> DataFrame:
    """Build spans of each record's codes and ``category`` under ``rule``.

    Intended for reports that do not need individual transactions. Most transactions, such as pay
    increments, change no code and are merged first. Term rows stay separate because a sunset
    notice applies from the first term row that follows it.
    """
    term_date = F.when(is_term(), F.col("eff_date"))
    spans = merge_unchanged_spans(
        transactions, period, *_CATEGORY_CODES, term_date
    ).select(
        *RECORD_KEY, "txn_id", "eff_date", *_CATEGORY_CODES, "first_day", "last_day"
    )
    return label_spans(checkpoint(spans), transactions, [rule]).withColumnRenamed(
        rule, "category"
    )


def with_sunset(
    df: DataFrame, transactions: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Add ``sunset_date`` and the ``sunset`` flag, which is 'T' for rows on or after that date.

    ``sunset_date`` is the date of the person's first notice with the row's ``in_program`` value.
    All ``transactions`` are searched, because a notice counts even if superseded on the same day.
    """
    join_key = [*PERSON_KEY, "in_program"]
    first_notices = _get_first_sunset_notices(transactions)
    joined = salted_join(
        df, first_notices, join_key, "left", spread_by=["txn_id"], heavy=skewed_keys
    )
    return joined.withColumn("sunset", _sunset_flag())


def with_indicators(spans: DataFrame, skewed_keys: SkewedKeys) -> DataFrame:
    """Add person-level indicators to validity spans, splitting a span wherever one changes.

    * ``substantive_indicator``: 2 if the person has a substantive job inside the program, 1 if
      only outside it, otherwise 0.
    * ``secondment_indicator``: 1 if the person has any secondment.
    * ``substantive_old_indicator``: 1 if the person has a substantive job with the same
      ``in_program`` value as the row, using null-safe equality.
    """
    spans = checkpoint(spans)
    return _split_spans_by_runs(spans, _build_person_program_runs(spans), skewed_keys)


def _program_join_key() -> Column:
    return F.struct("in_program").alias("_side")


def _get_first_sunset_notices(transactions: DataFrame) -> DataFrame:
    notices = filter_dated_rows(transactions.filter(is_sunset_notice()))
    return notices.groupBy(*PERSON_KEY, "in_program").agg(
        F.min("eff_date").alias("sunset_date")
    )


def _sunset_flag() -> Column:
    return to_tf_flag(F.expr("eff_date >= sunset_date"))


def _build_person_runs(spans: DataFrame) -> DataFrame:
    """Build date ranges with constant substantive and secondment indicators for each person."""
    is_substantive_job = is_substantive()
    conditions = {
        "_own": is_substantive_job,
        "_own_inside": is_substantive_job & is_in_program(),
        "secondment_indicator": is_secondment(),
    }
    runs = _build_timeline(spans, PERSON_KEY, conditions)
    indicator_runs = runs.withColumn(
        "substantive_indicator", F.expr("_own + _own_inside")
    )
    return indicator_runs.drop("_own", "_own_inside")


def _build_person_program_runs(spans: DataFrame) -> DataFrame:
    """Build date ranges with all three indicators constant, per person and ``in_program`` value."""
    conditions = {"substantive_old_indicator": is_substantive()}
    program_runs = _build_timeline(
        spans.select("*", _program_join_key()), _PERSON_PROGRAM_KEY, conditions
    )
    runs = program_runs.join(
        _rename_run_bounds(_build_person_runs(spans)), list(PERSON_KEY)
    )
    return clip_spans(runs, "_from", "_to").drop("_from", "_to")


def _build_timeline(
    spans: DataFrame, by: Sequence[str], conditions: dict[str, Column]
) -> DataFrame:
    """Build each group's runs of consecutive days on which the same ``conditions`` are met.

    Most groups have a single run, and none has more runs than there are days in the period.
    """
    counts = sum_overlapping_spans(spans, by, _spans=F.lit(1), **conditions)
    flagged = counts.withColumns(
        {name: F.expr(f"int({name} > 0)") for name in conditions}
    )
    return merge_adjacent_spans(flagged, by, list(conditions))


def _split_spans_by_runs(
    spans: DataFrame, runs: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Split ``spans`` at the boundaries of their matching ``runs`` and add the runs' columns."""
    join_key = _PERSON_PROGRAM_KEY if "_side" in runs.columns else PERSON_KEY
    # A shuffle hash join avoids sorting the spans and spreads the join fan-out across many tasks.
    keyed_spans = spans.select("*", _program_join_key())
    lookup = _rename_run_bounds(runs).hint("shuffle_hash")
    joined = salted_join(
        keyed_spans, lookup, join_key, spread_by=["txn_id"], heavy=skewed_keys
    )
    return clip_spans(joined, "_from", "_to").drop("_from", "_to", "_side")


def _rename_run_bounds(runs: DataFrame) -> DataFrame:
    return runs.withColumnsRenamed({"first_day": "_from", "last_day": "_to"})
