"""Effective dating: determine which transaction of an employment record applies on each day.

A *record* is one job held by a person. When it has several rows on the same date, the last is the
*effective row* and supersedes the others. It stays in effect until the record's next effective row.

All window functions here, and any that follow, share one shuffle and sort by record. Only when a
record is too large for a task are rows first deduplicated to one per record and day, starting on
the map side, so that no window partition has more rows than there are days.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staffspan.codes import RULE_CODES
from staffspan.functions.dates import day
from staffspan.functions.windows import over
from staffspan.operators.skew import (
    SkewedKeys,
    collapse_duplicates,
    find_skewed_keys,
    find_skewed_keys_and_totals,
    salted_join,
    expand_duplicates,
)
from staffspan.settings import ALL_TIME, Period

PERSON_KEY = ("person_id",)
RECORD_KEY = ("person_id", "empl_record")
TRANSACTION_KEY = ("txn_id",)

# Within a record, the row that sorts later by these columns takes precedence.
PRECEDENCE = ("eff_date", "eff_seq", "txn_id")

# An empty extract has no date, and produces the same reports for any date.
_PLACEHOLDER_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class ExtractProfile:
    """Extract statistics, computed in one scan and passed between job steps to avoid rescanning.

    ``records`` is an approximate count. ``heavy`` holds the skewed person, record and transaction
    keys.
    """

    heavy: Mapping[tuple[str, ...], SkewedKeys]
    extract_date: date | None = None
    earliest_pull: date | None = None
    undated_rows: int = 0
    records: int = 0

    def report_day(self, as_of: date | None = None) -> date:
        return as_of or self.extract_date or _PLACEHOLDER_DATE


def profile_extract(transactions: DataFrame) -> ExtractProfile:
    """Profile the extract in one column-pruned scan.

    The extract date is ``None`` if the rows have no ``data_update_date``.
    """
    keys = [PERSON_KEY, RECORD_KEY, TRANSACTION_KEY]
    has_update_date = "data_update_date" in transactions.columns
    update_date = (
        F.col("data_update_date") if has_update_date else F.lit(None).cast("date")
    )
    skewed_keys, totals = find_skewed_keys_and_totals(
        transactions,
        keys,
        F.max(update_date),
        F.min(update_date),
        F.count_if(F.isnull("eff_date")),
        F.approx_count_distinct(F.xxhash64(*RECORD_KEY), rsd=0.2),
    )
    return ExtractProfile(dict(zip(keys, skewed_keys)), *totals or ())


def get_heavy_keys(
    transactions: DataFrame, key: Sequence[str], profile: ExtractProfile | None
) -> SkewedKeys:
    """Return the skewed values of ``key``, reusing ``profile`` if provided."""
    return profile.heavy[tuple(key)] if profile else find_skewed_keys(transactions, key)


def extract_date(transactions: DataFrame) -> date | None:
    """Return the latest ``data_update_date``."""
    return transactions.agg(F.max("data_update_date")).first()[0]


def report_day(transactions: DataFrame, as_of: date | None = None) -> date:
    """Return the reporting date: ``as_of`` if given, otherwise the extract date."""
    return as_of or extract_date(transactions) or _PLACEHOLDER_DATE


def select_rule_columns(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Prune to the columns the employment rules need, for operators that checkpoint their input."""
    return transactions.select(*RECORD_KEY, *PRECEDENCE, *RULE_CODES, *extra_columns)


def filter_dated_rows(transactions: DataFrame, until: date = date.max) -> DataFrame:
    """Keep rows with a non-null ``eff_date`` on or before ``until``.

    Exploding a one-element array stops Catalyst from inlining the date parsing expression into
    this filter and later ones, which would double the cost of the scan.
    """
    parsed_once = transactions.withColumn(
        "eff_date", F.expr("explode(array(eff_date))")
    )
    return parsed_once.filter(f"eff_date <= DATE '{until}'")


def get_history(
    entities: DataFrame,
    transactions: DataFrame,
    key: Sequence[str],
    profile: ExtractProfile | None = None,
) -> DataFrame:
    """Return all transactions for the persons or records in ``entities`` (unique on ``key``)."""
    return join_transactions(
        transactions, entities.select(*key), key, "left_semi", profile
    )


def join_transactions(
    transactions: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    profile: ExtractProfile | None = None,
) -> DataFrame:
    """Join transactions to ``lookup``, salting skewed keys.

    Exact duplicates hash to the same salt bucket. If they would overload it, they are collapsed
    before the join and expanded afterwards.
    """
    skewed_keys = get_heavy_keys(transactions, key, profile)
    if not (skewed_keys and get_heavy_keys(transactions, TRANSACTION_KEY, profile)):
        return salted_join(
            transactions, lookup, key, how, spread_by=TRANSACTION_KEY, heavy=skewed_keys
        )
    collapsed = collapse_duplicates(transactions)
    joined = salted_join(
        collapsed, lookup, key, how, spread_by=collapsed.columns, heavy=skewed_keys
    )
    return expand_duplicates(joined)


def repartition_by_record(transactions: DataFrame) -> DataFrame:
    """Repartition by record unless skewed, so that later per-record steps avoid a shuffle."""
    return (
        transactions
        if find_skewed_keys(transactions, RECORD_KEY)
        else transactions.repartition(*RECORD_KEY)
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Spark drops most other rows before the shuffle."""
    row_number = F.expr("row_number() " + over(key, [f"{name} DESC" for name in order]))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def record_window() -> WindowSpec:
    """Return a window over each record's effective rows, ordered by date."""
    return Window.partitionBy(*RECORD_KEY).orderBy("eff_date")


def differs_from_previous(
    columns: Sequence[str | Column], window: WindowSpec
) -> Column:
    """Flag each partition's first row and any row where ``columns`` change (null-safe)."""
    values = F.struct(*columns)
    return ~values.eqNullSafe(F.lag(values).over(window))


def get_rows_as_of(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return the row in effect on ``as_of`` for each record that has started by then."""
    return get_latest_per_key(
        filter_dated_rows(transactions, as_of), RECORD_KEY, PRECEDENCE
    )


def standing_rows(transactions: DataFrame, until: date = date.max) -> DataFrame:
    """Return the effective row for each record and date up to ``until``."""
    spans = build_validity_spans(transactions, Period.until(until))
    return spans.drop("first_day", "last_day", "next_eff_date")


def build_validity_spans(
    transactions: DataFrame,
    period: Period = ALL_TIME,
    *,
    noticed_on: Column | str = "eff_date",
    profile: ExtractProfile | None = None,
) -> DataFrame:
    """Return rows in effect in ``period``, with ``first_day``, ``last_day`` and ``next_eff_date``.

    A report that uses only snapshot dates, such as month ends, can pass the first snapshot date on
    or after ``eff_date`` as ``noticed_on`` to drop rows that appear in no snapshot.
    """
    dated_rows = filter_dated_rows(transactions).withColumn(
        "first_day", F.greatest(noticed_on, day(period.start))
    )
    if get_heavy_keys(transactions, RECORD_KEY, profile):
        dated_rows = get_latest_per_key(
            dated_rows, [*RECORD_KEY, "first_day"], PRECEDENCE
        )
    return _close_spans(dated_rows, period.end)


def merge_unchanged_spans(
    transactions: DataFrame,
    period: Period,
    *tracked_columns: str | Column,
    noticed_on: Column | str = "eff_date",
) -> DataFrame:
    """Merge each record's consecutive validity spans that have equal ``tracked_columns``.

    A merged span keeps the values of its first row. ``next_eff_date`` refers to the next merged
    span in ``period``.
    """
    changes = (
        build_validity_spans(transactions, period, noticed_on=noticed_on)
        .withColumn("_changes", differs_from_previous(tracked_columns, record_window()))
        .filter("_changes")
    )
    return _close_spans(changes.drop("_changes"), period.end)


def find_spells(
    transactions: DataFrame,
    period: Period,
    condition: Column,
    *tracked_columns: str,
    noticed_on: Column | str = "eff_date",
) -> DataFrame:
    """Return the spans from ``merge_unchanged_spans`` during which a record meets ``condition``."""
    flagged = transactions.withColumn("_meets", condition)
    spans = merge_unchanged_spans(
        flagged, period, "_meets", *tracked_columns, noticed_on=noticed_on
    )
    return spans.filter("_meets").drop("_meets")


def _close_spans(df: DataFrame, end_date: date) -> DataFrame:
    """End each span the day before the next starts, dropping duplicate and superseded rows."""
    over_clause = over(RECORD_KEY, PRECEDENCE)
    end_columns = {
        "last_day": F.expr(
            f"least(lead(first_day) {over_clause} - 1, DATE '{end_date}')"
        ),
        "next_eff_date": F.expr(f"lead(eff_date) {over_clause}"),
    }
    return df.withColumns(end_columns).filter("first_day <= last_day")
