"""Data quality reports for an extract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.categories import first_match
from staffspan.functions.dates import day
from staffspan.functions.status import has_code, is_in_program
from staffspan.functions.text import normalize_text
from staffspan.operators.history import (
    PERSON_KEY,
    PRECEDENCE,
    RECORD_KEY,
    filter_dated_rows,
    repartition_by_record,
    join_transactions,
    get_latest_per_key,
    select_rule_columns,
)
from staffspan.operators.skew import find_skewed_keys
from staffspan.sources.schemas import quoted

# A transaction is late when it is entered more than this many days after its effective date.
LATE_AFTER_DAYS = 30

_COMPARED_FIELDS = (
    "appt_type",
    "empl_class",
    "in_program",
    "pay_status",
    "position_no",
)


def extract_audit(transactions: DataFrame) -> DataFrame:
    """Return one row of audit counts to review before publishing.

    ``passed`` is true if there is exactly one distinct extract date. Counts are rolled up in a
    single chain of aggregations, from transactions to sequence numbers, records and persons, so
    the extract is shuffled once rather than once per count.
    """
    date_stats = transactions.agg(
        F.max("data_update_date"), F.count_distinct("data_update_date")
    )
    extract_date, extract_date_count = date_stats.first()
    eff_date = F.col("eff_date")
    row_count = F.count("*")
    extract_date_col = day(extract_date) if extract_date else F.lit(None).cast("date")
    candidate = F.when(
        eff_date <= extract_date_col,
        F.struct(*PRECEDENCE, is_in_program().alias("inside")),
    )
    by_sequence = (
        repartition_by_record(transactions)
        .groupBy(*RECORD_KEY, *PRECEDENCE, "in_program")
        .agg(row_count.alias("copies"))
        .groupBy(*RECORD_KEY, "eff_date", "eff_seq")
        .agg(
            F.sum("copies").alias("raw_rows"),
            (F.sum("copies") - row_count).alias("repeated_rows"),
            F.count_if(eff_date.isNull()).alias("undated_rows"),
            F.count_if(eff_date > extract_date_col).alias("future_rows"),
            F.count(eff_date).alias("dated_rows"),
            F.count_if(
                ~has_code("in_program", codes.IN_PROGRAM, codes.OUT_OF_PROGRAM)
            ).alias("odd_flag_rows"),
            F.max(candidate).alias("in_force"),
        )
    )
    count_columns = ["raw_rows", "repeated_rows", "undated_rows", "future_rows"]
    by_record = by_sequence.groupBy(*RECORD_KEY).agg(
        *_build_sum_exprs(*count_columns, "odd_flag_rows"),
        (F.sum("dated_rows") - F.count_distinct(eff_date)).alias("superseded_rows"),
        F.count_if(F.col("dated_rows") > 1).alias("clashes"),
        F.lit(1).alias("records"),
        F.max("in_force")["inside"].cast("int").alias("latest_program_rows"),
    )
    by_person = by_record.groupBy(*PERSON_KEY).agg(
        *_build_sum_exprs(*by_record.drop(*RECORD_KEY).columns)
    )
    return by_person.agg(
        *_build_sum_exprs(*count_columns, "superseded_rows", "clashes"),
        row_count.alias("persons"),
        *_build_sum_exprs("records", "odd_flag_rows", "latest_program_rows"),
        extract_date_col.alias("extract_date"),
        F.lit(extract_date_count).cast("long").alias("pull_dates"),
        F.lit(extract_date_count == 1).alias("passed"),
    )


def misspelt_codes(transactions: DataFrame) -> DataFrame:
    """Count transactions per value that differs from a code only in case or surrounding whitespace.

    Rules match codes exactly, so at least one rule silently skips each of these transactions.
    """

    def check_column(column: str, valid_codes: Sequence[str]) -> Column:
        match_position = F.array_position(
            F.lit([code.lower() for code in valid_codes]), normalize_text(column)
        )
        canonical_code = F.get(F.lit(list(valid_codes)), match_position.cast("int") - 1)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("written_as"),
            F.when(~has_code(column, *valid_codes), canonical_code).alias("stands_for"),
        )

    checks = F.array(
        *(
            check_column(column, valid_codes)
            for column, valid_codes in codes.RULE_CODES.items()
        )
    )
    return (
        transactions.select("txn_id", F.inline(checks))
        .filter(F.isnotnull("stands_for"))
        .groupBy("column_name", "written_as", "stands_for")
        .agg(F.count_distinct("txn_id").alias("transactions"))
    )


def net_changes(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Preview the net effect of merging ``changes`` on each transaction, without writing anything.

    No-op changes are omitted: those that cancel out, match the extract or delete an unknown row.
    """
    fields = [
        name for name in extract.columns if name not in ("txn_id", "data_update_date")
    ]
    values = F.struct(*map(quoted, fields))
    latest_changes = get_latest_per_key(changes, ["txn_id"], ["change_id"]).select(
        "txn_id", F.when(F.col("change_kind") != codes.DELETE, values).alias("new")
    )
    existing_rows = extract.distinct().select("txn_id", values.alias("old"))
    effect_rules = [(F.isnull("old"), "added"), (F.isnull("new"), "removed")]
    is_update = F.isnotnull("old") & F.isnotnull("new")
    return (
        latest_changes.join(existing_rows, "txn_id", "left")
        .filter("NOT old <=> new")
        .select(
            "txn_id",
            F.coalesce("new.person_id", "old.person_id").alias("person_id"),
            first_match(effect_rules, "altered").alias("effect"),
            F.when(is_update, _changed_fields("old.", "new.", fields)).alias(
                "changed_fields"
            ),
        )
    )


def superseded_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions superseded on the same effective date, with the fields that changed."""
    key = [*RECORD_KEY, "eff_date"]
    dated_rows = filter_dated_rows(transactions)
    latest_txn = F.max(F.struct(*PRECEDENCE, *_COMPARED_FIELDS))
    if find_skewed_keys(transactions, RECORD_KEY):
        latest_per_day = dated_rows.groupBy(*key).agg(latest_txn.alias("winner"))
        rows_with_latest = join_transactions(
            select_rule_columns(dated_rows, "position_no"), latest_per_day, key
        )
    else:
        rows_with_latest = dated_rows.withColumn(
            "winner", latest_txn.over(Window.partitionBy(*key))
        )
    return (
        rows_with_latest.filter("txn_id != winner.txn_id")
        .select(
            "txn_id",
            *key,
            F.col("winner.txn_id").alias("winner_txn_id"),
            (F.col("eff_seq") == F.col("winner.eff_seq")).alias("clash"),
            _changed_fields("", "winner.", _COMPARED_FIELDS).alias("changed_fields"),
        )
        .distinct()
    )


def late_entry_report(
    transactions: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag in days from effective date to entry date, by entry year and reason.

    The quantiles are exact, computed from a histogram with one row per distinct lag in each group.
    """
    group_columns = ["entry_year", "reason_descr"]
    histogram = (
        filter_dated_rows(transactions)
        .select(
            "txn_id",
            "reason_descr",
            F.year("entered_on").alias("entry_year"),
            F.datediff("entered_on", "eff_date").alias("lag"),
        )
        .filter(F.isnotnull("lag"))
        .distinct()
        .groupBy(*group_columns, "lag")
        .count()
    )
    group_window = Window.partitionBy(*group_columns)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("lag")),
            "total": F.sum("count").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("lag"))
        )

    return cumulative.groupBy(*group_columns).agg(
        F.sum("count").alias("transactions"),
        F.sum(
            F.when(F.col("lag") > late_after_days, F.col("count")).otherwise(0)
        ).alias("late"),
        percentile(50).alias("median_lag"),
        percentile(90).alias("p90_lag"),
        F.max("lag").alias("max_lag"),
    )


def _build_sum_exprs(*names: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def _changed_fields(
    left_prefix: str, right_prefix: str, fields: Sequence[str]
) -> Column:
    """Return comma-separated names of ``fields`` that differ between two prefixes (null-safe)."""
    changed_names = [
        F.when(
            ~F.equal_null(left_prefix + quoted(name), right_prefix + quoted(name)), name
        )
        for name in fields
    ]
    return F.concat_ws(",", *changed_names)
