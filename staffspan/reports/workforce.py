"""Latest-transactions category reports: current, historical and reconciled with the daily table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffspan.functions.categories import latest_category, tenure
from staffspan.functions.dates import quarter_end
from staffspan.functions.status import is_in_program, is_on_strength, is_substantive
from staffspan.operators.history import (
    PERSON_KEY,
    RECORD_KEY,
    report_day,
    select_rule_columns,
    find_spells,
    build_validity_spans,
)
from staffspan.operators.indicators import label_spans
from staffspan.operators.latest import (
    latest_program_rows,
    program_notices,
    with_latest_category,
)
from staffspan.operators.spans import explode_month_ends
from staffspan.settings import CALENDAR, Period
from staffspan.sources.workspace import stage_to_parquet


def latest_categories(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each record in the program on ``as_of``, with its person-level flags and category."""
    as_of = report_day(transactions, as_of)
    latest_df = latest_program_rows(
        select_rule_columns(transactions, "position_no"), as_of
    )
    return with_latest_category(latest_df, transactions, as_of).select(
        *RECORD_KEY,
        "txn_id",
        "eff_date",
        "appt_type",
        "empl_class",
        "pay_status",
        "position_no",
        "program_sub",
        "sunset",
        "category",
    )


def quarter_end_categories(
    transactions: DataFrame, since: date = CALENDAR.start, as_of: date | None = None
) -> DataFrame:
    """Return point-in-time counts of ``latest_categories`` by category at each quarter end."""
    as_of = report_day(transactions, as_of)
    state_columns = {
        "tenure": tenure(),
        "own_job": is_substantive(),
        "on_strength": is_on_strength(),
    }
    program_spells = find_spells(
        transactions.withColumns(state_columns),
        Period(since, as_of),
        is_in_program(),
        *state_columns,
        noticed_on=quarter_end("eff_date"),
    )
    # Pre-aggregate to at most one row per person, quarter and tenure, regardless of record count.
    tenure_counts = (
        explode_month_ends(program_spells)
        .filter(F.month("month_end") % 3 == 0)
        .groupBy(*PERSON_KEY, F.col("month_end").alias("quarter_end"), "tenure")
        .agg(
            F.count("*").alias("records"),
            F.count_if("on_strength").alias("on_strength"),
            F.bool_or("own_job").alias("own_job"),
        )
    )
    notices = program_notices(transactions, as_of)
    first_notices = notices.groupBy(*PERSON_KEY).agg(
        F.min("eff_date").alias("notified_on")
    )
    category = latest_category(
        F.col("tenure"),
        based_inside=F.bool_or("own_job").over(
            Window.partitionBy(*PERSON_KEY, "quarter_end")
        ),
        had_notice=F.col("notified_on") <= F.col("quarter_end"),
    )
    on_strength_person_id = F.when(F.col("on_strength") > 0, F.col("person_id"))
    return (
        tenure_counts.join(first_notices, list(PERSON_KEY), "left")
        .withColumn("category", category)
        .groupBy("quarter_end", "category")
        .agg(
            F.sum("records").alias("records"),
            F.sum("on_strength").alias("on_strength_records"),
            F.count_distinct(on_strength_person_id).alias("on_strength_persons"),
        )
    )


def category_reconciliation(
    transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compare each latest program row's labels under the latest and daily tables' differing rules."""
    as_of = report_day(transactions, as_of)
    rule = "category_program_substantive"
    current_spans = build_validity_spans(
        select_rule_columns(transactions), Period(as_of, as_of)
    )
    daily_df = stage_to_parquet(
        label_spans(current_spans, transactions, [rule])
        .filter(is_in_program())
        .select(
            *RECORD_KEY,
            "txn_id",
            "appt_type",
            "empl_class",
            F.col(rule).alias("daily_category"),
            (F.col("sunset") == "T").alias("daily_sunset"),
        )
    )
    comparison_df = with_latest_category(daily_df, transactions, as_of).select(
        *RECORD_KEY,
        "txn_id",
        F.col("category").alias("latest_category"),
        "daily_category",
        F.isnotnull("sunset").alias("latest_sunset"),
        "daily_sunset",
    )
    labels_match = F.expr(
        "latest_category = daily_category AND latest_sunset = daily_sunset"
    )
    return comparison_df.withColumn("agrees", labels_match)
