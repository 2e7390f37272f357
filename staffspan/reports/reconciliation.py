"""Reconciliation of position numbers across the tracker, the position list and the extract."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.functions.categories import first_match
from staffspan.functions.positions import (
    transaction_position_number,
    normalize_position_number,
    extract_position_number,
)
from staffspan.functions.status import is_serving
from staffspan.operators.history import RECORD_KEY, report_day, get_rows_as_of
from staffspan.operators.positions import POSITION_KEY
from staffspan.operators.skew import find_skewed_keys, salted_join
from staffspan.sources.schemas import quoted


def untracked_program_staff(
    transactions: DataFrame, tracker: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find serving records with no tracker match, which the latest-transactions table drops."""
    ref_variants = F.posexplode(
        F.array("position_ref", normalize_position_number("position_ref"))
    )
    is_raw_ref = F.col("spelling") == 0
    tracker_lookup = (
        tracker.select("pn_id", ref_variants.alias("spelling", "position_text"))
        .groupBy(*POSITION_KEY)
        .agg(
            F.bool_or(is_raw_ref).alias("is_tracked"),
            F.min(F.when(~is_raw_ref, F.col("pn_id"))).alias("near_pn_id"),
        )
    )
    keyed_transactions = transactions.withColumn(
        "position_text", transaction_position_number()
    )
    staff = get_rows_as_of(keyed_transactions, report_day(transactions, as_of)).filter(
        is_serving()
    )
    cause_rules = [
        (F.isnull("position_no"), "no_position"),
        (F.isnotnull("near_pn_id"), "mistyped"),
    ]
    skewed_keys = find_skewed_keys(keyed_transactions, POSITION_KEY)
    return (
        salted_join(
            staff,
            tracker_lookup,
            POSITION_KEY,
            "left",
            spread_by=["txn_id"],
            heavy=skewed_keys,
        )
        .filter(~F.col("is_tracked").eqNullSafe(True))
        .select(*RECORD_KEY, "txn_id", "position_no", "near_pn_id")
        .withColumn("cause", first_match(cause_rules, "not_tracked"))
    )


def position_source_reconciliation(
    tracker: DataFrame, position_list: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count rows per position number in each source, and flag numbers that cause join fan-out."""
    tracker_counts = tracker.select(
        F.col("position_ref").alias("position_text"), F.lit(1).alias("tracker_rows")
    )
    list_counts = (
        position_list.groupBy(*map(quoted, position_list.columns))
        .agg(F.count("*").alias("list_rows"), F.lit(1).alias("list_versions"))
        .select(
            extract_position_number().alias("position_text"),
            "list_rows",
            "list_versions",
        )
    )
    transaction_counts = (
        transactions.select("txn_id", "position_no")
        .distinct()
        .select(
            transaction_position_number().alias("position_text"),
            F.lit(1).alias("transactions"),
        )
    )
    count_columns = ["tracker_rows", "list_rows", "list_versions", "transactions"]
    flags = {
        "in_all": F.least("tracker_rows", "list_rows", "transactions") > 0,
        "multiplies": F.col("tracker_rows").cast("double") * F.col("list_rows") > 1,
    }
    return (
        tracker_counts.unionByName(list_counts, allowMissingColumns=True)
        .unionByName(transaction_counts, allowMissingColumns=True)
        .filter(F.col("position_text") != "")
        .groupBy(*POSITION_KEY)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumns(flags)
    )
