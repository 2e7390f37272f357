"""Position incumbency operators and tracker joins on position number."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.functions.positions import (
    classification,
    full_address,
    transaction_position_number,
    extract_position_number,
)
from staffspan.functions.status import is_active, is_serving, is_substantive
from staffspan.functions.text import empty_as_null
from staffspan.operators.history import get_rows_as_of, find_spells
from staffspan.operators.skew import salted_join, salted_many_to_many_left_join
from staffspan.operators.spans import merge_overlapping_spans
from staffspan.settings import COUNTRY, Period
from staffspan.sources.schemas import quoted

POSITION_KEY = ("position_text",)


def blanks_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with nulls in an all-string DataFrame, as the CSV reader does."""
    return df.select(*(empty_as_null(quoted(name)).alias(name) for name in df.columns))


def enrich_positions(position_list: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Replace the position code with its number, and add the full address and classification."""
    derived_columns = {
        "position_text": extract_position_number(),
        "location_full_address": full_address(country),
        "classification": classification(),
    }
    return position_list.withColumns(derived_columns).drop("position_code")


def count_incumbents(effective_df: DataFrame) -> DataFrame:
    """Count the serving incumbents per position number among the effective rows."""
    return (
        effective_df.filter(is_serving() & F.isnotnull("position_no"))
        .groupBy(transaction_position_number().alias("position_text"))
        .agg(
            F.count("*").alias("holders"),
            F.count_if(is_active()).alias("active_holders"),
            F.count_if(is_substantive()).alias("substantive_holders"),
        )
    )


def count_incumbents_as_of(transactions: DataFrame, as_of: date) -> DataFrame:
    return count_incumbents(get_rows_as_of(transactions, as_of))


def find_staffed_runs(transactions: DataFrame, period: Period) -> DataFrame:
    """Return the maximal spans in which each position number has a serving incumbent."""
    serving_spells = find_spells(
        transactions, period, is_serving() & F.isnotnull("position_no"), "position_no"
    )
    return merge_overlapping_spans(
        serving_spells.withColumn("position_text", transaction_position_number()),
        POSITION_KEY,
    )


def join_tracker_lookup(
    tracker: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the tracker to a lookup table with a bounded number of rows per position number."""
    keyed_tracker = tracker.withColumn("position_text", F.col("position_ref"))
    return salted_join(keyed_tracker, lookup_df, POSITION_KEY, how, spread_by=["pn_id"])


def expand_tracker_rows(
    tracker: DataFrame,
    detail_df: DataFrame,
    spread_by: Sequence[str],
    tracker_columns: Sequence[str] = (),
) -> DataFrame:
    """Left join each tracker ``pn_id`` to all rows of ``detail_df`` with its position number.

    Only ``pn_id`` and ``tracker_columns`` are selected from the tracker, so its other columns
    cannot collide with those of ``detail_df``. Unmatched rows have a null position number.
    """
    return salted_many_to_many_left_join(
        tracker.select(
            "pn_id", *tracker_columns, F.col("position_ref").alias("_number")
        ),
        detail_df.withColumn("_number", F.col("position_text")),
        ["_number"],
        left_spread_by=["pn_id"],
        right_spread_by=spread_by,
    ).drop("_number")
