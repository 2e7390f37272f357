"""Entry points that run each batch job with default parameters on the tables in ``data_dir``.

Each run writes to a new catalog database or folder in the shared workspace to isolate it from
other runs, and returns its output. The position tables are exported as CSV first, which is how the
jobs receive them in production.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan.functions.categories import DAILY_CATEGORIES
from staffspan.operators import beliefs
from staffspan.operators.history import RECORD_KEY
from staffspan.plans import exports, ingest, office_files
from staffspan.plans.backfill import MonthlyDailyTable
from staffspan.session import releasing_shuffles
from staffspan.sources.deliveries import parse_header_names
from staffspan.sources.inputs import (
    load_changes,
    load_deliveries,
    load_extract,
    load_position_list,
    load_tracker,
    load_transactions,
    read_position_sheet,
    read_raw,
    read_tracker_sheet,
    with_parsed_dates,
)
from staffspan.sources.workspace import make_temp_path, stage_to_parquet

# The output tables also include the extract's other columns.
_TRANSACTION_COLUMNS = (
    "eff_date",
    "eff_seq",
    "in_program",
    "reason_descr",
    "appt_type",
    "empl_class",
    "pay_status",
)
_LABELLED_COLUMNS = (
    "txn_id",
    *_TRANSACTION_COLUMNS,
    "position_no",
    "next_eff_date",
    "sunset",
    "substantive_old",
    "substantive",
    "secondment",
    "substantive_indicator",
    "substantive_old_indicator",
    "secondment_indicator",
    *DAILY_CATEGORIES,
)


def resume_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily table by month and return monthly counts.

    Intended for initial loads that take too long to rerun after a failure. Returns one row per
    month with counts of daily rows, persons and sunset-term rows, computed from the written output.
    """
    table = MonthlyDailyTable(spark, make_temp_path(spark, "daily-by-month"))
    with releasing_shuffles(spark):
        table.resume(load_transactions(spark, data_dir))
    return table.monthly_counts()


def clean_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized header names of the delivered files, flagging collisions.

    Returns one row per file and header field. Useful for diagnosing why a file was rejected or a
    column is empty.
    """
    return parse_header_names(load_deliveries(spark, data_dir))


def merge_position_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the position list, and upsert the delivered position files into it.

    All rows for a position code come from the latest file containing it, so offices only need to
    send the positions they changed.
    """
    positions_table = office_files.StoredPositionList(
        spark, make_temp_path(spark, "position-list")
    )
    positions_table.load(load_position_list(spark, data_dir))
    positions_table.merge(load_deliveries(spark, data_dir))
    return positions_table.read()


def tracker_number_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each tracker row's position number history from the delivered files.

    Returns one row per version with its validity interval. The tracker itself is overwritten, so
    this is the only record of when a planned position was created.
    """
    history = office_files.TrackerNumberHistory(
        spark, make_temp_path(spark, "number-history")
    )
    history.load(load_deliveries(spark, data_dir))
    return history.read()


def record_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each record's history as one JSON document.

    Each document lists the dates on which position, class or pay status changed, so a report viewer
    can show a whole career with one lookup.
    """
    transactions = load_transactions(spark, data_dir)
    return exports.export_timelines(transactions, make_temp_path(spark, "timelines"))
