"""Queries that run each streaming job to completion over a replay of the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from staffspan.operators.history import RECORD_KEY
from staffspan.sources.inputs import load_table
from staffspan.sources.schemas import TABLE_SCHEMAS
from staffspan.sources.workspace import make_temp_path
from staffspan.streaming.change_feed import (
    ChangeWindows,
    LandedChanges,
    QuickCorrections,
)
from staffspan.streaming.feeds import replay_as_stream
from staffspan.streaming.headcount import LiveDailyHeadcount
from staffspan.streaming.job import StreamJob
from staffspan.streaming.live_extract import (
    LiveLatestTransactions,
    LivePositionStaffing,
    LiveTermStarts,
)
from staffspan.streaming.tracker import LiveTracker


def stream_land_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each change exactly once and quarantine invalid ones.

    Returns one row per change, with its outcome and extraction delay in days. Downstream jobs then
    do not need to handle redelivery.
    """
    return _run_replay_job(LandedChanges, spark, data_dir).select(
        "change_id",
        "change_kind",
        "changed_at",
        "txn_id",
        "person_id",
        "eff_date",
        "outcome",
        "delay_days",
    )


def stream_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, deletes and backdated entries per region over a sliding seven-day window.

    Returns one row per window start date and region. A spike in deletes or backdated entries warns
    that published figures are about to change.
    """
    return _run_replay_job(ChangeWindows, spark, data_dir)


def stream_quick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new transactions that were corrected or deleted within a day.

    Returns one row per insert/correction pair. These surface data entry errors early enough to
    follow up with whoever made them.
    """
    return _run_replay_job(QuickCorrections, spark, data_dir)


def stream_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get each record's latest program transaction after applying the change feed.

    Returns one row per record, kept current between full extracts. Deleting a record's latest row
    restores the previous one.
    """
    return _run_replay_job(LiveLatestTransactions, spark, data_dir).select(
        *RECORD_KEY,
        "txn_id",
        "eff_date",
        "appt_type",
        "empl_class",
        "pay_status",
        "position_no"
    )


def stream_position_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tracker positions have been filled or vacated since the extract.

    Returns one row per tracker row, with its initial and current incumbent counts, so that nobody
    recruits for a position that was just filled.
    """
    return _run_replay_job(LivePositionStaffing, spark, data_dir).drop("position_ref")


def stream_term_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term employees' continuous service dates after applying the change feed.

    Returns one row per person, including their start date from the initial extract. A single
    backdated correction can add or remove years of service.
    """
    return _run_replay_job(LiveTermStarts, spark, data_dir)


def stream_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily headcount by region incrementally as transactions arrive.

    Returns one row per day and region. A late-arriving row corrects the past days it covers.
    """
    return _run_replay_job(LiveDailyHeadcount, spark, data_dir)


def stream_tracker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every delivered file into the tracker.

    Returns one row per ``pn_id``, from the latest file that contains it. Offices see their changes
    without waiting for a full refresh.
    """
    return _run_replay_job(LiveTracker, spark, data_dir).drop("delivered_at")


def _run_replay_job(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_type(spark, make_temp_path(spark, "stream"))
    job.load_from(data_dir)
    feed_df = load_table(spark, data_dir, job.feed)
    return job.catch_up(
        replay_as_stream(
            feed_df, TABLE_SCHEMAS[job.feed], make_temp_path(spark, "feed")
        )
    )
