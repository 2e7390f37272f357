"""Registry of the queries and streaming jobs available to the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffspan.models import queries as models
from staffspan.plans import queries as plans
from staffspan.reports import queries as reports
from staffspan.streaming import change_feed, headcount, live_extract, tracker
from staffspan.streaming import queries as streaming
from staffspan.streaming.job import StreamJob

# Takes a SparkSession and the directory containing the five input tables.
Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, reports, streaming, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

# Keys match the names of the queries that replay stored tables through these jobs.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "stream_land_updates": change_feed.LandedChanges,
    "stream_change_windows": change_feed.ChangeWindows,
    "stream_quick_corrections": change_feed.QuickCorrections,
    "stream_latest_transactions": live_extract.LiveLatestTransactions,
    "stream_position_staffing": live_extract.LivePositionStaffing,
    "stream_term_starts": live_extract.LiveTermStarts,
    "stream_daily_headcount": headcount.LiveDailyHeadcount,
    "stream_tracker_files": tracker.LiveTracker,
}
