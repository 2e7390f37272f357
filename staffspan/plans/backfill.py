"""Resumable backfill of the daily table by month, for loads too long to restart from scratch."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.dates import day
from staffspan.operators.history import PERSON_KEY, ExtractProfile, profile_extract
from staffspan.operators.spans import clip_spans, explode_days
from staffspan.plans.layout import GROUP, MONTH, DailyLayout
from staffspan.plans.tables import daily_rows, daily_spans, flagged_spans
from staffspan.session import run_concurrently
from staffspan.settings import CALENDAR, Period, month_end
from staffspan.sources.day_files import DayRows
from staffspan.sources.folders import (
    IncompleteTableError,
    CommittedWrite,
    overwrite_folder,
    get_committed_write,
)
from staffspan.sources.schemas import quoted
from staffspan.sources.workspace import stage_to_parquet

_MAX_CONCURRENT_MONTHS = 8


class ExtractMismatchError(ValueError):
    """Raised when a backfill is resumed with a different extract than it started with."""


class MonthlyDailyTable:
    """The daily table partitioned by ``month_start``, with each partition committed independently.

    Spans are first staged by year, which takes far less storage than a copy per month. Each
    month's job reads only its year's spans, and neither shuffles nor sorts its daily rows.
    """

    def __init__(self, spark: SparkSession, folder: str, calendar: Period = CALENDAR):
        self.spark = spark
        self.folder = folder
        self.calendar = calendar

    def missing_months(self) -> list[date]:
        return [month for month, commit in self._written().items() if commit is None]

    def resume(self, transactions: DataFrame) -> list[date]:
        """Write the months that are not yet committed, and return them.

        Raises ``ExtractMismatchError`` if a committed month has a different extract date.
        """
        if months := self.missing_months():
            profile = profile_extract(transactions)
            extract_dates = {
                commit.facts["extract_date"]
                for commit in self._written().values()
                if commit
            }
            if mismatched_dates := extract_dates - {str(profile.extract_date)}:
                raise ExtractMismatchError(
                    f"{self.folder} has months from the pull of {min(mismatched_dates)}, not of "
                    f"{profile.extract_date}; replace those months, or load into a new folder"
                )
            self._write(transactions, months, profile)
        return months

    def write_months(self, transactions: DataFrame, months: Sequence[date]) -> None:
        """Write or overwrite only the partitions for ``months``, given as month start dates."""
        if invalid_months := set(months) - set(self.calendar.months()):
            raise ValueError(
                f"not first days of the calendar's months: {sorted(invalid_months)}"
            )
        if months:
            self._write(transactions, months, profile_extract(transactions))

    def read(self) -> DataFrame:
        """Read all partitions. Raises ``IncompleteTableError`` if any month is missing."""
        commits = self._written()
        if missing := [month for month, commit in commits.items() if commit is None]:
            raise IncompleteTableError(
                f"{len(missing)} months are missing, the first is {missing[0]}"
            )
        reader = self.spark.read.schema(commits[max(commits)].schema).option(
            "basePath", self.folder
        )
        return reader.parquet(*map(self._path, commits))

    def monthly_counts(self) -> DataFrame:
        """Count rows, distinct persons and sunset-term rows per month for load reconciliation."""
        is_sunset_term = F.col("category_current_status") == codes.SUNSET_TERM
        return (
            self.read()
            .groupBy("month_start")
            .agg(
                F.count("*").alias("day_rows"),
                F.count_distinct(*PERSON_KEY).alias("persons"),
                F.count_if(is_sunset_term).alias("sunset_term_rows"),
            )
        )

    def _write(
        self, transactions: DataFrame, months: Sequence[date], profile: ExtractProfile
    ) -> None:
        period = Period(
            max(min(months), self.calendar.start),
            min(month_end(max(months)), self.calendar.end),
        )
        layout = DailyLayout.for_records(period, profile.records)
        spans_by_year = layout.deal_by_year(
            daily_spans(transactions, period, profile)
        ).drop(GROUP, MONTH)
        spans_by_year = spans_by_year.withColumn("_year", F.year("first_day"))
        staged_df = stage_to_parquet(
            spans_by_year.filter(F.col("_year").isin({m.year for m in months})),
            ["_year"],
        )
        columns = list(map(quoted, daily_rows(staged_df).drop("_year").columns))
        flagged_df = flagged_spans(staged_df)

        def write_month(month: date) -> None:
            year_spans = flagged_df.filter(f"_year = {month.year}").drop("_year")
            month_spans = clip_spans(year_spans, day(month), day(month_end(month)))
            day_rows = DayRows(
                explode_days(month_spans).selectExpr(*columns),
                month_spans,
                layout.most_rows(),
            )
            overwrite_folder(
                day_rows, self._path(month), {"extract_date": str(profile.extract_date)}
            )

        jobs = [partial(write_month, month) for month in sorted(set(months))]
        run_concurrently(self.spark, jobs, _MAX_CONCURRENT_MONTHS)

    def _written(self) -> dict[date, CommittedWrite | None]:
        return {
            month: get_committed_write(self.spark, self._path(month))
            for month in self.calendar.months()
        }

    def _path(self, month: date) -> str:
        return f"{self.folder}/month_start={month.isoformat()}"
