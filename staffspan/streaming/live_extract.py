"""Jobs that bootstrap from the extract and update a result incrementally from the change feed."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan.functions.categories import first_match
from staffspan.functions.dates import day
from staffspan.functions.status import is_in_program
from staffspan.operators.history import (
    PERSON_KEY,
    RECORD_KEY,
    extract_date,
    get_rows_as_of,
    select_rule_columns,
)
from staffspan.operators.positions import count_incumbents, join_tracker_lookup
from staffspan.operators.spans import build_calendar
from staffspan.plans.merge import StoredExtract
from staffspan.reports.service import continuous_term_start
from staffspan.session import run_concurrently
from staffspan.settings import Period
from staffspan.sources.batches import BatchLog, KeyedTable
from staffspan.sources.inputs import with_parsed_dates
from staffspan.sources.workspace import stage_to_parquet
from staffspan.streaming.job import StreamJob


class IncrementalExtractJob(StreamJob):
    """Merge each batch into a stored extract and recompute the result for stale keys only.

    The *cutoff* is the latest extract date seen so far. A key is stale if the old or new version of
    a changed transaction belongs to it, or if the cutoff has just reached one of its future-dated
    rows. ``agenda`` indexes those rows by date, so neither check needs a full scan of the extract.
    """

    starts_from = ("hr_transactions",)
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.extract = StoredExtract(spark, f"{folder}/extract", by=self.key)
        self.agenda = BatchLog(
            spark, f"{folder}/agenda", self.key, cluster_by=["eff_date"]
        )
        self.table = KeyedTable(
            spark, f"{folder}/result", self.key, cluster_by=self.key
        )

    @abstractmethod
    def compute(self, transactions_df: DataFrame, cutoff: date) -> DataFrame:
        """Compute the result for the keys in ``transactions_df``, given their full histories."""

    def load(self, extract_df: DataFrame) -> None:
        """Write the extract's rule columns and the initial result if they do not already exist."""
        if self.table.has(0) and self.agenda.has(0):
            return
        cutoff = extract_date(extract_df) or date.min
        self.extract.load(
            select_rule_columns(with_parsed_dates(extract_df), "position_no")
        )
        result_df = self.compute(self.extract.read(0), cutoff)
        self._finish(
            0, cutoff, partial(self.table.replace, result_df, 0, cutoff=cutoff)
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        prev_cutoff = date.fromisoformat(self.table.facts(batch - 1)["cutoff"])
        merge = partial(self.extract.merge, with_parsed_dates(batch_df), batch)
        batch_date, _ = run_concurrently(
            self.spark, [partial(extract_date, batch_df), merge]
        )
        elapsed_period = Period(
            prev_cutoff + timedelta(days=1), max(batch_date or prev_cutoff, prev_cutoff)
        )
        self._finish(
            batch, elapsed_period.end, partial(self._recompute, batch, elapsed_period)
        )

    def _finish(
        self, batch: int, cutoff: date, write_result: Callable[[], None]
    ) -> None:
        """Concurrently write the result, future-dated rows and index for a stored extract batch."""
        log_future_rows = partial(self._note_future_rows, batch, cutoff)
        run_concurrently(
            self.spark,
            [write_result, log_future_rows, partial(self.extract.update_index, batch)],
        )

    def _note_future_rows(self, batch: int, cutoff: date) -> None:
        future_dated_df = self.extract.table.read_batch(batch).filter(
            F.col("eff_date") > day(cutoff)
        )
        self.agenda.append(future_dated_df.select(*self.key, "eff_date"), batch)

    def _recompute(self, batch: int, elapsed_period: Period) -> None:
        stale_keys_df = self.extract.touched(batch - 1, batch).select(*self.key)
        if elapsed_period.start <= elapsed_period.end:
            dates_df = build_calendar(self.spark, elapsed_period).toDF("eff_date")
            stale_keys_df = stale_keys_df.union(
                self.agenda.read(batch - 1, of=dates_df).select(*self.key)
            )
        stale_keys_df = stage_to_parquet(stale_keys_df.distinct())
        result_df = self.compute(
            self._histories(stale_keys_df, batch), elapsed_period.end
        )
        self.table.replace(
            result_df, batch, cleared=stale_keys_df, cutoff=elapsed_period.end
        )

    def _histories(self, stale_keys_df: DataFrame, batch: int) -> DataFrame:
        return self.extract.read(batch, of=stale_keys_df)


class LiveLatestTransactions(IncrementalExtractJob):
    """Maintain each record's effective row as of the cutoff, if that row is in the program."""

    key = RECORD_KEY

    def compute(self, transactions_df: DataFrame, cutoff: date) -> DataFrame:
        return get_rows_as_of(
            select_rule_columns(transactions_df, "position_no"), cutoff
        ).filter(is_in_program())


class LiveTermStarts(IncrementalExtractJob):
    """Maintain term dates for people eligible at the cutoff, with their initial extract start date."""

    key = PERSON_KEY

    def compute(self, transactions_df: DataFrame, cutoff: date) -> DataFrame:
        return continuous_term_start(transactions_df, cutoff)

    def read(self) -> DataFrame:
        baseline_df = self.table.read(0).selectExpr(
            *PERSON_KEY, "start_date AS previous_start_date"
        )
        return self.table.read().join(baseline_df, list(PERSON_KEY), "left")

    def _histories(self, stale_keys_df: DataFrame, batch: int) -> DataFrame:
        """Stage the histories to Parquet, as they are read twice: for eligibility and for service."""
        return stage_to_parquet(
            select_rule_columns(super()._histories(stale_keys_df, batch))
        )


class LivePositionStaffing(StreamJob):
    """Maintain each tracker row's incumbent count as of the cutoff and as of the extract date.

    Each batch counts incumbents among its stale records before and after the change, and adds the
    delta to the tracker rows for those positions. No other incumbents or tracker rows are read.
    """

    starts_from = ("hr_transactions", "position_tracker")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = LiveLatestTransactions(spark, f"{folder}/latest")
        self.table = KeyedTable(
            spark,
            f"{folder}/staffing",
            ["pn_id"],
            spread_by=["pn_id"],
            cluster_by=["position_ref"],
        )

    def load(self, extract_df: DataFrame, tracker_df: DataFrame) -> None:
        """Write the staffing as of the extract date if it does not already exist."""
        self.latest.load(extract_df)
        incumbents_df = count_incumbents(self.latest.table.read(0))
        staffing_df = join_tracker_lookup(tracker_df, incumbents_df).fillna(
            0, ["holders"]
        )
        self._store(staffing_df.withColumn("holders_before", F.col("holders")), 0)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.latest.apply(batch_df, batch)
        stale_keys_df = self.latest.table.changed_keys(batch - 1, batch).distinct()
        before_df, after_df = (
            count_incumbents(self.latest.table.read(n, stale_keys_df))
            for n in (batch - 1, batch)
        )
        deltas_df = stage_to_parquet(
            after_df.union(before_df.withColumn("holders", -F.col("holders")))
            .groupBy("position_text")
            .agg(F.sum("holders").alias("gain"))
            .filter("gain != 0")
        )
        affected_df = self.table.read(
            batch - 1, of=deltas_df.selectExpr("position_text AS position_ref")
        )
        staffing_df = join_tracker_lookup(affected_df, deltas_df, "inner")
        self._store(
            staffing_df.withColumn("holders", F.expr("holders_now + gain")), batch
        )

    def _store(self, staffing_df: DataFrame, batch: int) -> None:
        was_filled = F.col("holders_before") > 0
        is_filled = F.col("holders") > 0
        movement = first_match(
            [(was_filled == is_filled, "unchanged"), (is_filled, "filled")], "vacated"
        )
        result_df = staffing_df.select(
            "pn_id",
            "position_ref",
            "holders_before",
            F.col("holders").alias("holders_now"),
            movement.alias("movement"),
        )
        self.table.replace(result_df, batch)
