"""Incrementally maintain the daily headcount from transactions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan.functions.status import is_active, is_serving
from staffspan.operators.history import (
    PRECEDENCE,
    RECORD_KEY,
    TRANSACTION_KEY,
    filter_dated_rows,
    find_spells,
)
from staffspan.operators.spans import explode_days, sum_overlapping_spans
from staffspan.settings import CALENDAR, Period
from staffspan.sources.batches import BATCH, BatchLog, KeyedTable
from staffspan.sources.inputs import with_parsed_dates
from staffspan.sources.workspace import stage_to_parquet
from staffspan.streaming.job import StreamJob, add_to_totals


class LiveDailyHeadcount(StreamJob):
    """Count serving and active records per day and region.

    Each batch retracts the previous contribution of its records and adds their current one, so
    a backdated row corrects only the days it affects. Ingested rows are clustered by record key,
    so a small batch reads little beyond the histories of its own records.
    """

    feed = "hr_transactions"

    def __init__(self, spark: SparkSession, folder: str, calendar: Period = CALENDAR):
        super().__init__(spark, folder)
        self.calendar = calendar
        self.arrived = BatchLog(
            spark, f"{folder}/transactions", TRANSACTION_KEY, cluster_by=RECORD_KEY
        )
        self.table = KeyedTable(spark, f"{folder}/headcount", ["calendar_date"])

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        state_cols = [
            is_serving().alias("serves"),
            is_active().alias("active"),
            "work_region",
        ]
        transactions_df = filter_dated_rows(
            with_parsed_dates(batch_df), self.calendar.end
        )
        self.arrived.append(
            transactions_df.select(*RECORD_KEY, *PRECEDENCE, *state_cols).distinct(),
            batch,
        )

        affected_keys_df = self.arrived.read_batch(batch).select(*RECORD_KEY).distinct()
        history_df = stage_to_parquet(self.arrived.scan(batch, of=affected_keys_df))
        added_df = self._serving(history_df).withColumn("sign", F.lit(1))
        retracted_df = self._serving(
            history_df.filter(F.col(BATCH) < batch)
        ).withColumn("sign", F.lit(-1))
        weights = {
            "records": F.col("sign"),
            "active_records": F.expr("sign * int(active)"),
        }
        span_deltas_df = sum_overlapping_spans(
            added_df.union(retracted_df), ["work_region"], **weights
        )
        daily_deltas_df = explode_days(
            span_deltas_df.filter("records != 0 OR active_records != 0")
        )
        add_to_totals(
            self.table, daily_deltas_df, ["calendar_date", "work_region"], batch
        )

    def _serving(self, history_df: DataFrame) -> DataFrame:
        return find_spells(
            history_df, self.calendar, F.col("serves"), "work_region", "active"
        )
