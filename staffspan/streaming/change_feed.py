"""Streaming jobs that ingest and monitor the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.operators.skew import salted_many_to_many_left_join
from staffspan.session import run_concurrently
from staffspan.sources.batches import BATCH, BatchLog, KeyedTable
from staffspan.sources.inputs import with_parsed_dates
from staffspan.streaming.job import StreamJob, add_to_totals, append_unseen

WINDOW_DAYS = 7

# A change is backdated when it takes effect more than this many days before it is made.
BACKDATED_AFTER_DAYS = 60


class LandedChanges(StreamJob):
    """Deduplicates and lands changes, quarantining non-deletes without a valid effective date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchLog(spark, f"{folder}/landed")
        self.quarantine = BatchLog(spark, f"{folder}/quarantine")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        derived_columns = {
            "raw_date": F.col("eff_date"),
            "delay_days": F.datediff("data_update_date", F.to_date("changed_at")),
        }
        changes = with_parsed_dates(df.withColumns(derived_columns))
        is_valid = F.isnotnull("eff_date") | (F.col("change_kind") == codes.DELETE)
        routes = [(self.table, is_valid), (self.quarantine, ~is_valid)]
        jobs = [
            partial(append_unseen, log, changes.filter(condition), batch_id)
            for log, condition in routes
        ]
        run_concurrently(self.spark, jobs)

    def read(self) -> DataFrame:
        landed_df = self.table.read().withColumn("outcome", F.lit("landed"))
        quarantined_df = self.quarantine.read().withColumn(
            "outcome", F.lit("quarantined")
        )
        return landed_df.unionByName(quarantined_df)


class ChangeWindows(StreamJob):
    """Counts changes per region in seven-day sliding windows that start daily at midnight."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = BatchLog(spark, f"{folder}/seen")
        self.table = KeyedTable(spark, f"{folder}/windows", ["window_start"])

    def apply(self, df: DataFrame, batch_id: int) -> None:
        change_date = F.to_date("changed_at")
        changes = with_parsed_dates(df).select(
            "change_id",
            "work_region",
            change_date.alias("made_on"),
            (F.col("change_kind") == codes.DELETE).alias("is_delete"),
            (F.datediff(change_date, "eff_date") > BACKDATED_AFTER_DAYS).alias(
                "is_backdated"
            ),
        )
        window_starts = F.explode(
            F.sequence(F.date_sub("made_on", WINDOW_DAYS - 1), "made_on")
        )
        counts = (
            append_unseen(self.seen, changes, batch_id)
            .groupBy("made_on", "work_region")
            .agg(
                F.count("*").alias("changes"),
                F.count_if("is_delete").alias("deletes"),
                F.count_if("is_backdated").alias("backdated"),
            )
            .withColumn("window_start", window_starts)
            .drop("made_on")
        )
        add_to_totals(self.table, counts, ["window_start", "work_region"], batch_id)


class QuickCorrections(StreamJob):
    """Joins each insert to later changes to the same transaction within 24 hours.

    A pair is emitted in the first batch in which both sides are available, in either arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = BatchLog(spark, f"{folder}/seen")
        self.table = BatchLog(spark, f"{folder}/corrections")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        changes = with_parsed_dates(df).select(
            "change_id",
            "txn_id",
            "change_kind",
            "changed_at",
            "eff_date",
            F.to_date("changed_at").alias("made_on"),
        )
        new_changes = append_unseen(self.seen, changes, batch_id)
        start_date, end_date = new_changes.agg(
            F.min("made_on") - 1, F.max("made_on") + 1
        ).first()
        seen_changes = self.seen.scan(batch_id)
        pairs = _join_inserts_within_24_hours(
            seen_changes.filter(F.col("made_on").between(start_date, end_date))
        )
        new_pairs = pairs.filter(
            F.greatest(BATCH, f"entry.{BATCH}") == batch_id
        ).select(
            F.col("entry.change_id").alias("insert_change_id"),
            "change_id",
            "txn_id",
            "change_kind",
            F.col("elapsed").cast("long").alias("seconds_later"),
            (~F.col("eff_date").eqNullSafe(F.col("entry.eff_date"))).alias(
                "date_moved"
            ),
        )
        self.table.append(new_pairs, batch_id)


def _join_inserts_within_24_hours(changes: DataFrame) -> DataFrame:
    """Join each non-insert change to its transaction's inserts from the preceding 24 hours.

    Adds the insert as ``entry`` and the time since it as ``elapsed``. The join key includes the
    correction date, so even for a hot key a change is compared with at most two days of inserts.
    """
    is_insert = F.col("change_kind") == codes.INSERT
    inserts = changes.filter(is_insert).select(
        "txn_id",
        F.explode(F.array("made_on", F.date_add("made_on", 1))).alias("made_on"),
        F.struct("change_id", "changed_at", "eff_date", BATCH).alias("entry"),
    )
    candidates = salted_many_to_many_left_join(
        changes.filter(~is_insert),
        inserts,
        ["txn_id", "made_on"],
        left_spread_by=["change_id"],
        right_spread_by=["entry"],
    )
    return (
        candidates.withColumn(
            "elapsed", F.col("changed_at") - F.col("entry.changed_at")
        )
        .filter("change_id > entry.change_id")
        .filter("elapsed BETWEEN INTERVAL 0 HOURS AND INTERVAL 24 HOURS")
    )
