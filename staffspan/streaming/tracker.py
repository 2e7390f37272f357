"""Incrementally update the published tracker as offices deliver files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.operators.history import get_latest_per_key
from staffspan.plans.office_files import (
    add_baseline_delivery_columns,
    filter_newer_than_stored,
)
from staffspan.plans.tables import tracker_table
from staffspan.sources import schemas
from staffspan.sources.batches import KeyedTable
from staffspan.sources.deliveries import (
    DELIVERY_ORDER,
    parse_delivered_rows,
    find_rejected_records,
)
from staffspan.sources.workspace import checkpoint
from staffspan.streaming.job import StreamJob


class LiveTracker(StreamJob):
    """Upsert rows by ``pn_id``, keeping each key's last line in the latest file that contains it."""

    feed = "position_files"
    starts_from = ("position_tracker",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/tracker", ["pn_id"])
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["file_id"])

    def load(self, tracker_df: DataFrame) -> None:
        self._store(add_baseline_delivery_columns(tracker_df), 0)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        parsed_df = checkpoint(
            parse_delivered_rows(batch_df, codes.TRACKER_FILE, schemas.TRACKER_SCHEMA)
        )
        self.quarantine.replace(
            find_rejected_records(batch_df, codes.TRACKER_FILE, parsed_df, "pn_id"),
            batch,
        )
        valid_df = parsed_df.filter(F.isnotnull("pn_id"))
        latest_df = get_latest_per_key(
            valid_df, ["pn_id"], [*DELIVERY_ORDER, "line_no"]
        )
        self._store(
            filter_newer_than_stored(
                latest_df, self.table.unmerged(batch - 1), "pn_id"
            ),
            batch,
        )

    def _store(self, df: DataFrame, batch: int) -> None:
        self.table.replace(
            tracker_table(df.select(*schemas.TRACKER_SCHEMA, *DELIVERY_ORDER)), batch
        )
