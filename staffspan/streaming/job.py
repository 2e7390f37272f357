"""Base class and helpers for streaming jobs with idempotent, numbered micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffspan.sources.batches import BatchLog, KeyedTable
from staffspan.sources.files import read_metadata
from staffspan.sources.inputs import load_table
from staffspan.sources.workspace import checkpoint


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint offsets under one ``folder``.

    After a restart, Spark replays the unfinished batch with the same batch ID. Tables skip IDs
    they have already committed, and a batch reads state only from earlier batches, so every row
    is applied exactly once.
    """

    # Names of the streamed input table and of the tables passed to ``load``.
    feed = "hr_updates"
    starts_from: Sequence[str] = ()

    table: BatchLog

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def load(self, *tables: DataFrame) -> None:
        """Write the job's initial state if it does not already exist."""

    def load_from(self, data_dir: str) -> None:
        """Call ``load`` with the input tables read from ``data_dir``."""
        self.load(
            *(load_table(self.spark, data_dir, name) for name in self.starts_from)
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch. IDs start at 1; batch 0 holds a table's initial state."""

    def read(self) -> DataFrame:
        """Return the job's result as of the latest committed batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or ``availableNow`` if unset."""
        checkpoint_dir = f"{self.folder}/offsets"
        if self.table.has(1) and not read_metadata(
            self.spark, f"{checkpoint_dir}/metadata"
        ):
            raise RuntimeError(
                f"{checkpoint_dir} is gone, so new batches would be taken for repeats"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


def append_unseen(log: BatchLog, changes: DataFrame, batch: int) -> DataFrame:
    """Deduplicate ``changes``, then append and return those whose ``change_id`` is not yet logged.

    IDs increase over time, so Parquet min/max statistics skip all but the most recent log data.
    """
    new_changes_df = changes.distinct()
    if log.batches(batch - 1):
        min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
        existing_df = log.read(batch - 1).filter(
            F.col("change_id").between(min_id, max_id)
        )
        new_changes_df = new_changes_df.join(existing_df, "change_id", "left_anti")
    log.append(new_changes_df, batch)
    return log.read_batch(batch)


def add_to_totals(
    table: KeyedTable, deltas_df: DataFrame, group_cols: Sequence[str], batch: int
) -> None:
    """Add the measure columns of ``deltas_df`` to the stored totals, grouped by ``group_cols``.

    ``group_cols`` must include the table's key. Groups whose totals are all zero are deleted.
    """
    measure_cols = [name for name in deltas_df.columns if name not in group_cols]
    partials_df = checkpoint(deltas_df)
    affected_keys_df = partials_df.select(*table.key).distinct()
    if table.batches(batch - 1):
        partials_df = partials_df.unionByName(
            table.read(batch - 1, of=affected_keys_df)
        )
    totals_df = partials_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    nonzero_df = totals_df.filter(" OR ".join(f"{name} != 0" for name in measure_cols))
    table.replace(nonzero_df, batch, cleared=affected_keys_df)
