"""Ingestion of the tracker and position files delivered by offices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.positions import creation_status
from staffspan.operators.history import get_latest_per_key
from staffspan.operators.positions import blanks_as_null
from staffspan.operators.running import with_preceding
from staffspan.operators.skew import find_skewed_keys
from staffspan.session import run_concurrently
from staffspan.sources import schemas
from staffspan.sources.batches import KeyedTable
from staffspan.sources.deliveries import (
    DELIVERY_ORDER,
    find_files_with_header_collisions,
    parse_delivered_rows,
    find_rejected_records,
)
from staffspan.sources.warehouse import Warehouse
from staffspan.sources.workspace import checkpoint, stage_to_parquet

DELIVERED_TRACKER_TABLE = "delivered_tracker_rows"
DELIVERED_TRACKER_QUARANTINE_TABLE = "delivered_tracker_quarantine"

# Primary key of the tracker.
_TRACKER_KEY = ("pn_id",)


def load_tracker_files(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Publish all tracker files as one table, and quarantine files with header collisions."""
    parsed_df = parse_delivered_rows(
        deliveries, codes.TRACKER_FILE, schemas.TRACKER_SCHEMA
    )
    outputs = {
        DELIVERED_TRACKER_TABLE: parsed_df.select("file_id", *schemas.TRACKER_SCHEMA),
        DELIVERED_TRACKER_QUARANTINE_TABLE: find_files_with_header_collisions(
            deliveries, codes.TRACKER_FILE
        ),
    }
    jobs = [
        partial(warehouse.publish, table_name, df) for table_name, df in outputs.items()
    ]
    loaded_df, _ = run_concurrently(warehouse.spark, jobs)
    return loaded_df


def add_baseline_delivery_columns(df: DataFrame) -> DataFrame:
    """Convert blanks to nulls and add null delivery columns, so any delivery supersedes the rows."""
    null_delivery_columns = {
        name: F.lit(None).cast(schemas.DELIVERIES_SCHEMA[name])
        for name in DELIVERY_ORDER
    }
    return blanks_as_null(df).withColumns(null_delivery_columns)


def filter_newer_than_stored(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Keep the incoming rows (one per ``key``) delivered after all stored rows with that key."""
    delivery = F.struct(*DELIVERY_ORDER)
    latest_stored_df = (
        stored_df.filter(F.isnotnull("file_id"))
        .groupBy(key)
        .agg(F.max(delivery).alias("held"))
    )
    joined_df = incoming_df.join(latest_stored_df, key, "left")
    return joined_df.filter(F.isnull("held") | (delivery > F.col("held"))).drop("held")


class StoredPositionList:
    """The persisted position list. All rows for a code come from the latest file containing it."""

    _KEY = "position_code"

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/rows", [self._KEY], list(schemas.POSITION_LIST_SCHEMA)
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["file_id"], ["line"]
        )

    def load(self, position_list: DataFrame) -> None:
        """Store the deduplicated position list as the initial load, unless already loaded."""
        baseline_df = add_baseline_delivery_columns(
            position_list.select(*schemas.POSITION_LIST_SCHEMA)
        )
        missing_key_df = baseline_df.filter(F.isnull(self._KEY)).select(
            "file_id",
            F.lit(f"missing_{self._KEY}").alias("reason"),
            F.lit(None).cast("array<string>").alias("raw_names"),
            F.lit(None).cast("int").alias("line_no"),
            F.to_csv(F.struct(*schemas.POSITION_LIST_SCHEMA)).alias("line"),
        )
        self.quarantine.replace(missing_key_df, 0)
        self.table.replace(baseline_df.filter(F.isnotnull(self._KEY)).distinct(), 0)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert the position files in ``deliveries``. Idempotent and order-independent."""
        parsed_df = checkpoint(
            parse_delivered_rows(
                deliveries, codes.POSITIONS_FILE, schemas.POSITION_LIST_SCHEMA
            )
        )
        rejected_df = find_rejected_records(
            deliveries, codes.POSITIONS_FILE, parsed_df, self._KEY
        )
        self.quarantine.replace(rejected_df, self.quarantine.next_batch())

        valid_df = parsed_df.filter(F.isnotnull(self._KEY)).select(
            *schemas.POSITION_LIST_SCHEMA, *DELIVERY_ORDER
        )
        latest_df = get_latest_per_key(valid_df, [self._KEY], DELIVERY_ORDER)
        newer_df = filter_newer_than_stored(latest_df, self.table.unmerged(), self._KEY)
        upserts_df = valid_df.join(
            newer_df, [self._KEY, "file_id"], "left_semi"
        ).select(*valid_df.columns)
        self.table.replace(upserts_df.distinct(), self.table.next_batch())

    def read(self) -> DataFrame:
        return self.table.read().select(*schemas.POSITION_LIST_SCHEMA, "file_id")


class TrackerNumberHistory:
    """SCD Type 2 history of each tracker row's position number, built from the delivered files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.mentions = KeyedTable(
            spark, f"{folder}/mentions", ["file_id"], ["file_id"]
        )
        self.history = KeyedTable(spark, f"{folder}/history", ["pn_id"], ["version_no"])

    def load(self, deliveries: DataFrame) -> None:
        """Ingest the tracker files in ``deliveries``. Idempotent and order-independent.

        A late-arriving file can fall between two versions, so each affected history is rebuilt.
        """
        parsed_df = parse_delivered_rows(
            deliveries, codes.TRACKER_FILE, ["pn_id", "position_ref"]
        )
        new_observations = checkpoint(
            get_latest_per_key(
                parsed_df.filter(F.isnotnull("pn_id")),
                ["pn_id", "file_id"],
                ["line_no"],
            ).select("pn_id", "position_ref", *DELIVERY_ORDER)
        )
        self.mentions.replace(new_observations, self.mentions.next_batch())
        affected_keys = new_observations.select("pn_id").distinct()
        observations = self.mentions.read(of=affected_keys)
        self.history.replace(
            build_position_number_versions(stage_to_parquet(observations)),
            self.history.next_batch(),
        )

    def read(self) -> DataFrame:
        return self.history.read()


def build_position_number_versions(observations: DataFrame) -> DataFrame:
    """Build one version per position number change from per-file observations of each ``pn_id``."""
    observation = F.struct(*DELIVERY_ORDER, "position_ref")
    small_groups = not find_skewed_keys(observations, _TRACKER_KEY)
    add_running_aggs = partial(
        with_preceding, by=_TRACKER_KEY, order=DELIVERY_ORDER, small_groups=small_groups
    )
    with_previous_df = add_running_aggs(observations, maxima={"before": observation})
    changes = with_previous_df.filter(
        "before IS NULL OR NOT before.position_ref <=> position_ref"
    )
    numbered_changes = add_running_aggs(changes, counts={"earlier": F.lit(True)})
    versions = numbered_changes.withColumn(
        "version_no", (F.col("earlier") + 1).cast("int")
    )
    version_end_times = versions.select(
        "pn_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("delivered_at").alias("valid_to"),
    )
    return versions.join(version_end_times, ["pn_id", "version_no"], "left").select(
        "pn_id",
        "version_no",
        "position_ref",
        creation_status().alias("position_created"),
        "file_id",
        F.col("delivered_at").alias("valid_from"),
        "valid_to",
    )
