"""Input readers with schema validation.

The ``read_`` functions take the location of a single input. The ``load_`` functions take a folder
that contains all five input tables as ``<name>.parquet``.

Throughout the library, an *extract* has ``eff_date`` as a raw string, while *transactions* have it
parsed as a date (null if invalid). Both may contain duplicate rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan.functions.dates import parse_date
from staffspan.sources import schemas
from staffspan.sources.csv_sheets import read_sheet
from staffspan.sources.schemas import conform_to_schema

SourceNames = Mapping[str, str] | None


def with_parsed_dates(extract: DataFrame) -> DataFrame:
    """Convert an extract to transactions by parsing ``eff_date``."""
    return extract.withColumn("eff_date", parse_date("eff_date"))


def read_raw(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet path, or a catalog table if ``source`` has no slash, without validation."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def read_extract(
    spark: SparkSession,
    source: str,
    source_names: SourceNames = None,
    hash_ids: bool = False,
) -> DataFrame:
    """Read and validate the extract from a Parquet path or catalog table (see ``read_raw``).

    With ``hash_ids``, a source without transaction IDs gets a row hash as its ``txn_id``, which
    breaks same-day ties deterministically. A change log cannot reference these IDs, so the jobs
    that merge changes do not support this option.
    """
    optional_columns = [
        *schemas.EXTRACT_OPTIONAL_COLUMNS,
        *(["txn_id"] if hash_ids else []),
    ]
    extract = conform_to_schema(
        read_raw(spark, source), schemas.EXTRACT_SCHEMA, optional_columns, source_names
    )
    if "txn_id" in extract.columns:
        return extract
    return extract.withColumn("txn_id", F.xxhash64(F.to_json(F.struct("*"))))


def read_changes(
    spark: SparkSession, path: str, source_names: SourceNames = None
) -> DataFrame:
    """Read the source's change log from Parquet."""
    return conform_to_schema(
        spark.read.parquet(path),
        schemas.CHANGES_SCHEMA,
        schemas.EXTRACT_OPTIONAL_COLUMNS,
        source_names,
    )


def read_tracker_sheet(
    spark: SparkSession,
    path: str,
    source_names: SourceNames = None,
    multiline: bool = True,
) -> DataFrame:
    """Read the position tracker from CSV."""
    raw_df = read_sheet(spark, path, multiline)
    return conform_to_schema(
        raw_df, schemas.TRACKER_SCHEMA, schemas.TRACKER_OPTIONAL_COLUMNS, source_names
    )


def read_position_sheet(
    spark: SparkSession,
    path: str,
    source_names: SourceNames = None,
    multiline: bool = True,
) -> DataFrame:
    """Read the position list from CSV."""
    raw_df = read_sheet(spark, path, multiline)
    return conform_to_schema(
        raw_df,
        schemas.POSITION_LIST_SCHEMA,
        schemas.POSITION_LIST_OPTIONAL_COLUMNS,
        source_names,
    )


def load_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, f"{data_dir}/hr_transactions.parquet")


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_parsed_dates(load_extract(spark, data_dir))


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, f"{data_dir}/hr_updates.parquet")


def load_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = spark.read.parquet(f"{data_dir}/position_tracker.parquet")
    return conform_to_schema(
        raw_df, schemas.TRACKER_SCHEMA, schemas.TRACKER_OPTIONAL_COLUMNS
    )


def load_position_list(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = spark.read.parquet(f"{data_dir}/position_list.parquet")
    return conform_to_schema(
        raw_df, schemas.POSITION_LIST_SCHEMA, schemas.POSITION_LIST_OPTIONAL_COLUMNS
    )


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/position_files.parquet"),
        schemas.DELIVERIES_SCHEMA,
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table by name."""
    loaders = {
        "hr_transactions": load_extract,
        "hr_updates": load_changes,
        "position_tracker": load_tracker,
        "position_list": load_position_list,
        "position_files": load_deliveries,
    }
    return loaders[name](spark, data_dir)
