"""Overwrite a Parquet folder without exposing partially written data to readers.

Data is written to a staging folder, which is renamed into place once complete. Nothing is deleted:
replaced data and the output of interrupted writes remain in the sibling folders ``_replaced`` and
``_drafts``, which Spark's readers skip. Renames should be atomic, as they are on HDFS and on object
stores with a hierarchical namespace.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from staffspan.sources.day_files import Rows, as_dataframe, try_write_from_spans
from staffspan.sources.files import exists, move, read_metadata, write_note

_COMMIT_MARKER_FILE = "_complete.json"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class IncompleteTableError(RuntimeError):
    """Raised when a table, or part of it, has no committed write."""


@dataclass(frozen=True)
class CommittedWrite:
    """The path, schema and commit metadata (``facts``) of a committed write."""

    path: str
    schema: StructType
    facts: dict[str, Any]


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Skip the sort before a partitioned write for tasks that write a single partition.

    Spark sorts unless the session allows at least two concurrent file writers per task.
    """
    if spark.conf.get(_OPEN_FILES_SETTING) == "0":
        spark.conf.set(_OPEN_FILES_SETTING, "2")


def create_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    if not partition_by:
        return df.write
    allow_unsorted_writes(df.sparkSession)
    return df.write.partitionBy(*partition_by)


def overwrite_folder(
    rows: Rows,
    path: str,
    facts: Mapping[str, Any],
    partition_by: Sequence[str] = (),
    options: Mapping[str, int] | None = None,
) -> None:
    """Overwrite ``path`` with ``rows``, replacing any existing schema."""
    staging_path = _make_hidden_sibling_path(path, "_drafts")
    df = as_dataframe(rows)
    if not try_write_from_spans(rows, staging_path, partition_by):
        create_partitioned_writer(df, partition_by).options(**options or {}).parquet(
            staging_path
        )
    metadata = {"schema": df.schema.jsonValue(), "facts": facts}
    write_note(df.sparkSession, f"{staging_path}/{_COMMIT_MARKER_FILE}", metadata)
    _swap_folders(
        df.sparkSession,
        staging_path,
        path,
        _make_hidden_sibling_path(path, "_replaced"),
    )


def overwrite_partitions(
    rows: Rows,
    path: str,
    partition_by: Sequence[str],
    partitions: Iterable[Sequence[Any]],
) -> None:
    """Overwrite ``partitions`` with ``rows``, one partition at a time, leaving the rest unchanged."""
    staging_path = _make_hidden_sibling_path(path, "_drafts")
    backup_path = _make_hidden_sibling_path(path, "_replaced")
    df = as_dataframe(rows)
    if not try_write_from_spans(rows, staging_path, partition_by):
        create_partitioned_writer(df, partition_by).parquet(staging_path)
    for values in partitions:
        partition_dir = "/".join(
            f"{name}={value}" for name, value in zip(partition_by, values)
        )
        _swap_folders(
            df.sparkSession,
            *(
                f"{folder}/{partition_dir}"
                for folder in (staging_path, path, backup_path)
            ),
        )


def get_committed_write(spark: SparkSession, path: str) -> CommittedWrite | None:
    """Return the committed write at ``path``, or None if there is none."""
    metadata = read_metadata(spark, f"{path}/{_COMMIT_MARKER_FILE}")
    return (
        CommittedWrite(path, StructType.fromJson(metadata["schema"]), metadata["facts"])
        if metadata
        else None
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``. Raise ``IncompleteTableError`` if it has no committed write."""
    if commit := get_committed_write(spark, path):
        return spark.read.schema(commit.schema).parquet(path)
    raise IncompleteTableError(f"no write of {path} has finished")


def _make_hidden_sibling_path(path: str, hidden_dir: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/{hidden_dir}/{name}/{uuid.uuid4().hex}"


def _swap_folders(spark: SparkSession, draft: str, path: str, replaced: str) -> None:
    target_existed = exists(spark, path)
    if target_existed:
        move(spark, path, replaced)
    try:
        if exists(spark, draft):
            move(spark, draft, path)
    except BaseException:
        if target_existed and not exists(spark, path):
            move(spark, replaced, path)
        raise
