"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staffspan.sources.files import resolve_hadoop_path

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")


def get_workspace_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="staffspan-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared workspace folder."""
    return f"{get_workspace_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputing it in a plan that reads it more than once."""
    get_workspace_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet, which allows pruning and gives accurate size statistics.

    Use this in loops: ``checkpoint`` inherits a size estimate that every join multiplies.
    """
    spark = df.sparkSession
    folder = make_temp_path(spark, "stage")
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    _staged_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def run_staged_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in sequence, staging each result to Parquet.

    Once a result is written, the tables staged earlier in this call are deleted, so peak storage is
    bounded by the largest step. Steps must not retain references to those tables.
    """
    owned_folders: list[str] = []
    token = _staged_folders.set(owned_folders)
    try:
        for step in steps:
            df = stage_to_parquet(step(df))
            while len(owned_folders) > 1:
                fs, folder = resolve_hadoop_path(df.sparkSession, owned_folders.pop(0))
                fs.delete(folder, True)
    finally:
        _staged_folders.reset(token)
    _staged_folders.get([]).extend(owned_folders)
    return df
