"""Helpers for listing, renaming and storing JSON metadata on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer values of the ``column=n`` partitions in ``folder``, in ascending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths in one Py4J call instead of three calls per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(map(int, re.findall(rf"/{column}=(\d+)[,}}]", listing)))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename ``path`` to ``new_path``, which must not already exist."""
    fs, target = resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(resolve_hadoop_path(spark, path)[1], target):
        raise OSError(f"{path} could not be renamed to {new_path}")


def write_note(spark: SparkSession, path: str, metadata: Mapping[str, Any]) -> None:
    """Write ``metadata`` as JSON to ``path``, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(metadata, default=str).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read JSON metadata, returning ``{}`` if it is missing or truncated by an interrupted write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)
