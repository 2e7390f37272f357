"""Parse CSV files delivered by offices, one file per row, each with a manually entered header."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffspan.functions.text import (
    csv_fields,
    split_csv_lines,
    empty_as_null,
    legal_name_of,
)

# Sort key that orders files from oldest to newest.
DELIVERY_ORDER = ("delivered_at", "file_id")


def _with_headers(deliveries: DataFrame) -> DataFrame:
    """Add each file's ``lines``, and its header's ``raw_names``, ``names`` and lower-case ``keys``.

    Files without a header are dropped. The header is exploded from a one-element array so that
    downstream filters reuse it instead of splitting the whole file again.
    """
    return (
        deliveries.withColumn("lines", split_csv_lines("csv_text"))
        .withColumn(
            "raw_names", F.explode(F.transform(F.slice("lines", 1, 1), csv_fields))
        )
        .withColumn("names", F.transform("raw_names", legal_name_of))
        .withColumn("keys", F.transform("names", lambda name: F.lower(name)))
    )


def _has_header_collision() -> Column:
    return F.size(F.array_distinct("keys")) < F.size("keys")


def _is_duplicate_header(index: Column) -> Column:
    return F.size(F.array_remove("keys", F.get("keys", index))) < F.size("keys") - 1


def parse_header_names(deliveries: DataFrame) -> DataFrame:
    """Return each header field's raw and cleaned name, and whether the cleaned name collides."""
    index = F.col("place")
    return (
        _with_headers(deliveries)
        .select(
            "file_id",
            "names",
            "keys",
            F.posexplode("raw_names").alias("place", "raw_name"),
        )
        .select(
            "file_id",
            (index + 1).alias("ordinal"),
            "raw_name",
            F.get("names", index).alias("clean_name"),
            _is_duplicate_header(index).alias("collides"),
        )
    )


def parse_delivered_rows(
    deliveries: DataFrame, file_kind: str, columns: Iterable[str]
) -> DataFrame:
    """Parse the valid files of ``file_kind`` into ``columns``, using each file's own header.

    Rows keep their ``DELIVERY_ORDER`` columns, the raw ``line`` and its ``line_no`` among non-empty
    lines. A column is null if the file lacks it, the line has too few fields or the field is empty.
    """
    column_indices = {
        name: F.array_position("keys", name.lower()).cast("int") - 1 for name in columns
    }
    data_lines = F.posexplode(F.slice("lines", 2, F.size("lines"))).alias(
        "line_no", "line"
    )
    return (
        _with_headers(deliveries.filter(F.col("file_kind") == file_kind))
        .filter(~_has_header_collision())
        .withColumns(column_indices)
        .select(*DELIVERY_ORDER, *column_indices, data_lines)
        .withColumns(
            {"fields": csv_fields(F.col("line")), "line_no": F.col("line_no") + 2}
        )
        .withColumns(
            {name: empty_as_null(F.get("fields", name)) for name in column_indices}
        )
        .drop("fields")
    )


def find_files_with_header_collisions(
    deliveries: DataFrame, file_kind: str
) -> DataFrame:
    """Return the files that ``parse_delivered_rows`` rejects, with their colliding header names."""
    colliding_names = F.filter(
        "raw_names", lambda _, index: _is_duplicate_header(index)
    )
    return (
        _with_headers(deliveries.filter(F.col("file_kind") == file_kind))
        .filter(_has_header_collision())
        .select(
            "file_id",
            F.lit("colliding_names").alias("reason"),
            colliding_names.alias("raw_names"),
        )
    )


def find_rejected_records(
    deliveries: DataFrame, file_kind: str, parsed_df: DataFrame, key: str
) -> DataFrame:
    """Return records an upsert quarantines: files with header collisions and rows missing ``key``."""
    missing_key_df = parsed_df.filter(F.isnull(key)).select(
        "file_id", F.lit(f"missing_{key}").alias("reason"), "line_no", "line"
    )
    return find_files_with_header_collisions(deliveries, file_kind).unionByName(
        missing_key_df, allowMissingColumns=True
    )
