"""Column expressions and join helpers shared by the corpus operators."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan.operators.skew import salted_join
from staffspan.sources.schemas import get_unused_column_name

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_ROWS_SETTING = "spark.staffspan.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key() -> Column:
    """Build a join key that distinguishes documents even when IDs are null or duplicated."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    temp_col = get_unused_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str,
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a narrow, materialized lookup table with at most one row per key.

    The lookup is counted first and broadcast if small, to avoid shuffling text. Otherwise, hot keys
    are salted if ``spread_by`` provides columns that distinguish rows with the same key.
    """
    max_broadcast_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), on, how)
    if not spread_by:
        return df.join(lookup, on, how)
    return salted_join(df, lookup, [on], how, spread_by=spread_by)
