"""Parquet file sources for Structured Streaming."""

import math

from pyspark.sql import DataFrame, SparkSession

from staffspan.sources.schemas import Schema, to_ddl

_MAX_ROWS_PER_FILE = 2_000_000


def read_file_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``, oldest first."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(
    df: DataFrame, schema: Schema, folder: str, num_batches: int = 3
) -> DataFrame:
    """Write ``df`` to ``folder`` and stream it back in about ``num_batches`` micro-batches."""
    spark = df.sparkSession
    rows_per_file = min(_MAX_ROWS_PER_FILE, math.ceil(df.count() / num_batches))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_file_stream(
        spark, folder, schema, max(1, round(num_files / num_batches))
    )
