"""Write a daily table to Parquet directly from its spans.

Spark's writer works row by row, so it re-encodes a span's values for every day in the span. Here,
each task expands whole columns with Arrow and dictionary-encodes strings. The output is standard
Parquet with one row per day.
"""

import sys
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from staffspan.sources.files import resolve_hadoop_path

# Pickle this module by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY, MONTH = "calendar_date", "month_start"
_SPAN_BOUND_COLUMNS = ["first_day", "last_day"]

# Below this row count, Spark's native writer finishes before a Python worker can start.
_ROWS_WORTH_A_WORKER = 100_000

# Approximate size of the span batch a task expands at a time, into one row group per month.
_TARGET_BATCH_BYTES = 8 << 20

# Types that Arrow and Spark store identically.
_ATOMIC_TYPES = (
    NumericType,
    BooleanType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# A span's daily rows share one copy of each value only until the dictionary page is full.
_PARQUET_WRITER_OPTIONS = {
    "compression": "zstd",
    "dictionary_pagesize_limit": 2 * _TARGET_BATCH_BYTES,
    "store_decimal_as_integer": True,
    "store_schema": False,
    "write_batch_size": 1 << 14,
}


@dataclass(frozen=True)
class DayRows:
    """The ``rows`` of a daily table and the ``spans`` they are expanded from.

    ``spans`` has every column of ``rows`` except the day and month. All spans in one task must have
    the same values in the other partition columns. ``most_rows`` is a rough upper bound on the row
    count. If the rows cover only some partitions, ``partitions`` lists their values.
    """

    rows: DataFrame
    spans: DataFrame
    most_rows: int
    partitions: Collection[tuple] | None = None


Rows = DataFrame | DayRows


def as_dataframe(rows: Rows) -> DataFrame:
    return rows.rows if isinstance(rows, DayRows) else rows


def try_write_from_spans(
    rows: Rows, staging_path: str, partition_by: Sequence[str]
) -> bool:
    """Write ``rows`` with Arrow to ``staging_path``, which must have no readers yet.

    Return False if the caller must fall back to Spark's writer: ``rows`` is not a ``DayRows``, is
    too small or has nested columns, or Arrow cannot access the file system.
    """
    if not isinstance(rows, DayRows) or rows.most_rows < _ROWS_WORTH_A_WORKER:
        return False
    if not all(
        isinstance(field.dataType, _ATOMIC_TYPES) for field in rows.spans.schema
    ):
        return False
    fs, hadoop_path = resolve_hadoop_path(rows.spans.sparkSession, staging_path)
    uri = quote(fs.makeQualified(hadoop_path).toString(), safe=":/@")
    fs.mkdirs(hadoop_path.getParent())
    if not _is_reachable(uri.rpartition("/")[0]):
        return False
    write_partition = partial(
        _write_task,
        uri=uri,
        write_id=uuid.uuid4().hex,
        span_columns=rows.spans.columns,
        columns=[name for name in rows.rows.columns if name not in partition_by],
        partition_by=partition_by,
        partitions=rows.partitions,
    )
    # Use positional names because mapInArrow treats a dot in a column name as a nested field.
    renamed_df = rows.spans.toDF(
        *(f"_{index}" for index in range(len(rows.spans.columns)))
    )
    renamed_df.mapInArrow(write_partition, "files long").collect()
    fs.create(
        resolve_hadoop_path(rows.spans.sparkSession, f"{staging_path}/_SUCCESS")[1]
    ).close()
    return True


def _is_reachable(uri: str) -> bool:
    try:
        fs, folder = FileSystem.from_uri(uri)
        return fs.get_file_info(folder).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _write_task(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    write_id: str,
    span_columns: Sequence[str],
    columns: Sequence[str],
    partition_by: Sequence[str],
    partitions: Collection[tuple] | None,
) -> Iterator[pa.RecordBatch]:
    """Write hidden temp files and rename them when complete. Task retries overwrite prior output."""
    fs, root = FileSystem.from_uri(uri)
    final_name = f"part-{TaskContext.get().partitionId():05}-{write_id}.parquet"
    temp_name, writers = f".{uuid.uuid4().hex}", {}
    with ExitStack() as open_files:
        for spans in _coalesce_batches(
            batch.rename_columns(span_columns) for batch in batches
        ):
            for month, month_spans in _split_batch_by_month(spans):
                values = [
                    month if key == MONTH else month_spans[key][0].as_py()
                    for key in partition_by
                ]
                if partitions is not None and tuple(values) not in partitions:
                    continue
                daily_table = _expand_spans_to_days(month_spans, columns)
                folder = "/".join([root, *map("{}={}".format, partition_by, values)])
                if folder not in writers:
                    fs.create_dir(folder)
                    writer = _open_writer(
                        fs, f"{folder}/{temp_name}", daily_table.schema
                    )
                    writers[folder] = open_files.enter_context(writer)
                writers[folder].write_table(daily_table)
    for folder in writers:
        fs.move(f"{folder}/{temp_name}", f"{folder}/{final_name}")
    yield pa.record_batch({"files": [len(writers)]})


def _open_writer(fs: FileSystem, path: str, schema: pa.Schema) -> pq.ParquetWriter:
    """Open a writer that omits min/max statistics for strings, as readers can prune by dictionary."""
    stats_columns = [
        field.name for field in schema if not pa.types.is_dictionary(field.type)
    ]
    return pq.ParquetWriter(
        path, schema, fs, write_statistics=stats_columns, **_PARQUET_WRITER_OPTIONS
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _split_batch_by_month(
    spans: pa.RecordBatch,
) -> Iterator[tuple[date, pa.RecordBatch]]:
    first_days, last_days = (np.asarray(spans[name]) for name in _SPAN_BOUND_COLUMNS)
    for month in np.arange(
        np.datetime64(first_days.min(), "M"), np.datetime64(last_days.max(), "M") + 1
    ):
        clipped_bounds = (
            np.maximum(first_days, month),
            np.minimum(last_days + 1, month + 1) - 1,
        )
        if len(
            overlap_indices := np.flatnonzero(clipped_bounds[0] <= clipped_bounds[1])
        ):
            month_spans = spans.drop_columns(_SPAN_BOUND_COLUMNS).take(overlap_indices)
            for name, bound in zip(_SPAN_BOUND_COLUMNS, clipped_bounds):
                month_spans = month_spans.append_column(
                    name, pa.array(bound[overlap_indices])
                )
            yield month.item(), month_spans


def _expand_spans_to_days(spans: pa.RecordBatch, columns: Sequence[str]) -> pa.Table:
    first_days, last_days = (
        spans[name].view(pa.int32()).to_numpy() for name in _SPAN_BOUND_COLUMNS
    )
    lengths = last_days - first_days + 1
    run_ends = np.cumsum(lengths, dtype=np.int32)
    dates = np.repeat(last_days + 1 - run_ends, lengths) + np.arange(
        run_ends[-1], dtype=np.int32
    )
    expanded = {
        name: _repeat_values(spans[name], pa.array(run_ends))
        for name in columns
        if name != DAY
    }
    return pa.table({**expanded, DAY: pa.array(dates).view(pa.date32())}).select(
        columns
    )


def _repeat_values(values: pa.Array, run_ends: pa.Array) -> pa.Array:
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        encoded = values.dictionary_encode()
        indices = _repeat_values(encoded.indices, run_ends)
        return pa.DictionaryArray.from_arrays(indices, encoded.dictionary, safe=False)
    return pc.run_end_decode(pa.RunEndEncodedArray.from_arrays(run_ends, values))
