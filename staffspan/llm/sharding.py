"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a seeded hash key. Each pass over a table of keys and sizes counts the exact
bytes below candidate boundaries, adding probes only where a splitter is still out of tolerance.
The documents themselves are shuffled only once, after all splitters are known.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from staffspan.llm.frames import shuffle_partitions
from staffspan.sources.schemas import get_unused_column_name
from staffspan.sources.workspace import stage_to_parquet

ID_BYTES = 8

_GROUP_BITS, _ROW_BITS = 38, 24
_KEY_END = 1 << (_GROUP_BITS + _ROW_BITS)
_INITIAL_PROBES_PER_PARTITION = 8
_PROBES_PER_MISS = 128

# Splitters within a shard only balance tasks, so they may be off by this fraction of a partition.
_PARTITION_TOLERANCE = 0.2


@dataclass(frozen=True)
class Splitter:
    """A range partition boundary: its minimum key and the exact number of preceding rows."""

    key: int
    rows_below: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    together: Sequence[str] = (),
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Size is the text's UTF-8 byte length plus 8, so null or empty text has size 8. Each shard
    boundary is within ``tolerance`` (a fraction of shard size) of its target, or at the nearest
    row boundary: long texts are never split, and small inputs may leave shards empty. Empty input
    returns an empty DataFrame.

    Row order is pseudorandom and determined by ``seed``. Rows with equal ``together`` columns are
    adjacent but can span a shard boundary, so a large group cannot skew the shards. Rows with the
    same ID and text, including nulls, go to the same shard but are scattered within it unless
    ``together`` is set.

    Shards are sorted as range partitions, about one per shuffle partition, whose starting slots
    come from the histogram. This avoids having to sort a whole shard in one task.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.zeroifnull(F.octet_length("text")).cast("long") + ID_BYTES
    sort_key = _sort_key(together, seed)
    partitions_per_shard = math.ceil(shuffle_partitions(docs.sparkSession) / num_shards)
    sizes_df = stage_to_parquet(docs.select(sort_key.alias("key"), size.alias("size")))
    splitters = find_splitters(sizes_df, num_shards, partitions_per_shard, tolerance)

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    key_col = get_unused_column_name(docs, "key")
    partition_col = get_unused_column_name(docs, "piece")
    row_idx = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, "doc_id")
        )
        - 1
    )
    partitioned_df = (
        docs.withColumn(key_col, sort_key)
        .withColumn(
            partition_col,
            _search_sorted([splitter.key for splitter in splitters], F.col(key_col)),
        )
        .repartitionById(num_shards * partitions_per_shard, partition_col)
    )
    if not together:
        dup_rank = F.row_number().over(
            Window.partitionBy(partition_col, key_col).orderBy("doc_id")
        )
        partitioned_df = partitioned_df.withColumn(
            key_col, F.xxhash64(key_col, dup_rank)
        )
    return partitioned_df.withColumns(
        {
            "size": size,
            "shard": F.floor(F.col(partition_col) / partitions_per_shard).cast("int"),
            "slot": F.get(_long_array_literal(slot_offsets), F.col(partition_col))
            + row_idx,
        }
    ).drop(key_col, partition_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    sizes_df: DataFrame, num_shards: int, partitions_per_shard: int, tolerance: float
) -> list[Splitter]:
    """Return sorted splitters that range-partition rows by ``key``, balancing total ``size``."""
    num_partitions = num_shards * partitions_per_shard
    probes = set(
        _generate_probe_keys(
            0, _KEY_END - 1, num_partitions * _INITIAL_PROBES_PER_PARTITION
        )
    )
    while buckets := _compute_histogram(sizes_df, sorted(probes)):
        bytes_below = [0, *accumulate(bucket.bytes for bucket in buckets)]
        rows_below = [0, *accumulate(bucket.rows for bucket in buckets)]
        edges = [*(bucket.low for bucket in buckets), _KEY_END]
        partition_bytes = bytes_below[-1] / num_partitions
        splitters, buckets_to_refine = [], set()
        for partition_id in range(1, num_partitions):
            target = partition_id * partition_bytes
            idx = bisect_right(bytes_below, target) - 1
            error, edge = min(
                (abs(bytes_below[edge] - target), edge) for edge in (idx, idx + 1)
            )
            splitters.append(Splitter(edges[edge], rows_below[edge]))
            max_rel_error = (
                _PARTITION_TOLERANCE
                if partition_id % partitions_per_shard
                else tolerance * partitions_per_shard
            )
            if (
                error > max_rel_error * partition_bytes
                and buckets[idx].low < buckets[idx].high
            ):
                buckets_to_refine.add(buckets[idx])
        if not buckets_to_refine:
            return splitters
        for bucket in buckets_to_refine:
            probes.update(
                _generate_probe_keys(bucket.low, bucket.high, _PROBES_PER_MISS)
            )
    return []


def _compute_histogram(sizes_df: DataFrame, probes: Sequence[int]) -> list[Row]:
    """Return the min/max key, byte total and row count of each non-empty bucket, in key order."""
    histogram_df = sizes_df.groupBy(
        _search_sorted(probes, F.col("key")).alias("cell")
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
    )
    return sorted(histogram_df.collect())


def _generate_probe_keys(low: int, high: int, num_probes: int) -> range:
    """Return approximately ``num_probes`` evenly spaced keys in ``(low, high]``."""
    return range(high, low, -max(1, (high - low) // num_probes))


def _sort_key(together: Sequence[str], seed: int) -> Column:
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    if not together:
        return F.shiftrightunsigned(row_hash, 64 - _GROUP_BITS - _ROW_BITS)
    group_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *together), 64 - _GROUP_BITS
    )
    return F.shiftleft(group_hash, _ROW_BITS) + F.shiftrightunsigned(
        row_hash, 64 - _ROW_BITS
    )


def _search_sorted(boundaries: Sequence[int], key: Column) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``key`` using binary search."""
    boundary_array = _long_array_literal(boundaries)
    strides = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(rank: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, rank + stride - 1) <= key, rank + stride
        ).otherwise(rank)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is a single query plan node, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
