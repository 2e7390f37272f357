"""Salted joins for skewed join keys.

Placeholder persons, pool positions and blank tracker numbers all cause skew. Adaptive query
execution does not reliably handle it, as it skips joins where one side is an aggregate on the join
key. Instead, the rows of a skewed key are hashed into *salt buckets* ("lanes" in method, column
and setting names), with more buckets for larger keys, and the matching rows on the other side are
replicated to each bucket. Other keys have one bucket and are not replicated.

Skew detection affects performance only, never the join result. Salts depend only on column values,
so a retried task assigns every row to the same bucket.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from staffspan.session import is_small
from staffspan.sources.schemas import quoted, get_unused_column_name

ROWS_PER_LANE_SETTING = "spark.staffspan.rowsPerLane"
DEFAULT_ROWS_PER_SALT_BUCKET = 50_000

# A key needs no salting if it has fewer rows than an average shuffle partition divided by this
# value. This also bounds the number of skewed keys per partition.
_SKEW_TOLERANCE_DIVISOR = 16

# Rows sampled per full salt bucket, which estimates key sizes to within about 10%.
_SAMPLES_PER_SALT_BUCKET = 100

# Salt buckets are hashed to shuffle partitions, so a few per partition keep the load balanced.
_SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class SkewedKeys:
    """The values of ``key`` that have too many rows for one task. Falsy if there are none.

    ``hashes`` maps each salt bucket count to the hashes of the key values that use it.
    """

    key: Sequence[StructField]
    hashes: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def lane_count(self) -> Column:
        key_hash = _hash_key(self.key)
        bucket_counts = [
            F.when(key_hash.isin(*key_hashes), num_buckets)
            for num_buckets, key_hashes in self.hashes.items()
        ]
        return F.coalesce(*bucket_counts, F.lit(1))

    def one_lane(self, spread_by: Sequence[str]) -> Column:
        """Compute a row's salt by hashing columns that distinguish rows with the same key."""
        return F.pmod(F.xxhash64(*map(quoted, spread_by)), self.lane_count()).cast(
            "int"
        )

    def every_lane(self) -> Column:
        return F.explode(F.sequence(F.lit(0), self.lane_count() - 1))


def find_skewed_keys(df: DataFrame, key: Sequence[str]) -> SkewedKeys:
    """Eagerly detect the skewed values of ``key``, scanning only the key columns.

    ``df`` should be materialized, or its lineage is recomputed for this scan.
    """
    if is_small(df):
        return SkewedKeys([df.schema[name] for name in key], {})
    return find_skewed_keys_and_totals(df, [key])[0][0]


def find_skewed_keys_and_totals(
    df: DataFrame, keys: Sequence[Sequence[str]], *global_aggs: Column
) -> tuple[list[SkewedKeys], Row | None]:
    """Detect skewed values for each of ``keys`` and compute any global aggregates in one pass."""
    key_fields = [[df.schema[name] for name in key] for key in keys]
    rows_per_bucket = get_rows_per_salt_bucket(df)
    samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, rows_per_bucket)
    is_sampled = (
        F.lit(False)
        if is_small(df)
        else F.rand(0) < samples_per_bucket / rows_per_bucket
    )

    def build_group_key(key_index: int, key_hash: Column) -> Column:
        return F.struct(F.lit(key_index).alias("number"), key_hash.alias("hash"))

    global_group = [build_group_key(-1, F.lit(0).cast("long"))] if global_aggs else []
    key_groups = [
        build_group_key(key_index, _hash_key(key))
        for key_index, key in enumerate(key_fields)
    ]
    groups = F.when(is_sampled, F.array(*global_group, *key_groups)).otherwise(
        F.array(*global_group)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_column = get_unused_column_name(df, "group")
    group_stats = (
        df.withColumn(group_column, F.explode(groups))
        .groupBy(f"{group_column}.number", f"{group_column}.hash")
        .agg(
            F.ceil(F.count("*") / samples_per_bucket).alias("_lanes"),
            F.struct(*global_aggs),
        )
        .filter("number < 0 OR _lanes > 1")
        .orderBy(F.desc("_lanes"), "number")
        .take(1 + len(keys) * _SKEW_TOLERANCE_DIVISOR * num_partitions)
    )
    hashes = [defaultdict(list) for _ in keys]
    totals = None
    for key_index, key_hash, num_buckets, aggregates in group_stats:
        if key_index < 0:
            totals = aggregates
        else:
            power_of_two = 2 ** (num_buckets - 1).bit_length()
            hashes[key_index][
                min(power_of_two, _SALT_BUCKETS_PER_PARTITION * num_partitions)
            ].append(key_hash)
    return [
        SkewedKeys(key, dict(key_hashes)) for key, key_hashes in zip(key_fields, hashes)
    ], totals


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with a bounded number of rows per key, salting skewed keys.

    ``how`` is inner, left, left_semi or left_anti. ``spread_by`` names columns that distinguish
    rows with the same key. If ``df`` is not materialized, pass the skewed keys of its source table
    as ``heavy``; they may be defined on a subset of ``on``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat unmatched lookup rows in every lane"
        )
    heavy = find_skewed_keys(df, on) if heavy is None else heavy
    if not heavy:
        return df.join(lookup_df, list(on), how)
    salt_column = get_unused_column_name(df, "lane")
    salted_df = df.withColumn(salt_column, heavy.one_lane(spread_by))
    replicated_df = lookup_df.withColumn(salt_column, heavy.every_lane())
    return salted_df.join(replicated_df, [*on, salt_column], how).drop(salt_column)


def salted_many_to_many_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    left_spread_by: Sequence[str],
    right_spread_by: Sequence[str],
) -> DataFrame:
    """Left join two DataFrames, salting keys that are skewed on either or both sides."""
    right = right.dropna(subset=list(on))
    left_skew = find_skewed_keys(left, on)
    right_skew = find_skewed_keys(right, on)
    if not right_skew:
        return salted_join(
            left, right, on, "left", spread_by=left_spread_by, heavy=left_skew
        )
    left = left.withColumn("_left_lane", left_skew.one_lane(left_spread_by))
    left = left.withColumn("_right_lane", right_skew.every_lane())
    right = right.withColumn("_right_lane", right_skew.one_lane(right_spread_by))
    right = right.withColumn("_left_lane", left_skew.every_lane())
    salt_columns = ["_left_lane", "_right_lane"]
    # A key skewed on the right always has matches, so drop unmatched rows from its empty buckets.
    return (
        left.join(
            right.withColumn("_matched", F.lit(True)), [*on, *salt_columns], "left"
        )
        .filter(F.col("_matched") | (right_skew.lane_count() == 1))
        .drop(*salt_columns, "_matched")
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows into numbered chunks with counts, as hashing cannot split them."""
    chunk_size = get_rows_per_salt_bucket(df)
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_bundle",
            F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(chunk_size))),
        )
        .withColumn(
            "_copies", F.least(F.col("_copies") - F.col("_bundle"), F.lit(chunk_size))
        )
    )


def expand_duplicates(collapsed_df: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates``. Rows with a null count from an outer join appear once."""
    copy_indices = F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))
    return collapsed_df.withColumn("_copies", F.explode(copy_indices)).drop(
        "_copies", "_bundle"
    )


def get_rows_per_salt_bucket(df: DataFrame) -> int:
    """Return the target number of rows per salt bucket from the session config of ``df``."""
    return int(
        df.sparkSession.conf.get(
            ROWS_PER_LANE_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET)
        )
    )


def _hash_key(key_fields: Sequence[StructField]) -> Column:
    """Cast and hash the key columns. Hashes depend on type, which can differ between join sides."""
    return F.xxhash64(
        *(F.col(quoted(field.name)).try_cast(field.dataType) for field in key_fields)
    )
