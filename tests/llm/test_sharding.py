from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staffspan.llm.sharding import assign_shards, write_shards
from tests.checks import collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_colliding_columns,
)


def many_docs(spark):
    """Build 30,000 documents, a third of which have identical text."""
    text = F.when(F.col("id") % 3 == 0, "the same").otherwise(
        F.repeat(F.hex("id"), F.lit(3))
    )
    return spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "shards, together", [(1, []), (3, ["text"]), (24, []), (24, ["text"])]
)
def test_shards_are_balanced_by_bytes_with_contiguous_slots(spark, shards, together):
    rows = assign_shards(many_docs(spark), shards, together=together).collect()
    assert sorted(row.doc_id for row in rows) == list(range(30_000))
    assert_contiguous_slots(rows)
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    expected_size = pytest.approx(sizes.total() / shards, rel=0.002)
    assert dict(sizes) == dict.fromkeys(range(shards), expected_size)


def test_single_shard_is_sorted_in_parallel_with_one_shuffle(spark):
    sharded = assign_shards(many_docs(spark), 1, together=["text"])
    assert (
        sharded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    rows_per_partition = Counter(
        row[0] for row in sharded.select(F.spark_partition_id(), "slot").collect()
    )
    assert (
        len(rows_per_partition) == 8 and max(rows_per_partition.values()) < 30_000 / 4
    )


def test_order_depends_on_seed_not_partitioning(spark):
    def collect_assignments(docs, seed):
        return collect_sorted_rows(
            assign_shards(docs, 5, seed=seed), "doc_id", "shard", "slot"
        )

    docs = many_docs(spark).filter("doc_id < 500")
    assert (
        collect_assignments(docs, 0)
        == collect_assignments(docs.repartition(7), 0)
        != collect_assignments(docs, 1)
    )


def test_duplicate_rows_share_a_shard_but_are_rarely_adjacent(spark):
    docs = many_docs(spark).filter("doc_id < 2000")
    copies = assign_shards(docs.union(docs), 2).groupBy("doc_id", "shard")
    distances = collect_sorted_rows(
        copies.agg((F.max("slot") - F.min("slot")).alias("apart")), "apart"
    )
    assert len(distances) == 2000 and distances.count((1,)) < 50


def test_all_edge_case_rows_are_assigned_a_shard_slot(spark):
    docs = with_colliding_columns(
        make_docs_df(spark, make_edge_case_rows()), "shard", "SLOT", "size"
    )
    rows = assign_shards(docs, 24).collect()
    assert Counter(row[:3] for row in rows) == Counter(make_edge_case_rows())
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)
    assert len({row.shard for row in rows if row.doc_id == 9010}) == 1
    assert {row.shard for row in rows} <= set(range(24))
    assert_contiguous_slots(rows)
    assert_input_columns_preserved(rows)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(make_docs_df(spark, []), 24).collect() == []


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded = assign_shards(many_docs(spark).filter("doc_id < 200"), 3)
    write_shards(sharded, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(written, *sharded.columns) == collect_sorted_rows(
        sharded
    )
    assert len(list((tmp_path / "out").glob("shard=*"))) == 3
