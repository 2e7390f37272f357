"""Test that each pipeline stage filters out the injected rows it is meant to catch.

The toxic word and the benchmark item are synthetic.
"""

from collections import Counter

import pytest

import corpus_pipeline
from staffspan.sources.workspace import stage_to_parquet
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_docs_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    replace_random_words,
    with_colliding_columns,
)

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = [(n, prose(n, 150), f"source {n % 3}") for n in range(150)]
TOXIC_DOCS = [(n, prose(n, 80) + " blightor" * 3, "source 0") for n in range(200, 240)]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "source 1"),
    (301, replace_random_words(CLEAN_DOCS[1][1], 2, 0), None),
]
CONTAMINATED_DOCS = [
    (400, f"{prose(400, 100)} {BENCHMARK_ITEM} {prose(401, 40)}", "source 2")
]


def write_inputs(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    docs = with_colliding_columns(
        make_docs_df(spark, doc_rows), "severity", "component_id", "copies"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, "toxic", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    label_rows = [(row[0], 0) for row in CLEAN_DOCS[::2]] + [
        (row[0], 1) for row in TOXIC_DOCS[::2]
    ]
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + make_edge_case_rows()
    )
    data_dir = write_inputs(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        label_rows,
        [(1, BENCHMARK_ITEM)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_to_parquet(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def count_row_occurrences(rows):
    return Counter(row[:3] for row in rows)


@pytest.mark.parametrize(
    "before, stage, planted",
    [
        ("input", "toxicity", TOXIC_DOCS),
        ("toxicity", "near_duplicates", [*DUPLICATE_DOCS, make_edge_case_rows()[6]]),
        ("near_duplicates", "decontamination", CONTAMINATED_DOCS),
    ],
    ids=["toxicity", "near_duplicates", "decontamination"],
)
def test_filter_stage_drops_only_its_injected_rows(results, before, stage, planted):
    assert count_row_occurrences(results[stage]) + Counter(
        planted
    ) == count_row_occurrences(results[before])
    assert set(results[stage]) <= set(results["input"])


def test_mixing_emits_rows_unchanged_and_at_most_twice(results):
    assert set(results["mixing"]) <= set(results["decontamination"])
    assert max(count_row_occurrences(results["mixing"]).values()) == 2


def test_every_mixed_row_gets_a_unique_shard_slot(results):
    rows = results["sharding"]
    assert count_row_occurrences(rows) == count_row_occurrences(results["mixing"])
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert_input_columns_preserved(rows)


def test_empty_tables_produce_no_shards(spark, tmp_path):
    sharded = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
    assert sharded.collect() == [] and sharded.columns[-3:] == ["size", "shard", "slot"]


def test_cli_writes_every_shard(spark, small_dir, tmp_path):
    corpus_pipeline.main([small_dir, str(tmp_path / "shards")])
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 24


def test_cli_rejects_existing_output_dir_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([str(tmp_path / "no tables"), str(tmp_path)])
