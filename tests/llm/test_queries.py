"""Test the built-in corpus queries on the provided tables and on copies with edge-case rows."""

import zlib

import duckdb
import pandas as pd
import pytest

from staffspan.definitions import get_definition
from staffspan.llm import queries
from tests.activity import recorded
from tests.checks import collect_sorted_rows
from tests.llm.corpus import words_of

TABLES = ("documents", "pages", "labels", "benchmark")


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="pyarrow")


@pytest.fixture(scope="module")
def odd_dir(small_dir, tmp_path_factory):
    """Copy the small tables, injecting an empty text and nulls in every column but the first."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    for name in TABLES:
        pdf = table(small_dir, name)
        for column_index in range(1, pdf.shape[1]):
            pdf.iloc[column_index::17, column_index] = None
        if "text" in pdf:
            pdf.loc[5, "text"] = ""
        pdf.to_parquet(data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.frequent_line_removal,
        queries.jaccard_groups,
        queries.repetition_verdicts,
        queries.url_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, odd_dir, query):
    result = query(spark, odd_dir)
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{odd_dir}/{name}.parquet'")
        expected = connection.sql(f"FROM ({get_definition(query.__name__)}) ORDER BY 1")
        assert result.columns == expected.columns
        assert collect_sorted_rows(result) == expected.fetchall()


@pytest.mark.parametrize(
    "query", [queries.balanced_shards, queries.frequent_line_removal]
)
def test_query_runs_in_jvm_without_cartesian_or_broadcast_joins(
    at_scale, small_dir, tmp_path, query
):
    with recorded(at_scale, tmp_path) as activity:
        query(at_scale, small_dir).collect()
    forbidden_operators = ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "Broadcast")
    assert not [
        name
        for name in activity.operators()
        if any(map(name.__contains__, forbidden_operators))
    ]


def test_sharding_preserves_text(spark, odd_dir):
    texts = [text.encode() for text in table(odd_dir, "documents").text.fillna("")]
    sharded = queries.balanced_shards(spark, odd_dir)
    assert collect_sorted_rows(sharded, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in enumerate(texts)
    ]


def test_source_mix_meets_budget_within_epoch_limit(spark, odd_dir):
    mix = (
        queries.source_mix(spark, odd_dir).toPandas().merge(table(odd_dir, "documents"))
    )
    assert mix["size"].tolist() == [len(words_of(text)) for text in mix.text.fillna("")]
    assert (mix.taken <= 2 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max()
    ).all()


def test_contamination_flags_match_case_insensitive_substring_search(spark, large_dir):
    items = [text.upper() for text in table(large_dir, "benchmark").text]
    docs = table(large_dir, "documents")
    expected_ids = docs.doc_id[
        [any(map(text.upper().__contains__, items)) for text in docs.text]
    ]
    flagged = queries.benchmark_contamination(spark, large_dir).toPandas()
    assert len(flagged) == len(docs)
    assert sorted(flagged.doc_id[flagged.contaminated]) == sorted(expected_ids) != []


def test_quality_is_predicted_for_held_out_documents(spark, large_dir):
    scored = queries.quality_scores(spark, large_dir).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(table(large_dir, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.97


def test_held_out_labels_do_not_leak_into_quality_model(spark, odd_dir, tmp_path):
    scores = collect_sorted_rows(queries.quality_scores(spark, odd_dir))
    labels = table(odd_dir, "labels")
    held_out_mask = labels.doc_id.isin(
        [doc_id for doc_id, is_held_out, *_ in scores if is_held_out]
    )
    labels.loc[held_out_mask, "quality"] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    table(odd_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scores
    assert all(0 <= score <= 1 for _, _, score, _ in scores)


@pytest.mark.parametrize(
    "query", [queries.unigram_token_counts, queries.toxicity_severity]
)
def test_every_document_has_non_null_metrics(spark, odd_dir, query):
    result = query(spark, odd_dir).drop("source", "lang").dropna()
    assert collect_sorted_rows(result, "doc_id") == [
        (n,) for n in table(odd_dir, "documents").doc_id
    ]
