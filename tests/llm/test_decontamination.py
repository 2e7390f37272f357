"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staffspan.llm import decontamination
from staffspan.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from staffspan.llm.latent import fit_truncated_svd, compute_idf_weights
from staffspan.llm.words import HashIndex, tokenize_normalized
from tests.activity import recorded
from tests.checks import collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    replace_random_words,
    with_colliding_columns,
)

BENCHMARK_ITEMS = [prose(f"item {n}", 15 + n % 45 if n else 300) for n in range(120)]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def wrap_in_filler_text(passage, seed):
    return f"{prose(seed, seed * 7 % 150)} {passage} {prose(-seed, seed % 90)}"


def lcs_length(item_words, doc_words):
    lengths = np.zeros(len(doc_words) + 1, int)
    for word in item_words:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (doc_words == word))
        )
    return lengths[-1]


def brute_force_matches(rows, items):
    """Yield matching (doc_id, item_id) pairs by checking every span of twice the item's length."""
    for doc_id, text in rows:
        doc_words, vocab = np.array(text.split()), set(text.split())
        for item_id, item_words in enumerate(map(str.split, items)):
            min_overlap = 0.7 * len(item_words)
            if (
                sum(word in vocab for word in item_words)
                >= min_overlap
                <= lcs_length(item_words, doc_words)
            ):
                spans = (
                    doc_words[start : start + 2 * len(item_words)]
                    for start in range(len(doc_words))
                )
                if any(lcs_length(item_words, span) >= min_overlap for span in spans):
                    yield doc_id, item_id


@pytest.mark.parametrize(
    "search, recall",
    [(LeakSearchConfig(), 0.97), (LeakSearchConfig(rank=48, block_bytes=15_000), 0.9)],
    ids=["default", "two blocks of low rank"],
)
def test_detects_paraphrased_items_without_false_positives(spark, search, recall):
    leaks = [
        replace_random_words(item, n % 4 * len(item.split()) // 12, n)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    rows = [(n, wrap_in_filler_text(leak, n)) for n, leak in enumerate(leaks)]
    rows += [(n, prose(n, 300)) for n in range(1_000, 1_200)]
    actual = find_leaks(
        make_docs_df(spark, rows),
        make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        search,
    )
    actual = set(collect_sorted_rows(actual, "doc_id", "item_id"))
    expected = set(brute_force_matches(rows, BENCHMARK_ITEMS))
    assert len(expected) == len(BENCHMARK_ITEMS) and actual <= expected
    assert len(actual) >= recall * len(expected)


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = [f"term{n}" for n in range(30)]
    paraphrase = " ".join(
        "other" if n % 5 < 2 else word for n, word in enumerate(question)
    )
    shuffled = " ".join(random.Random(0).sample(question, 30))
    passages = [
        f"{paraphrase} Forty, TWO!",
        f"{paraphrase} seven",
        f"{shuffled} forty two",
    ]
    docs_df = make_docs_df(
        spark,
        [
            (n, wrap_in_filler_text(passage, n + 5))
            for n, passage in enumerate(passages)
        ],
    )
    benchmark_df = spark.createDataFrame(
        [(7, " ".join(question), "forty-two")],
        "item_id long, text string, answer string",
    )
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "lcs_share", "answer_found"
    ) == [(0, 7, 0.6, True)]


def test_detects_excerpt_of_very_long_item(spark):
    item = prose("essay", 20_000)
    excerpt = " ".join(item.split()[12_345:12_425])
    docs_df = make_docs_df(
        spark, [(1, wrap_in_filler_text(excerpt, 11)), (2, prose(2, 2_000))]
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, make_benchmark_df(spark, [(7, item)])), "doc_id"
    ) == [(1,)]


def test_short_items_require_exact_match_and_trivial_items_are_ignored(spark):
    docs_df = make_docs_df(
        spark, [(1, "Yes: red, green, blue."), (2, "yes red and green and blue")]
    )
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, [(7, "red green blue"), (8, "Yes")])
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(1, 7)]


def test_detects_item_with_high_document_frequency(spark):
    leak = replace_random_words(BENCHMARK_ITEMS[20], 3, 0)
    docs_df = make_docs_df(
        spark, [(n, wrap_in_filler_text(leak if n % 3 else "", n)) for n in range(300)]
    )
    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (n, 20) for n in range(300) if n % 3
    ]


def test_distributed_svd_matches_exact_svd(spark):
    topics = [[f"t{topic}w{n}" for n in range(20)] for topic in range(5)]
    texts = pa.array(
        " ".join(random.Random(n).sample(topics[n % 5], 16)) for n in range(200)
    )
    df = spark.createDataFrame(
        pa.table({"text": texts, "scale": np.ones(200)})
    ).repartition(3)
    space, num_passages = compute_idf_weights(
        df, HashIndex(np.unique(tokenize_normalized(texts).hashes())), 64
    )
    matrix = space.passages(texts).vectors.times_matrix(np.eye(100))
    expected = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).Vh[
        :5
    ]
    actual = fit_truncated_svd(df, space, rank=5, seed=0)
    assert num_passages == 200
    np.testing.assert_allclose(actual @ actual.T, expected.T @ expected, atol=0.01)


def test_latent_space_is_fit_on_all_passages_of_large_corpus(spark, monkeypatch):
    indexes = []
    original_build_index = decontamination._build_index

    def build_and_capture_index(*args):
        indexes.append(original_build_index(*args))
        return indexes[-1]

    monkeypatch.setattr(decontamination, "_build_index", build_and_capture_index)
    words = [f"term{n}" for n in range(12)]
    rng = random.Random(0)
    texts = [
        " ".join([*rng.sample(words[: 3 + n % 10], 3), f"own{n}"])
        for n in range(60_000)
    ]
    docs_df = spark.createDataFrame(pa.table({"text": texts}))
    item = " ".join(words)
    drop_contaminated(
        docs_df, make_benchmark_df(spark, [(7, item)]), LeakSearchConfig(rank=2)
    )

    space, _ = compute_idf_weights(
        docs_df, HashIndex(np.unique(tokenize_normalized(pa.array(words)).hashes())), 64
    )
    matrix = space.passages(pa.array([item, *texts])).vectors.times_matrix(
        np.eye(len(words))
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[1:] /= np.sqrt(len(texts))
    expected = np.linalg.eigh(matrix.T @ matrix).eigenvectors[:, -2:]
    actual = indexes[0].directions
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-4)


@pytest.fixture
def stored_leaks(at_scale, tmp_path):
    """Return a Parquet corpus where document n contains item n and document 0 contains ten items."""
    rows = [(n, wrap_in_filler_text(BENCHMARK_ITEMS[n], n)) for n in range(1, 30)] + [
        (99, prose(99, 200))
    ]
    make_docs_df(at_scale, [(0, " ".join(BENCHMARK_ITEMS[1:11])), *rows]).write.parquet(
        f"{tmp_path}/corpus"
    )
    return at_scale.read.parquet(f"{tmp_path}/corpus")


@pytest.mark.parametrize("blocks_per_pass, scans, joins", [(8, 3, 0), (2, 6, 1)])
def test_benchmark_blocks_share_corpus_scans(
    stored_leaks, tmp_path, blocks_per_pass, scans, joins
):
    spark = stored_leaks.sparkSession
    items = list(enumerate(BENCHMARK_ITEMS))[1:30]
    block_bytes = sum(len(text.encode()) + 8 for _, text in items) // 3 + 1
    search = LeakSearchConfig(block_bytes=block_bytes, blocks_per_pass=blocks_per_pass)
    with recorded(spark, tmp_path) as metrics:
        flagged_df = flag_contaminated(
            stored_leaks, make_benchmark_df(spark, items), search
        )
        actual = collect_sorted_rows(
            flagged_df, "doc_id", "n_items", "item_id", "lcs_share"
        )
    single_item_rows = [(n, 1, n, 1.0) for n in range(1, 30)]
    assert actual == [(0, 10, 10, 1.0), *single_item_rows, (99, 0, None, None)]
    assert len(metrics.scans_of(f"{tmp_path}/corpus")) == scans
    assert sum("Join" in name for name in metrics.operators()) == joins


@pytest.mark.parametrize("operator", [find_leaks, flag_contaminated, drop_contaminated])
def test_search_udf_is_evaluated_once_per_document(stored_leaks, tmp_path, operator):
    spark = stored_leaks.sparkSession
    with recorded(spark, tmp_path) as metrics:
        operator(
            stored_leaks, make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[1])])
        ).collect()
    udf_nodes = [
        node for node in metrics.plans[-1] if node["nodeName"] == "ArrowEvalPython"
    ]
    assert [node["simpleString"].count("pythonUDF") for node in udf_nodes] == [1]


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_bytes=100, blocks_per_pass=2)],
    ids=["one pass", "two passes"],
)
def test_handles_edge_cases_in_corpus_and_benchmark(at_scale, search):
    contaminated_rows = [
        (1, f"{prose(1, 50_000)}\n{BENCHMARK_ITEMS[1].upper()}", None),
        (None, BENCHMARK_ITEMS[2], "a"),
    ] * 2
    docs_df = with_colliding_columns(
        make_docs_df(at_scale, contaminated_rows + make_edge_case_rows()),
        "item_id",
        "cosine",
    )
    items = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark_df = with_colliding_columns(make_benchmark_df(at_scale, items), "doc_id")
    leaks_df = find_leaks(docs_df, benchmark_df, search)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "lcs_share") == [
        (None, None, 1.0),
        (1, 1, 1.0),
    ]

    flagged_rows = flag_contaminated(docs_df, benchmark_df, search).collect()
    assert Counter(row[:3] for row in flagged_rows if row.contaminated) == Counter(
        contaminated_rows
    )
    assert all(row.n_items == row.contaminated for row in flagged_rows)
    assert_input_columns_preserved(flagged_rows)
    clean_df = drop_contaminated(docs_df, benchmark_df, search)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:3] for row in clean_df.collect()) == Counter(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_input_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(make_docs_df(spark, rows), make_benchmark_df(spark, items)).collect()
        == []
    )
