"""Tests for quality scoring. The low-quality texts are synthetic and deliberately corrupted."""

import numpy as np
import pytest

from staffspan.llm.learning import sigmoid
from staffspan.llm.quality import fit_quality, score_quality
from staffspan.llm.text_statistics import STATISTICS, text_statistics
from tests.checks import collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_docs_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)


def make_styled_text(seed):
    """Generate plain, uppercase or symbol-heavy text. Only the last two combined count as low quality."""
    text = prose(seed, 30 + seed % 50)
    text = text.upper() if seed % 2 else text
    return text.replace(" ", "# ") if seed % 4 >= 2 else text


@pytest.fixture(scope="module")
def model(spark):
    docs = make_docs_df(
        spark, [(n, make_styled_text(n)) for n in range(400)] + make_edge_case_rows()
    )
    label_rows = [(n, int(n % 4 != 3)) for n in range(400)] + [(9000, 1), (9001, None)]
    return fit_quality(
        with_colliding_columns(docs), make_labels_df(spark, "good", label_rows), "good"
    )


def test_statistics_for_short_and_null_text(spark):
    texts = ["No no NO, 7 $ ok!\nok", None]
    short_row, null_row = (
        make_docs_df(spark, enumerate(texts)).select(text_statistics("text")).collect()
    )
    assert null_row[0].asDict() == dict.fromkeys(STATISTICS, 0)
    assert short_row[0].asDict() == dict.fromkeys(STATISTICS, 0) | {
        "words": 7,
        "word_length": 2,
        "words_per_line": 3.5,
        "real_word_share": 6 / 7,
        "distinct_word_share": 3 / 6,
        "stutter_share": 3 / 6,
        "capital_share": 3 / 14,
        **dict.fromkeys(["symbol_share", "digit_share", "pause_share"], 1 / 14),
        "exclamation_share": 1 / 14,
    }


def test_model_learns_conjunction_with_few_rules(spark, model):
    assert 1 <= len(model.weights) <= 10 and " and " in str(model)
    docs = make_docs_df(spark, [(n, make_styled_text(n)) for n in range(1_000, 1_200)])
    scores = collect_sorted_rows(score_quality(docs, model), "doc_id", "score")
    assert [score > 0.5 for _, score in scores] == [n % 4 != 3 for n, _ in scores]


def test_share_statistics_are_stable_across_text_lengths(spark):
    texts = [prose("page", 2_000), None, prose("book", 200_000), ""]
    short_row, _, long_row, _ = (
        make_docs_df(spark, enumerate(texts)).select(text_statistics("text")).collect()
    )
    for name in STATISTICS:
        if name.endswith("_share"):
            assert long_row[0][name] == pytest.approx(
                short_row[0][name], abs=0.03
            ), name


def test_model_trained_on_short_texts_generalizes_to_long_documents(spark):
    def make_repetitive_text(seed, word_count):
        return " ".join([prose(seed, 25)] * (word_count // 25))

    rows = [
        (n, (prose if n % 2 else make_repetitive_text)(n, 100 + 2 * n))
        for n in range(200)
    ]
    labels = make_labels_df(spark, "good", [(n, n % 2) for n in range(200)])
    model = fit_quality(make_docs_df(spark, rows), labels, "good")
    late_repetition_text = (
        f"{prose('start', 2_000)} {make_repetitive_text('end', 200_000)}"
    )
    long_docs = make_docs_df(
        spark, enumerate([prose("book", 200_000), late_repetition_text])
    )
    clean_row, repetitive_row = collect_sorted_rows(
        score_quality(long_docs, model), "doc_id", "score"
    )
    assert clean_row[1] > 0.9 and repetitive_row[1] < 0.1


def test_compiled_rules_match_fitted_rules_on_edge_case_rows(spark, model):
    rows = [(n, make_styled_text(n), None) for n in range(8)] + make_edge_case_rows()
    docs = with_colliding_columns(make_docs_df(spark, rows), "score")
    features = (
        docs.select(text_statistics("text").alias("all")).select("all.*").toPandas()
    )
    rule_log_odds = sum(
        weight * rule.holds(features) for rule, weight in model.weights.items()
    )
    scored = score_quality(docs, model).collect()
    assert [row[:3] for row in scored] == rows
    np.testing.assert_allclose(
        [row.score for row in scored], sigmoid(model.intercept + rule_log_odds)
    )
    assert_input_columns_preserved(scored)
    assert score_quality(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize("marks, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_empty_or_single_class_labels_produce_constant_score(spark, marks, score):
    docs = make_docs_df(spark, [(1, "a"), (2, None)])
    model = fit_quality(docs, make_labels_df(spark, "good", marks), "good")
    assert (
        collect_sorted_rows(score_quality(docs, model), "score")
        == [(pytest.approx(score),)] * 2
    )
