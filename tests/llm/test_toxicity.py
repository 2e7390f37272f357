"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import random

import numpy as np
import pytest

from staffspan.llm.queries import read_table
from staffspan.llm.toxicity import drop_toxic, fit_severity, score_toxicity
from tests.checks import collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_docs_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)

INSULTS = {
    1: ["snarkle", "grumpo"],
    2: ["blightor", "wretchix"],
    3: ["xarvexa", "xarvexum"],
}


def make_graded_text(seed, grade, words=80):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for position in rng.sample(range(words), words // 20 if grade else 0):
        tokens[position] = rng.choice(INSULTS[grade])
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_graded_text(n, n % 4)) for n in range(600)] + make_edge_case_rows()
    grades = [(n, n % 4) for n in range(600)] + [
        (row[0], 0) for row in make_edge_case_rows()
    ]
    docs = with_colliding_columns(make_docs_df(spark, rows), "grade")
    return fit_severity(
        docs, with_colliding_columns(make_labels_df(spark, "grade", grades)), "grade"
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    docs = make_docs_df(
        spark, [(n, make_graded_text(n, n % 4)) for n in range(1_000, 1_400)]
    )
    scored = score_toxicity(docs, model).toPandas()
    true_grades = scored.doc_id % 4
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert (scored.grade == true_grades).mean() >= 0.9
    assert (scored.toxic == (true_grades > 0)).mean() >= 0.95
    assert scored.severity.groupby(true_grades).mean().tolist() == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )


def test_detection_is_robust_to_case_punctuation_and_suffix_changes(spark, model):
    text = (
        make_graded_text(5_000, 3)
        .replace("xarvexa", "XARVEXA!!")
        .replace("xarvexum", "“xarvexish”")
    )
    assert score_toxicity(make_docs_df(spark, [(1, text)]), model).first().toxic


def test_long_document_is_scored_by_its_most_toxic_section(spark, model):
    clean_text = prose("book", 500_000)
    toxic_text = make_graded_text(1, 3, words=200)
    texts = [
        clean_text,
        None,
        f"{toxic_text} {clean_text}",
        "",
        f"{clean_text} {toxic_text}",
    ]
    scored = score_toxicity(make_docs_df(spark, enumerate(texts)), model)
    assert collect_sorted_rows(scored.where("toxic"), "doc_id") == [(2,), (4,)]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity(docs, labels.where("doc_id % 4 != 0"), "toxic")
    held_out_labels = labels.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    scored = (
        score_toxicity(docs.join(held_out_labels, "doc_id"), model)
        .select("toxic", "truth")
        .toPandas()
    )
    assert scored.toxic[scored.truth].mean() >= 0.9
    assert scored.toxic[~scored.truth].mean() <= 0.01


def test_edge_case_rows_are_scored_and_retained(spark, model):
    toxic_row = (1, make_graded_text(1, 3, words=40_000), "long")
    docs = with_colliding_columns(
        make_docs_df(spark, [toxic_row, *make_edge_case_rows()]), "severity", "toxic"
    )
    rows = score_toxicity(docs, model).collect()
    assert [row.toxic for row in rows] == [True] + [False] * len(make_edge_case_rows())
    assert_input_columns_preserved(rows)
    assert drop_toxic(docs, model).collect() == docs.collect()[1:]
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize("grades, expected", [([], (0.0, 0)), ([(1, 2)], (2.0, 2))])
def test_empty_or_single_class_labels_produce_constant_model(spark, grades, expected):
    docs = make_docs_df(spark, [(1, "a"), (2, None)])
    model = fit_severity(docs, make_labels_df(spark, "grade", grades), "grade")
    assert (
        collect_sorted_rows(score_toxicity(docs, model), "severity", "grade")
        == [expected] * 2
    )
