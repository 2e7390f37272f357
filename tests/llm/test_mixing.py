from collections import Counter

import pytest

from staffspan.llm.mixing import MixConfig, mix_sources, plan_mix
from staffspan.llm.queries import source_weights
from tests.checks import collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
    words_of,
)


def make_weights_df(spark, pairs):
    return spark.createDataFrame(pairs, "source string, weight double")


def corpus(**docs_per_source):
    """Build the given number of ten-word documents for each source."""
    sources = [name for name, count in docs_per_source.items() for _ in range(count)]
    return [
        (doc_id, prose(doc_id, 10), source) for doc_id, source in enumerate(sources)
    ]


def test_excess_budget_is_redistributed_from_capped_sources(at_scale):
    # Of 6,000 words, a's share of 3,000 is capped at 200. That raises b's to 3,867, capped at 2,400.
    docs = make_docs_df(at_scale, corpus(a=10, b=120, c=270))
    weights = make_weights_df(
        at_scale, [("a", 3.0), ("b", 2.0), ("c", 1.0), ("absent", 9.0)]
    )
    plan = plan_mix(docs, weights, MixConfig(budget=1.5, max_epochs=2))
    assert collect_sorted_rows(
        plan.groupBy("source", "source_size", "target", "copies").count()
    ) == [
        ("a", 100, 200.0, 2, 10),
        ("b", 1200, 2400.0, 2, 120),
        ("c", 2700, 3400.0, 1, 200),
        ("c", 2700, 3400.0, 2, 70),
    ]


def test_oversized_budget_is_capped_by_max_epochs(spark):
    weights = make_weights_df(spark, [("a", 1.0), ("b", 5.0), ("c", 0.0), ("d", None)])
    docs = make_docs_df(spark, corpus(a=4, b=2, c=1, d=1, e=1))
    mixed = mix_sources(docs, weights, MixConfig(budget=10, max_epochs=2.5))
    assert mixed.columns == docs.columns
    assert collect_sorted_rows(mixed.groupBy("source").count()) == [("a", 10), ("b", 5)]


def test_sampling_is_seeded_and_within_half_a_document_of_target(spark):
    rows = [(n, prose(n, 1 + n % 40), "hot" if n % 3 else None) for n in range(9_000)]
    docs = make_docs_df(spark, rows)
    weights = make_weights_df(spark, [("hot", 0.5), ("hot", 0.5), (None, 1.0)])

    def collect_plan(docs, seed):
        return collect_sorted_rows(
            plan_mix(docs, weights, MixConfig(seed=seed)).drop("text")
        )

    plan = collect_plan(docs, 0)
    sampled_words = Counter()
    assert plan == collect_plan(docs.repartition(5), 0) != collect_plan(docs, 1)
    for _, source, size, _, target, copies in plan:
        sampled_words[source, target] += size * copies
    assert set(sampled_words) == {("hot", 92_250.0), (None, 92_250.0)}
    assert all(
        abs(word_count - target) <= 20
        for (_, target), word_count in sampled_words.items()
    )


def test_plan_includes_all_edge_case_rows(spark):
    docs = with_colliding_columns(
        make_docs_df(spark, make_edge_case_rows()), "size", "copies", "weight"
    )
    rows = plan_mix(
        docs, source_weights(docs), MixConfig(budget=2, max_epochs=2)
    ).collect()
    assert Counter(row[:3] for row in rows) == Counter(make_edge_case_rows())
    assert all((row.size, row.copies) == (len(words_of(row.text)), 2) for row in rows)
    assert_input_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, " ", "a"), (2, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    docs = make_docs_df(spark, rows)
    assert mix_sources(docs, source_weights(docs)).collect() == []


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_docs_df(
        spark, [(1, "", source) for source in (None, "é", "b", "B", "b", "")]
    )
    assert collect_sorted_rows(source_weights(docs)) == [
        (None, 1),
        ("", 3),
        ("B", 1),
        ("b", 2),
        ("é", 3),
    ]
