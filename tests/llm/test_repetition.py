from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staffspan.llm.repetition import evaluate_repetition, measure_repetition
from tests.checks import collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
    words_of,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "b ", "A", "é#", "\n", "\n", "\r", "<long-word> "]
)


def brute_force(text):
    words, lines = words_of(text), text.split("\n")
    word_chars = sum(map(len, words))

    def get_repeated_ngram_words(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        return [words[i] for i in {i + offset for i in starts for offset in range(n)}]

    duplicate_lines = [
        line for i, line in enumerate(lines) if words_of(line) and line in lines[:i]
    ]
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(get_repeated_ngram_words(3)),
        "dup_line_share": len("".join(words_of(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        "dup_2gram_share": len("".join(get_repeated_ngram_words(2)))
        / max(word_chars, 1),
        "dup_5gram_share": len("".join(get_repeated_ngram_words(5)))
        / max(word_chars, 1),
    }


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=5))
def test_metrics_match_brute_force(texts):
    texts = texts + texts[:1]
    metrics = measure_repetition(pa.array(texts, pa.string()), window=3, lengths=[2, 5])
    assert pa.table(metrics).to_pylist() == list(map(brute_force, texts))


def test_each_rule_rejects_independently(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n:03}" for n in range(count))

    texts = [
        make_distinct_words(50),
        make_distinct_words(49),
        make_distinct_words(50) + " a" * 50,
        make_distinct_words(50) + " a" * 51,
        make_distinct_words(100) + " " + make_distinct_words(20),
        "".join(f"w{n}\nSubscribe\n" for n in range(40)),
    ]
    result = evaluate_repetition(make_docs_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, True, False),
        (4, False, False),
        (5, False, False),
    ]


def test_edge_case_rows_are_evaluated_on_full_text(spark):
    late_repetition_row = (1, prose(1, 30_000) + " " + prose(1, 30_000), "odd")
    docs = with_colliding_columns(
        make_docs_df(spark, [late_repetition_row, *make_edge_case_rows()]),
        "kept",
        "n_words",
    )
    rows = evaluate_repetition(docs).collect()
    assert [row[:3] for row in rows] == [late_repetition_row, *make_edge_case_rows()]
    assert [row.n_words for row in rows] == [len(words_of(row.text)) for row in rows]
    assert [row.doc_id for row in rows if row.kept] == [9005, 9010, 9010, None]
    assert_input_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(make_docs_df(spark, [])).collect() == []
