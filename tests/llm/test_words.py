"""Test the vectorized helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staffspan.llm.sparse import build_count_matrix
from staffspan.llm.words import (
    HashIndex,
    tokenize_normalized,
    splitmix64,
    iter_text_slices,
    tokenize_whitespace,
)
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("ab \n\x0b\x00é\xa0😀", max_size=40), max_size=6)


def extract_words(words):
    spans = [
        words.data[start : start + length]
        for start, length in zip(words.starts, words.lengths)
    ]
    flat_words = [span.tobytes().decode() for span in spans]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    assert extract_words(words) == list(map(words_of, texts))
    flat_words = sum(extract_words(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(tokenize_whitespace(pa.array(variants)).hashes())) == 100


def test_normalized_tokens_ignore_case_and_punctuation():
    words = tokenize_normalized(pa.array(["“ÉTÉ”—it's\xa0¿Qué?", "...", "5€"]))
    assert extract_words(words) == [["été", "it", "s", "qué"], [], ["5€"]]


def test_slicing_does_not_split_texts():
    slices = iter_text_slices(
        pa.array(["ab", None, "c" * 50, "d", "e"]), slice_bytes=10
    )
    assert [text_slice.to_pylist() for text_slice in slices] == [
        ["ab", ""],
        ["c" * 50, "d", "e"],
    ]


def test_hash_index_finds_exactly_the_indexed_hashes():
    hashes = splitmix64(np.arange(20_000, dtype=np.uint64))
    for index_size in (0, 1, 5_000):
        index = HashIndex(hashes[:index_size])
        query_positions, index_positions = index.find(hashes)
        assert query_positions.tolist() == list(range(index_size))
        assert (index.hashes[index_positions] == hashes[:index_size]).all()


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 900, 3_000)
    columns = rng.integers(0, 7, 3_000)
    dense = np.zeros((1_000, 7))
    np.add.at(dense, (rows, columns), 1)
    sparse = build_count_matrix(rows, columns, dense.shape)
    other = rng.random((7, 3))
    np.testing.assert_allclose(sparse.times_matrix(other), dense @ other)
    np.testing.assert_allclose(sparse.times_vector(other[:, 0]), dense @ other[:, 0])
    np.testing.assert_allclose(sparse.transposed().times_matrix(dense), dense.T @ dense)
