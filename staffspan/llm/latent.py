"""TF-IDF vectors of overlapping passages, and latent semantic analysis via distributed SVD."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffspan.llm.sparse import SparseMatrix, build_count_matrix
from staffspan.llm.words import (
    HashIndex,
    tokenize_normalized,
    counts_to_offsets,
    places,
    configure_arrow_batch_size,
    iter_text_slices,
    make_text_udf,
)

_OVERSAMPLING = 16
_POWER_PASSES = 2

# Partial products are split into stripes of this many terms, each summed by a separate task.
_STRIPE_TERMS = 64

# Each task emits a full terms-by-components matrix, so cap the number of tasks per core.
_TASKS_PER_CORE = 2

_ALL_PASSAGES = -1


class Passages(NamedTuple):
    """Passages extracted from a batch of texts.

    Each passage has a row in ``vectors``, a text index in ``owners`` and a starting word offset in
    ``firsts``. ``words`` holds the word hashes of each text.
    """

    vectors: SparseMatrix
    owners: np.ndarray
    firsts: np.ndarray
    words: list[np.ndarray]


@dataclass(frozen=True)
class TermSpace:
    """Vocabulary and term weights for vectorizing passages.

    Passages are windows of ``passage_words`` words with 50% overlap. Term frequency is binary: an
    entry is the term's weight if the passage contains it, and zero otherwise.
    """

    terms: HashIndex
    weights: np.ndarray
    passage_words: int

    def passages(self, texts: pa.Array) -> Passages:
        words = tokenize_normalized(texts)
        stride = self.passage_words // 2
        hashes = words.hashes()
        word_counts = words.counts()
        passage_counts = np.maximum((word_counts - 1) // stride, word_counts > 0)
        offsets = counts_to_offsets(passage_counts)
        positions, term_ids = self.terms.find(hashes)
        text_idx = words.owners()[positions]
        stride_idx = (positions - words.bounds[text_idx]) // stride
        left_passage = np.maximum(stride_idx - 1, 0)
        right_passage = np.minimum(stride_idx, passage_counts[text_idx] - 1)
        rows = np.concatenate(
            [offsets[text_idx] + left_passage, offsets[text_idx] + right_passage]
        )
        term_counts = build_count_matrix(
            rows, np.tile(term_ids, 2), (offsets[-1], len(self.terms))
        )
        return Passages(
            term_counts._replace(values=self.weights[term_counts.columns]),
            np.repeat(np.arange(len(texts)), passage_counts),
            places(passage_counts) * stride,
            np.split(hashes, words.bounds[1:-1]),
        )


def compute_idf_weights(
    docs: DataFrame, vocabulary: HashIndex, passage_words: int
) -> tuple[TermSpace, int]:
    """Compute IDF weights over all passages, and return the term space and the passage count.

    A term that occurs in no passage cannot match anything, so it gets zero weight.
    """
    space = TermSpace(vocabulary, np.ones(len(vocabulary), np.float32), passage_words)

    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                vectors = space.passages(texts).vectors
                counts += np.bincount(vectors.columns, minlength=len(counts))
                counts[_ALL_PASSAGES] += vectors.shape[0]
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"term": nonzero_idx, "passages": counts[nonzero_idx]})

    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        count_passages, "term long, passages long"
    )
    totals = np.zeros(len(vocabulary) + 1, np.int64)
    for term_id, n_passages in partial_counts.groupBy("term").sum("passages").collect():
        totals[term_id] = n_passages
    n_passages = totals[_ALL_PASSAGES]
    passage_freqs = totals[:_ALL_PASSAGES]
    weights = (passage_freqs > 0) * (1 + np.log((n_passages + 1) / (passage_freqs + 1)))
    return replace(space, weights=weights.astype(np.float32)), int(n_passages)


def pack_passages(space: TermSpace) -> Column:
    """Serialize each ``text`` to a binary ``passages`` column, so fitting can skip tokenization.

    Each passage is encoded as its 1-based term ids followed by a 0 terminator.
    """

    def pack(texts: pa.Array) -> pa.Array:
        vectors, text_idx, _, _ = space.passages(texts)
        encoded = np.zeros(len(vectors.rows) + len(text_idx), _term_id_dtype(space))
        encoded[np.arange(len(vectors.rows)) + vectors.rows] = vectors.columns + 1
        passage_offsets = np.append(0, np.flatnonzero(encoded == 0) + 1)
        text_offsets = passage_offsets[
            np.searchsorted(text_idx, np.arange(len(texts) + 1))
        ]
        return pa.array(
            [encoded[a:b].tobytes() for a, b in zip(text_offsets, text_offsets[1:])],
            pa.binary(),
        )

    return make_text_udf(pack, "binary")("text").alias("passages")


def fit_truncated_svd(
    texts: DataFrame,
    space: TermSpace,
    rank: int,
    seed: int,
    packed: DataFrame | None = None,
    term_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the top ``rank`` right singular vectors of the passage-term matrix.

    Passages come from two materialized tables: ``texts``, which has a ``text`` column, and
    optionally ``packed``, which has the output of ``pack_passages``. Each passage vector is
    restricted to ``term_ids`` (all terms by default) and rescaled so that its L2 norm is its text's
    ``scale``. Uses the randomized range finder of Halko, Martinsson and Tropp (2011), so only
    terms-by-components matrices leave the executors.
    """
    term_ids = np.arange(len(space.terms)) if term_ids is None else term_ids
    passages = texts.select(pack_passages(space), "scale")
    passages = passages if packed is None else packed.unionByName(passages)
    passages = passages.coalesce(
        _TASKS_PER_CORE * passages.sparkSession.sparkContext.defaultParallelism
    )
    sketch_size = min(rank + _OVERSAMPLING, len(term_ids))
    sketch = np.random.default_rng(seed).standard_normal((len(term_ids), sketch_size))
    for _ in range(_POWER_PASSES + 1):
        basis = np.linalg.qr(sketch).Q.astype(np.float32, order="C")
        sketch = _multiply_gram_matrix(passages, space, term_ids, basis)
    _, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    return (basis @ eigenvectors[:, ::-1][:, :rank]).astype(np.float32, order="C")


def _term_id_dtype(space: TermSpace) -> np.dtype:
    return np.min_scalar_type(len(space.terms))


def _unpack_passages(
    packed: pa.Array, space: TermSpace
) -> tuple[SparseMatrix, np.ndarray]:
    """Deserialize ``pack_passages`` output into passage vectors and their text indices."""
    buffers = packed.to_pylist()
    encoded = np.frombuffer(b"".join(buffers), _term_id_dtype(space))
    passage_ends = np.flatnonzero(encoded == 0)
    term_positions = np.flatnonzero(encoded)
    rows = term_positions - np.arange(len(term_positions))
    columns = encoded[term_positions].astype(np.int64) - 1
    vectors = SparseMatrix(
        rows, columns, space.weights[columns], (len(passage_ends), len(space.terms))
    )
    text_ends = np.cumsum([len(buffer) for buffer in buffers]) // encoded.itemsize
    return vectors, np.searchsorted(text_ends, passage_ends, "right")


def _multiply_gram_matrix(
    passages: DataFrame, space: TermSpace, term_ids: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where A has a row per passage and a column per term id."""
    stripe_starts = np.arange(0, len(basis), _STRIPE_TERMS)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            scales = batch["scale"].to_numpy()
            for chunk in iter_text_slices(batch["passages"]):
                vectors, text_idx = _unpack_passages(chunk, space)
                vectors = vectors.only_columns(term_ids)
                squared_norms = np.maximum(vectors.row_sums(vectors.values**2), 1e-12)
                row_weights = (scales[text_idx] ** 2 / squared_norms).astype(
                    np.float32
                )[:, None]
                total += vectors.transposed().times_matrix(
                    vectors.times_matrix(basis) * row_weights
                )
                scales = scales[len(chunk) :]
        if total.any():
            stripes = [
                stripe.tobytes() for stripe in np.split(total, stripe_starts[1:])
            ]
            yield pa.record_batch({"first": stripe_starts, "cells": stripes})

    def sum_stripes(cells: pa.Array) -> bytes:
        return sum(np.frombuffer(stripe.as_buffer()) for stripe in cells).tobytes()

    stripe_sum = F.arrow_udf(sum_stripes, "binary")("cells")
    partial_products = passages.mapInArrow(
        multiply_partition, "first long, cells binary"
    )
    product = np.zeros(basis.shape)
    for start, cells in partial_products.groupBy("first").agg(stripe_sum).collect():
        product[start : start + _STRIPE_TERMS] = np.frombuffer(cells).reshape(
            -1, basis.shape[1]
        )
    return product
