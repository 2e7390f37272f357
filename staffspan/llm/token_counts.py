"""Trie-based token counting with a unigram language model (Kudo, 2018).

A text is tokenized as its most probable segmentation into vocabulary pieces. Each task builds a
trie of a batch's distinct pre-tokens and runs the Viterbi forward step once per node, so common
prefixes are computed only once. Counts are stored at terminal nodes and summed per text.
"""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from staffspan.llm.frames import with_struct_fields
from staffspan.llm.words import (
    counts_to_offsets,
    concat_texts,
    range_sums,
    run_starts,
    to_struct_array,
    make_text_udf,
)

# Out-of-vocabulary bytes become single tokens, scored this far below the rarest piece.
_FALLBACK_PENALTY = 10.0

# Scores are fixed-point integers, so their sums do not depend on how texts are batched.
_SCORE_SCALE = 10**6
_UNREACHABLE_SCORE = -(2**60)

_ROOT, _DEAD = 0, -1
_SLICE_BYTES = 1 << 22

# Deeper trie levels have too few nodes to benefit from vectorization and are scanned byte by byte.
_SHARED_LEVELS = 128


class Vocabulary:
    """Pieces and their log probabilities, stored as an automaton whose states are piece prefixes.

    In a piece, ``▁`` represents a space.
    """

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        fallback_score = (
            min(log_probabilities.values(), default=0.0) - _FALLBACK_PENALTY
        )
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        for piece, score in log_probabilities.items():
            pieces[piece.replace("▁", " ").encode()] = score
        prefixes = {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        # Number states breadth-first, so the n-th edge in sorted order leads to state n + 1.
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_ids = {prefix: idx for idx, prefix in enumerate([b"", *prefixes])}
        self._edges = np.array(
            [state_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.scores = np.full(len(state_ids) + 1, _UNREACHABLE_SCORE)
        for piece in filter(None, pieces):
            self.scores[state_ids[piece]] = round(pieces[piece] * _SCORE_SCALE)
        self._children = {
            edge: child for child, edge in enumerate(self._edges.tolist(), 1)
        }
        self._listed_scores = self.scores.tolist()
        self.spans_pair = np.zeros(1 << 16, bool)
        self.spans_pair[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if prefix[1:]]
        ] = True

    def advance(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        """Advance each row of ``states`` by the corresponding byte in ``input_bytes``."""
        rows, columns = np.nonzero(states != _DEAD)
        edge_keys = states[rows, columns].astype(np.int64) * 256 + input_bytes[rows]
        edge_idx = np.searchsorted(self._edges[:-1], edge_keys)
        next_states = np.full_like(states, _DEAD)
        next_states[rows, columns] = np.where(
            self._edges[edge_idx] == edge_keys, edge_idx + 1, _DEAD
        )
        return next_states

    def finish(
        self, candidates: list[tuple[int, int, int]], suffix: bytes
    ) -> tuple[int, int]:
        """Resume Viterbi decoding over ``suffix`` and return the best path's token count and score.

        Each candidate is a partial piece: its state, and the best count and score at its start.
        """
        children = self._children
        scores = self._listed_scores
        for byte in suffix:
            candidates = [
                (child, count, score)
                for state, count, score in candidates
                if (child := children.get(state * 256 + byte))
            ]
            state, count, score = max(
                candidates, key=lambda piece: piece[2] + scores[piece[0]]
            )
            candidates.insert(0, (_ROOT, count + 1, score + scores[state]))
        return candidates[0][1:]


def read_pieces(model_file: str) -> dict[str, float]:
    """Load the log probability of each non-special piece from a SentencePiece model.

    Unigram models store log probabilities directly. BPE models store integer ranks instead,
    which are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    normalizer = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * normalizer) for rank, piece in enumerate(ranked, 1)}


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for each full text's most probable segmentation.

    A space is prepended so that the first word is tokenized like any other. Pre-tokens are split
    between bytes that no piece can span, so segmenting them independently gives the best
    segmentation of the full text.

    Null or empty text has no tokens and log probability 0. Rows are processed independently,
    without a shuffle. Empty input returns an empty DataFrame.
    """
    count_batch = partial(_count_batch_tokens, vocabulary=vocabulary)
    count_udf = make_text_udf(
        count_batch, "n_tokens long, log_probability double", _SLICE_BYTES
    )
    return with_struct_fields(docs, count_udf("text"))


def _count_batch_tokens(texts: pa.Array, vocabulary: Vocabulary) -> pa.StructArray:
    raw, text_offsets = concat_texts(texts, b" ")
    split_offsets = _find_pre_token_boundaries(
        np.frombuffer(raw, np.uint8)[: text_offsets[-1] + 1], text_offsets, vocabulary
    )
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(raw)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(split_offsets) - 1, buffers
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    counts, scores = _walk_trie(encoded.dictionary.take(order), vocabulary)

    pre_token_idx = np.argsort(order)[encoded.indices.to_numpy()]
    bounds = np.searchsorted(split_offsets, text_offsets)
    has_text = np.diff(text_offsets) > 1
    counts, scores = (
        range_sums(values[pre_token_idx], bounds) * has_text
        for values in (counts, scores)
    )
    return to_struct_array(
        {"n_tokens": counts, "log_probability": scores / _SCORE_SCALE}
    )


def _find_pre_token_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    is_boundary = np.ones(len(data), bool)
    is_boundary[1:] = ~vocabulary.spans_pair[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _walk_trie(
    pre_tokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's token count and score. ``pre_tokens`` must be sorted and distinct.

    The trie is built breadth-first, with one row per node. Column k describes the node's k-th
    ancestor: its best count and score, and the state of the piece that starts there.
    """
    lengths = pc.binary_length(pre_tokens).to_numpy()
    data = np.frombuffer(pre_tokens.buffers()[2], np.uint8)
    starts = counts_to_offsets(lengths)
    final_counts, final_scores = np.zeros((2, len(lengths)), np.int64)
    active_idx = np.arange(len(lengths))
    node_ids = np.zeros(len(lengths), np.int64)
    states, counts = np.zeros((2, 1, 1), np.int32)
    scores = np.zeros((1, 1), np.int64)
    for depth in range(min(lengths.max(initial=0), _SHARED_LEVELS)):
        edges = node_ids * 256 + data[starts[active_idx] + depth]
        is_new = run_starts(edges)
        node_ids = np.cumsum(is_new) - 1
        parent, input_bytes = np.divmod(edges[is_new], 256)

        states = vocabulary.advance(states[parent], input_bytes)
        width = np.flatnonzero((states != _DEAD).any(axis=0))[-1] + 1
        states = states[:, :width]
        counts = counts[parent, :width]
        scores = scores[parent, :width]
        path_scores = scores + vocabulary.scores[states]
        best_idx = np.arange(len(parent)), path_scores.argmax(axis=1)
        states = np.column_stack([np.full(len(parent), _ROOT, np.int32), states])
        counts = np.column_stack([counts[best_idx] + 1, counts])
        scores = np.column_stack([path_scores[best_idx], scores])

        is_terminal = lengths[active_idx] == depth + 1
        final_counts[active_idx[is_terminal]] = counts[node_ids[is_terminal], 0]
        final_scores[active_idx[is_terminal]] = scores[node_ids[is_terminal], 0]
        active_idx = active_idx[~is_terminal]
        node_ids = node_ids[~is_terminal]
    for idx, row in zip(active_idx, node_ids):
        candidates = list(
            zip(states[row].tolist(), counts[row].tolist(), scores[row].tolist())
        )
        suffix = data[starts[idx] + _SHARED_LEVELS : starts[idx + 1]].tobytes()
        final_counts[idx], final_scores[idx] = vocabulary.finish(candidates, suffix)
    return final_counts, final_scores
