"""Executor-side helpers for the Jaccard join: shingling and per-tile matrix multiplication."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffspan.llm.words import (
    ROLLING_HASH_MULTIPLIER,
    counts_to_offsets,
    splitmix64,
    places,
    run_starts,
    sorted_sets,
    tokenize_whitespace,
)

_SLAB_COLUMNS = 2048


def shingle_sets(texts: pa.Array, length: int) -> pa.ListArray:
    """Return the distinct hashes of each text's ``length``-word shingles, after ASCII lowercasing.

    A text shorter than ``length`` words produces one shingle, and a text with no words has none.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    hashes = words.hashes()
    word_counts = words.counts()
    shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    starts = np.repeat(words.bounds[:-1], shingle_counts) + places(shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    shingle_hashes = hashes[starts]
    for offset in range(1, length):
        extended = shingle_hashes * ROLLING_HASH_MULTIPLIER + hashes.take(
            starts + offset, mode="clip"
        )
        shingle_hashes = np.where(offset < text_lengths, extended, shingle_hashes)
    return sorted_sets(splitmix64(shingle_hashes), counts_to_offsets(shingle_counts))


class Tile(NamedTuple):
    """A block of document-shingle matrix rows. ``probing`` rows are multiplied by ``probed``."""

    doc_ids: np.ndarray
    probing: np.ndarray
    probed: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    def links(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and overlap of each pair with Jaccard similarity >= ``threshold``.

        Overlaps accumulate over blocks of shared columns. A pair's set sizes determine its minimum
        required overlap, and a row is pruned once none of its pairs can reach that minimum.
        """
        rows, columns = self._shared_entries()
        left = np.flatnonzero(self.probing)
        right = np.flatnonzero(self.probed)
        overlap_ratio = threshold / (1 + threshold)
        size_sums = np.add.outer(self.sizes[left], self.sizes[right])
        min_overlaps = -(
            -size_sums * overlap_ratio.numerator // overlap_ratio.denominator
        )
        min_overlaps[np.equal.outer(self.doc_ids[left], self.doc_ids[right])] = (
            len(self.shingles) + 1
        )
        overlaps = np.zeros_like(min_overlaps)
        remaining = np.bincount(rows, minlength=len(self.sizes))
        block_offsets = [
            *np.flatnonzero(run_starts(columns // _SLAB_COLUMNS)),
            len(columns),
        ]
        for start, end in zip(block_offsets, block_offsets[1:]):
            is_candidate = (
                overlaps + np.minimum.outer(remaining[left], remaining[right])
                >= min_overlaps
            )
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            if not (left_mask.all() and right_mask.all()):
                left = left[left_mask]
                right = right[right_mask]
                keep_idx = np.ix_(left_mask, right_mask)
                overlaps = overlaps[keep_idx]
                min_overlaps = min_overlaps[keep_idx]
            block = np.zeros(
                (len(self.sizes), columns[end - 1] % _SLAB_COLUMNS + 1), np.float32
            )
            block[rows[start:end], columns[start:end] % _SLAB_COLUMNS] = 1
            overlaps += (block[left] @ block[right].T).astype(np.int64)
            remaining -= np.bincount(rows[start:end], minlength=len(self.sizes))
        left_idx, right_idx = np.divmod(
            np.flatnonzero(overlaps >= min_overlaps), len(right)
        )
        return left[left_idx], right[right_idx], overlaps[left_idx, right_idx]

    def forest(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return each document ID and the minimum ID in its connected component within the tile."""
        doc_ids, node_ids = np.unique(self.doc_ids, return_inverse=True)
        src, dst, _ = self.links(threshold)
        src = node_ids[src]
        dst = node_ids[dst]
        root = np.arange(len(doc_ids))
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
            unmerged = root[src] != root[dst]
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
        return doc_ids, doc_ids[root]

    def _shared_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return row and column indices of shingles found in multiple rows, sorted by column."""
        order = np.argsort(self.shingles)
        is_run_start = run_starts(self.shingles[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return rows[order[is_shared]], np.cumsum(is_run_start[is_shared]) - 1


def iter_tiles(tile_rows: pa.ListArray) -> Iterator[Tile]:
    """Yield a tile for each list of ``(doc_id, probing, probed, shingles)`` structs."""
    rows = tile_rows.flatten()
    columns = [
        rows.field(name).to_numpy(False) for name in ("doc_id", "probing", "probed")
    ]
    sizes = pc.list_value_length(rows.field("shingles")).to_numpy().astype(np.int64)
    shingles = rows.field("shingles").flatten().to_numpy()
    shingle_offsets = counts_to_offsets(sizes)
    tile_offsets = counts_to_offsets(pc.list_value_length(tile_rows).to_numpy())
    for start, end in zip(tile_offsets, tile_offsets[1:]):
        tile_columns = (column[start:end] for column in (*columns, sizes))
        yield Tile(
            *tile_columns, shingles[shingle_offsets[start] : shingle_offsets[end]]
        )
