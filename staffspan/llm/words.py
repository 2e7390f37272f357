"""Vectorized tokenization and hashing of text batches in a task, with no Python object per word."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from staffspan.llm.frames import WHITESPACE

# Odd multiplier for rolling hashes: 2^64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SLICE_BYTES = 1 << 19
SPACE_BYTE = ord(" ")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _make_space_translation(characters: str) -> bytes:
    return bytes.maketrans(characters.encode(), b" " * len(characters))


_WHITESPACE_TRANSLATION = _make_space_translation(WHITESPACE)
_WHITESPACE_AND_PUNCTUATION_TRANSLATION = _make_space_translation(
    WHITESPACE + string.punctuation
)


class WordSpans(NamedTuple):
    """Byte spans in ``data`` of the words in a batch of texts.

    Text ``n`` contains the words from ``bounds[n]`` to ``bounds[n + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def in_segments(self, max_words: int) -> tuple[Self, np.ndarray]:
        """Split each text evenly into segments of at most ``max_words`` words. Return the spans
        grouped by segment and each text's segment offsets. A text with no words has one segment.
        """
        counts = self.counts()
        num_segments = np.maximum(-(-counts // max_words), 1)
        text_idx = np.repeat(np.arange(len(counts)), num_segments)
        starts = (
            self.bounds[text_idx]
            + places(num_segments) * counts[text_idx] // num_segments[text_idx]
        )
        return self._replace(
            bounds=np.append(starts, self.bounds[-1])
        ), counts_to_offsets(num_segments)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB instead of 64 MB, unless the session already sets a limit.

    An executor holds several copies of each batch in off-heap memory that Spark does not track.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that processes each batch in small slices of whole texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    configure_arrow_batch_size(SparkSession.active())
    udf = F.arrow_udf(apply, return_type)
    return lambda text: udf(F.make_valid_utf8(text))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each. Nulls become ``""``."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    boundaries = [
        0,
        *np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1,
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def concat_texts(texts: pa.Array, sep: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each prefixed with the byte ``sep``, and return the buffer and offsets.

    The offsets mark each prefix and the end of the last text. The buffer is padded with eight
    more separators so that an 8-byte read is safe at any position in a text.
    """
    parts = texts.cast(pa.large_binary()).to_pylist()
    return sep.join([b"", *parts, sep * 8]), counts_to_offsets(
        [len(part) + 1 for part in parts]
    )


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    raw, offsets = concat_texts(texts, b" ")
    return _split_on_spaces(
        np.frombuffer(raw.translate(_WHITESPACE_TRANSLATION), np.uint8), offsets
    )


def tokenize_normalized(texts: pa.Array) -> WordSpans:
    """Lower-case texts and split them into words on whitespace and punctuation."""
    raw, offsets = concat_texts(pc.utf8_lower(texts), b" ")
    data = np.frombuffer(
        raw.translate(_WHITESPACE_AND_PUNCTUATION_TRANSLATION), np.uint8
    ).copy()
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces and punctuation with E2 80.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data == 0xE2)
    punct = punct[data[punct + 1] == 0x80]
    data[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
        SPACE_BYTE
    )
    return _split_on_spaces(data, offsets)


def _split_on_spaces(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    in_word = data != SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) >> 3
        span = np.repeat(long_spans, tail_counts)
        offset = 8 * (places(tail_counts) + 1)
        tails = (
            blocks[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
        )
        tails = splitmix64(tails + offset.astype(np.uint64) * ROLLING_HASH_MULTIPLIER)
        hashes[long_spans] += range_sums(tails, counts_to_offsets(tail_counts))
    return splitmix64(hashes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive range lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its range, given consecutive range lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean ``values`` over each range. Empty ranges sum to zero."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def sorted_sets(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the distinct hashes of each range as Spark longs in ascending order."""
    values = hashes.astype(np.int64)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_starts(values)
    is_first[offsets[offsets < len(values)]] = True
    return pa.ListArray.from_arrays(
        counts_to_offsets(range_sums(is_first, offsets)), values[is_first]
    )


def to_struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class HashIndex:
    """Static index of distinct hashes. Lookups take one probe, or a binary search on collision."""

    _SHARED = -2

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes.astype(np.uint64))
        self._shift = 64 - (len(hashes).bit_length() + 4)
        slots = (self.hashes >> self._shift).view(np.int64)
        self._table = np.full(1 << (64 - self._shift), -1, np.int32)
        self._table[slots] = np.arange(len(slots))
        self._table[slots[~run_starts(slots)]] = self._SHARED

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in ``hashes`` and its index in ``self.hashes``."""
        candidates = self._table[(hashes >> self._shift).view(np.int64)]
        query_indices = np.flatnonzero(candidates != -1)
        candidates = candidates[query_indices].astype(np.int64)
        queries = hashes[query_indices]
        collisions = np.flatnonzero(candidates == self._SHARED)
        candidates[collisions] = np.searchsorted(self.hashes[:-1], queries[collisions])
        is_match = self.hashes[candidates] == queries
        return query_indices[is_match], candidates[is_match]
