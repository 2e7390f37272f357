"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.llm.frames import with_struct_fields
from staffspan.llm.words import (
    ROLLING_HASH_MULTIPLIER,
    WordSpans,
    hash_spans,
    concat_texts,
    splitmix64,
    range_sums,
    run_starts,
    tokenize_whitespace,
    to_struct_array,
    make_text_udf,
)

SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. Shares are fractions of the characters in a text's words.

    Share thresholds follow Rae et al., "Scaling Language Models" (2021), table A1. The n-gram
    thresholds are doubled because the first occurrence of an n-gram is also counted here.
    """

    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag for each full text, without a shuffle.

    Words are split on ASCII whitespace and compared without normalization. The added columns are:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line, and their ``dup_line_share``;
    * ``n_repeat_words``: words covered by a duplicate n-gram of length ``repeat_window``;
    * ``dup_<n>gram_share`` for each configured n, counting words in overlapping n-grams once;
    * ``base_failed``: too few words, or too many repeated words;
    * ``kept``: not ``base_failed``, and no share exceeds its threshold.

    Null or empty text gets all-zero metrics and fails the minimum word count. Rows are evaluated
    independently, regardless of IDs or duplicate rows. Empty input returns an empty DataFrame.
    """
    rules = rules or RepetitionRules()
    thresholds = {"dup_line_share": rules.max_line_share}
    thresholds |= {
        f"dup_{n}gram_share": max_share
        for n, max_share in sorted(rules.max_ngram_shares.items())
    }
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = [
        *(f"{name} long" for name in count_cols),
        *(f"{name} double" for name in thresholds),
    ]
    compute_metrics = partial(
        measure_repetition,
        window=rules.repeat_window,
        lengths=sorted(rules.max_ngram_shares),
    )
    metrics_udf = make_text_udf(
        lambda texts: to_struct_array(compute_metrics(texts)), ", ".join(schema)
    )

    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    base_failed = (word_count < rules.min_words) | is_repetitive
    passes_filters = ~base_failed
    for share_col, max_share in thresholds.items():
        passes_filters &= F.col(share_col) <= max_share
    metrics_df = with_struct_fields(docs, metrics_udf("text"))
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filters})


def measure_repetition(
    texts: pa.Array, window: int, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute the ``evaluate_repetition`` metrics for a batch of texts, keyed by column name."""
    raw, text_offsets = concat_texts(texts, b"\n")
    data = np.frombuffer(raw, np.uint8)
    words = tokenize_whitespace(texts)
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    continuation_word_idx = (
        np.searchsorted(words.starts, continuation_offsets, "right") - 1
    )
    char_counts = words.lengths - np.bincount(
        continuation_word_idx, minlength=len(words.starts)
    )
    word_chars = range_sums(char_counts, words.bounds)
    symbol_offsets = np.flatnonzero(np.frombuffer(raw.translate(_IS_SYMBOL), bool))
    dup_lines, dup_line_chars = _count_duplicate_lines(
        data, text_offsets, words, char_counts
    )
    dup_masks = dict(find_duplicate_ngrams(words, {window, *lengths}))

    dup_chars = {"dup_line_share": dup_line_chars}
    for n in lengths:
        dup_chars[f"dup_{n}gram_share"] = range_sums(
            char_counts * dup_masks[n], words.bounds
        )
    return {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, text_offsets)),
        "n_dup_lines": dup_lines,
        "n_repeat_words": range_sums(dup_masks[window], words.bounds),
        **{
            name: count / np.maximum(word_chars, 1) for name, count in dup_chars.items()
        },
    }


def find_duplicate_ngrams(
    words: WordSpans, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n with a mask of the words covered by n-grams that repeat within their text.

    The rolling hash is seeded with the text index and extended one word at a time. Unique n-grams
    are pruned, since they cannot be the prefix of a longer duplicate.
    """
    hashes, text_idx = words.hashes(), words.owners()
    text_ends = words.bounds[text_idx + 1]
    starts = np.arange(len(hashes))
    ngram_hashes = splitmix64(text_idx.astype(np.uint64))
    for n in range(1, max(lengths) + 1):
        ngram_hashes = ngram_hashes * ROLLING_HASH_MULTIPLIER + hashes.take(
            starts + (n - 1), mode="clip"
        )
        if n in lengths:
            valid_idx = np.flatnonzero(starts + n <= text_ends[starts])
            order = valid_idx[np.argsort(ngram_hashes[valid_idx])]
            is_run_start = run_starts(ngram_hashes[order])
            dup_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
            starts = starts[dup_idx]
            ngram_hashes = ngram_hashes[dup_idx]
            dup_mask = np.zeros(len(hashes), bool)
            for offset in range(n):
                dup_mask[starts + offset] = True
            yield n, dup_mask


def _count_duplicate_lines(
    data: np.ndarray,
    text_offsets: np.ndarray,
    words: WordSpans,
    char_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count non-blank lines that duplicate an earlier line, and their word characters, per text."""
    newlines = np.flatnonzero(data[: text_offsets[-1] + 1] == ord("\n"))
    bounds = np.searchsorted(newlines, text_offsets)
    text_idx = np.repeat(
        np.arange(len(text_offsets) - 1, dtype=np.uint64), np.diff(bounds)
    )
    hashes = splitmix64(text_idx) * ROLLING_HASH_MULTIPLIER + hash_spans(
        data, newlines[:-1] + 1, np.diff(newlines) - 1
    )
    line_chars = range_sums(char_counts, np.searchsorted(words.starts, newlines))
    line_chars[np.unique(hashes, return_index=True)[1]] = 0
    return range_sums(line_chars > 0, bounds), range_sums(line_chars, bounds)
