"""Document-level text quality features that are independent of language and length."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from staffspan.llm.repetition import find_duplicate_ngrams, measure_repetition
from staffspan.llm.words import (
    tokenize_normalized,
    concat_texts,
    range_sums,
    run_starts,
    sorted_sets,
    to_struct_array,
    make_text_udf,
)

# Words and short phrases naturally repeat more in longer texts (Heaps' law). To avoid length bias,
# count them within segments of at most this many words, then sum over each text's segments.
_SEGMENT_WORDS = 500

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "pause_share": ".,;:",
    "exclamation_share": "!?",
}

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "real_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeat_word_share",
    "dup_line_share",
    "dup_10gram_share",
    "symbol_share",
    *_CHARACTER_CLASSES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of all ``STATISTICS``. Every field is 0 for null or empty text."""
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    metrics = measure_repetition(texts, window=10, lengths=[10])
    word_counts = np.maximum(metrics["n_words"], 1)
    char_counts = np.maximum(metrics["word_chars"], 1)
    raw, text_offsets = concat_texts(texts, b"\n")

    def count_chars(charset: str) -> np.ndarray:
        mask = raw.translate(bytes(chr(byte) in charset for byte in range(256)))
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), text_offsets)
        )

    tokens = tokenize_normalized(texts)
    hashes = tokens.hashes()
    token_counts = np.maximum(tokens.counts(), 1)
    segments, bounds = tokens.in_segments(_SEGMENT_WORDS)
    distinct_counts = np.diff(
        sorted_sets(hashes, segments.bounds).offsets.to_numpy()[bounds]
    )
    _, dup_trigram_mask = next(find_duplicate_ngrams(segments, {3}))
    is_consecutive_dup = ~run_starts(hashes) & ~run_starts(tokens.owners())
    metrics |= {
        "words": metrics["n_words"].astype(float),
        "word_length": metrics["word_chars"] / word_counts,
        "words_per_line": metrics["n_words"] / count_chars("\n"),
        "real_word_share": tokens.counts() / word_counts,
        "distinct_word_share": distinct_counts / token_counts,
        "stutter_share": range_sums(is_consecutive_dup, tokens.bounds) / token_counts,
        "repeat_word_share": range_sums(dup_trigram_mask, tokens.bounds) / token_counts,
        "symbol_share": metrics["n_symbols"] / char_counts,
        **{
            name: count_chars(charset) / char_counts
            for name, charset in _CHARACTER_CLASSES.items()
        },
    }
    return to_struct_array({name: metrics[name] for name in STATISTICS})
