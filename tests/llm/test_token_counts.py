import os

import pytest
from tokenizers import Tokenizer, models

from staffspan.llm.queries import TOKENIZER_MODEL_FILE
from staffspan.llm.token_counts import Vocabulary, count_tokens, read_pieces
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)

UNIGRAM_VOCAB = {
    "▁": -2.0,
    "a": -3.1,
    "b": -3.2,
    "ab": -4.03,
    "▁a": -2.504,
    "bab": -3.0005,
    "b▁b": -1.7,
}


def find_best_segmentation(text, pieces):
    """Return the log probability and token count from an independent Viterbi search of the full text."""
    fallback_score = min(pieces.values()) - 10
    data = f" {text}".encode() if text else b""
    scores = {bytes([byte]): fallback_score for byte in range(256)}
    scores |= {
        piece.replace("▁", " ").encode(): score for piece, score in pieces.items()
    }
    best = [(0.0, 0)]
    max_piece_length = max(map(len, scores))
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(end - max_piece_length, 0), end)
            if data[start:end] in scores
        )
        best.append(
            max(
                (best[start][0] + scores[data[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1]


def test_prefers_most_probable_segmentation_over_greedy(spark):
    vocabulary = Vocabulary({"▁a": -1, "▁ab": -2, "bcd": -1, "c": -3, "d": -3})
    row = count_tokens(make_docs_df(spark, [(1, "abcd")]), vocabulary).first()
    assert (row.n_tokens, row.log_probability) == (2, -2.0)


def test_counts_match_full_text_viterbi_search(spark):
    def make_text(seed):
        return "".join(
            "ab ba"[ord(character) % 5] for character in prose(seed, seed % 9)
        )

    rows = [(n, make_text(n), None) for n in range(200)] + make_edge_case_rows()
    docs = with_colliding_columns(make_docs_df(spark, rows), "n_tokens")
    result = count_tokens(docs, Vocabulary(UNIGRAM_VOCAB)).collect()
    assert [row[:3] for row in result] == rows
    for row in result:
        assert (row.log_probability, row.n_tokens) == pytest.approx(
            find_best_segmentation(row.text, UNIGRAM_VOCAB)
        )
    assert_input_columns_preserved(result)


def test_long_words_are_segmented_exactly(spark):
    rows = [
        (length, ("bab" * length)[:length]) for length in (*range(120, 135), 100_000)
    ]
    for row in count_tokens(
        make_docs_df(spark, rows), Vocabulary(UNIGRAM_VOCAB | {"abb": -2.2})
    ).collect():
        expected = find_best_segmentation(row.text, UNIGRAM_VOCAB | {"abb": -2.2})
        assert (row.log_probability, row.n_tokens) == pytest.approx(expected, rel=1e-9)


def test_counts_match_reference_unigram_tokenizer(spark, small_dir):
    pieces = read_pieces(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )
    byte_fallback_pieces = [
        (f"<0x{byte:02X}>", min(pieces.values())) for byte in range(256)
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", 0.0), *byte_fallback_pieces, *pieces.items()], 0, True
        )
    )
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for row in count_tokens(docs, Vocabulary(pieces)).collect():
        assert row.n_tokens == len(
            reference_tokenizer.encode(f" {row.text}".replace(" ", "▁")).ids
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(make_docs_df(spark, []), Vocabulary(UNIGRAM_VOCAB)).collect() == []
    )
