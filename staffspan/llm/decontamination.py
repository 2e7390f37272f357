"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document passage is projected into a latent space and compared with the benchmark passages to
generate candidates. A candidate is confirmed as a leak if its longest common subsequence (LCS),
including surrounding text, covers most of the benchmark passage, or half of it with the answer
present. Most items are a single passage; for longer items, a match on any passage is sufficient.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffspan.llm.frames import join_lookup, row_key
from staffspan.llm.latent import (
    Passages,
    TermSpace,
    fit_truncated_svd,
    pack_passages,
    compute_idf_weights,
)
from staffspan.llm.sparse import SparseMatrix
from staffspan.llm.words import HashIndex, tokenize_normalized, make_text_udf
from staffspan.sources.schemas import get_unused_column_name
from staffspan.sources.workspace import stage_to_parquet

_LEAK_SCHEMA = (
    "struct<item_id: long, cosine: double, lcs_share: double, answer_found: boolean>"
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)

_COMPARISON_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search parameters and thresholds for leak detection.

    * ``rank`` SVD components are fitted on the benchmark and every corpus passage. Term weighting
      and the search itself also cover every passage.
    * A passage is a candidate if its cosine similarity exceeds ``cosine_share`` times the value
      it would have if it contained an exact copy of the benchmark passage.
    * A leak needs an LCS covering ``lcs_share`` of a benchmark passage within a window twice its
      length, or ``lcs_share_with_answer`` if the answer is present, and at least ``min_words``.
      Shorter items must match verbatim; items under ``min_item_words`` are too short to count.
    * If an item has no ``answer``, its last ``closing_words`` words are used instead.
    * The benchmark is split into blocks of about ``block_bytes``, each with its own latent space.
      Each corpus pass searches ``blocks_per_pass`` blocks, bounding the data sent to executors.
    """

    passage_words: int = 64
    rank: int = 256
    cosine_share: float = 0.3
    lcs_share: float = 0.7
    lcs_share_with_answer: float = 0.5
    min_words: int = 10
    min_item_words: int = 3
    closing_words: int = 4
    block_bytes: int = 1 << 18
    blocks_per_pass: int = 8
    seed: int = 0


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where the document contains the benchmark item.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. The result has
    the maximum ``cosine``, ``lcs_share`` and ``answer_found``. Case and punctuation are ignored.
    Texts on either side that are null or have no words never match. Null IDs are preserved and
    repeated IDs are deduplicated. The result is empty if either input is empty.
    """
    docs_with_leaks, leaks_col = _with_leaks(
        docs.select("doc_id", "text"), benchmark, search
    )
    max_scores = [
        F.max(name).alias(name) for name in ("cosine", "lcs_share", "answer_found")
    ]
    return (
        _explode_leaks(docs_with_leaks, "doc_id", leaks_col)
        .groupBy("doc_id", "item_id")
        .agg(*max_scores)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the best match's ``item_id`` and ``lcs_share``.

    Each row's text is evaluated independently, as in ``find_leaks``. All rows are returned.
    """
    docs_with_leaks, leaks_col = _with_leaks(docs, benchmark, search)
    item_ids = F.col(leaks_col).item_id
    lcs_shares = F.col(leaks_col).lcs_share
    best_match = F.array_max(
        F.arrays_zip(lcs_shares.alias("lcs_share"), item_ids.alias("item_id"))
    )
    flags = {
        "contaminated": F.size(leaks_col) > 0,
        "n_items": F.size(F.array_distinct(item_ids)).cast("long"),
        "item_id": best_match.item_id,
        "lcs_share": best_match.lcs_share,
    }
    return docs_with_leaks.withColumns(flags).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving the input columns."""
    docs_with_leaks, leaks_col = _with_leaks(docs, benchmark, search)
    return docs_with_leaks.filter(F.size(leaks_col) == 0).drop(leaks_col)


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> tuple[DataFrame, str]:
    """Add an array column of confirmed leaks and return the DataFrame and the column name.

    The last pass is a narrow transformation, so a single-pass search does not shuffle the corpus.
    Results from earlier passes are staged and joined back to the corpus once.
    """
    key = get_unused_column_name(docs, "document")
    leaks_col = get_unused_column_name(docs, "found")
    passes = _iter_search_passes(docs, benchmark, search)
    staged_leaks = []
    leaks_expr = next(passes)
    for next_expr in passes:
        staged_leaks.append(
            stage_to_parquet(_explode_leaks(docs, row_key().alias(key), leaks_expr))
        )
        leaks_expr = next_expr
    if staged_leaks:
        by_document = reduce(DataFrame.union, staged_leaks).groupBy(key)
        prior_leaks = stage_to_parquet(
            by_document.agg(
                F.collect_set(F.struct(_LEAK_ARROW_TYPE.names)).alias(leaks_col)
            )
        )
        docs = join_lookup(
            docs.withColumn(key, row_key()), prior_leaks, key, "left"
        ).drop(key)
        leaks_expr = F.concat(leaks_expr, F.coalesce(leaks_col, F.array()))
    return docs.withColumn(leaks_col, leaks_expr), leaks_col


def _explode_leaks(
    docs: DataFrame, key: Column | str, leaks_col: Column | str
) -> DataFrame:
    """Explode leaks into rows. With plain ``inline``, Spark reruns the UDF to drop empty arrays."""
    return docs.select(key, F.inline_outer(leaks_col)).dropna(subset="lcs_share")


def _iter_search_passes(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[Column]:
    """Yield a leak detection expression over ``text`` for each pass. Always yields at least one."""
    for blocks in _blocks_by_pass(benchmark, search):
        terms = HashIndex(
            np.unique(np.concatenate([_extract_terms(block) for block in blocks]))
        )
        space, num_passages = compute_idf_weights(docs, terms, search.passage_words)
        corpus = _Corpus(
            stage_to_parquet(docs.select(pack_passages(space))), num_passages
        )
        indexes = [_build_index(block, space, corpus, search) for block in blocks]
        detect_leaks = partial(_detect_batch_leaks, space=space, indexes=indexes)
        yield make_text_udf(detect_leaks, f"array<{_LEAK_SCHEMA}>")("text")


def _blocks_by_pass(
    benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[list[pa.Table]]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
        F.coalesce(F.make_valid_utf8(answer.cast("string")), F.lit("")).alias("answer"),
    )
    items = items.dropna(subset="text").distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0] or 1
    )
    block_ids = range(math.ceil(total_bytes / search.block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(len(block_ids)))
    for offset in block_ids[:: search.blocks_per_pass]:
        yield [
            items.filter(block == block_id).toArrow().sort_by("text")
            for block_id in block_ids[offset : offset + search.blocks_per_pass]
        ]


class BenchmarkPassage(NamedTuple):
    """A benchmark item passage. ``places`` maps each word hash to a bitmask of its positions."""

    item_id: int | None
    words: np.ndarray
    places: dict[int, int]
    answer: np.ndarray

    def common_words(self, words: np.ndarray) -> int:
        """Compute the LCS length using a bit-parallel algorithm (Crochemore et al., 2001)."""
        full_mask = unmatched = (1 << len(self.words)) - 1
        for mask in filter(None, map(self.places.get, words.tolist())):
            matched = unmatched & mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return len(self.words) - unmatched.bit_count()


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index for one benchmark block, with a latent vector for each passage.

    ``terms`` holds indices into the pass's vocabulary; ``directions`` has one row per term.
    """

    search: LeakSearchConfig
    terms: np.ndarray
    directions: np.ndarray
    excerpts: list[BenchmarkPassage]
    vectors: np.ndarray

    def candidates(self, passages: SparseMatrix) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, excerpt index, cosine similarity) for each candidate pair.

        A passage x containing an exact copy of q has cosine similarity |q| / |x|. Scaling the
        threshold by this ratio detects short embedded items as reliably as passage-length ones.
        """
        projected = passages.only_columns(self.terms).times_matrix(self.directions)
        norms = np.linalg.norm(self.vectors, axis=1)
        for offset in range(0, len(projected), _COMPARISON_BATCH_SIZE):
            batch = projected[offset : offset + _COMPARISON_BATCH_SIZE]
            dot_products = batch @ self.vectors.T
            candidate_indices = np.flatnonzero(
                dot_products > self.search.cosine_share * norms**2
            )
            rows, cols = np.divmod(candidate_indices, len(norms))
            norm_products = np.linalg.norm(batch[rows], axis=1) * norms[cols]
            cosines = np.minimum(dot_products[rows, cols] / norm_products, 1)
            yield from zip((offset + rows).tolist(), cols.tolist(), cosines.tolist())

    def confirm(
        self, excerpt: BenchmarkPassage, words: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Verify a candidate, returning the best (LCS share, answer found) or None if rejected.

        The sliding windows overlap enough to fully contain a paraphrase up to 50% longer.
        """
        search = self.search
        length = len(excerpt.words)
        matches = []
        stride = length // 2 + 1
        offsets = range(
            max(start - length - stride, 0), start + search.passage_words, stride
        )
        context = words[offsets[0] : offsets[-1] + 2 * length]
        min_lcs_length = max(
            min(search.min_words, length), search.lcs_share_with_answer * length
        )
        fails_exact_match = length < search.min_words and not _contains_phrase(
            excerpt.words, context
        )
        if fails_exact_match or excerpt.common_words(context) < min_lcs_length:
            return None
        for offset in offsets:
            end = offset + 2 * length
            if (
                lcs_length := excerpt.common_words(words[offset:end])
            ) >= min_lcs_length:
                answer_found = _contains_phrase(
                    excerpt.answer, words[offset : end + len(excerpt.answer)]
                )
                if answer_found or lcs_length / length >= search.lcs_share:
                    matches.append((lcs_length / length, answer_found))
        return max(matches, default=None)


def _detect_batch_leaks(
    texts: pa.Array, space: TermSpace, indexes: list[BenchmarkIndex]
) -> pa.ListArray:
    passages = space.passages(texts)
    leaks = [[] for _ in range(len(texts))]
    for index in indexes:
        for passage_idx, excerpt_idx, cosine in index.candidates(passages.vectors):
            doc_idx = passages.owners[passage_idx]
            excerpt = index.excerpts[excerpt_idx]
            if match := index.confirm(
                excerpt, passages.words[doc_idx], passages.firsts[passage_idx]
            ):
                leaks[doc_idx].append((excerpt.item_id, cosine, *match))
    return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


class _Corpus(NamedTuple):
    packed: DataFrame
    passages: int


def _extract_terms(block: pa.Table) -> np.ndarray:
    return np.unique(tokenize_normalized(block["text"].combine_chunks()).hashes())


def _build_index(
    block: pa.Table, weighed: TermSpace, corpus: _Corpus, search: LeakSearchConfig
) -> BenchmarkIndex:
    """Fit a latent space and index ``block``. Its terms must be in the ``weighed`` vocabulary."""
    texts = block["text"].combine_chunks()
    hashes = _extract_terms(block)
    _, term_indices = weighed.terms.find(hashes)
    space = TermSpace(
        HashIndex(hashes), weighed.weights[term_indices], search.passage_words
    )
    passages = space.passages(texts)
    components = np.zeros((len(term_indices), 0), np.float32)
    if space.weights.any():
        items, packed_corpus = _build_training_tables(
            corpus, texts, len(passages.owners)
        )
        components = fit_truncated_svd(
            items, weighed, search.rank, search.seed, packed_corpus, term_indices
        )
    answers = space.passages(block["answer"].combine_chunks()).words
    excerpts = list(
        _iter_benchmark_passages(
            passages, block["item_id"].to_pylist(), answers, search
        )
    )
    vectors = passages.vectors.times_matrix(components)
    vectors[[len(excerpt.words) < search.min_item_words for excerpt in excerpts]] = 0
    return BenchmarkIndex(search, term_indices, components, excerpts, vectors)


def _iter_benchmark_passages(
    passages: Passages,
    item_ids: list[int | None],
    answers: list[np.ndarray],
    search: LeakSearchConfig,
) -> Iterator[BenchmarkPassage]:
    for item_idx, offset in zip(passages.owners, passages.firsts):
        words = passages.words[item_idx]
        position_masks = defaultdict(int)
        passage_tokens = words[offset : offset + search.passage_words]
        for position, word in enumerate(passage_tokens.tolist()):
            position_masks[word] |= 1 << position
        answer = (
            answers[item_idx]
            if len(answers[item_idx])
            else words[-search.closing_words :]
        )
        yield BenchmarkPassage(
            item_ids[item_idx], passage_tokens, dict(position_masks), answer
        )


def _contains_phrase(phrase: np.ndarray, words: np.ndarray) -> bool:
    return phrase.tobytes() in words.tobytes()


def _build_training_tables(
    corpus: _Corpus, item_texts: pa.Array, num_item_passages: int
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark items and the corpus, downweighted so it cannot dominate the fit."""
    scale = min(1.0, math.sqrt(num_item_passages / max(corpus.passages, 1)))
    items_table = pa.table({"text": item_texts, "scale": np.ones(len(item_texts))})
    block = corpus.packed.sparkSession.createDataFrame(items_table).coalesce(1)
    return block, corpus.packed.withColumn("scale", F.lit(scale))
