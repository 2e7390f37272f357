"""Toxicity scoring as expected severity, using cumulative-link ordinal regression (McCullagh, 1980).

All grades share one weight per feature and differ only in their thresholds, so the probability of
exceeding a grade is never greater than that of exceeding a lower one.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.llm.frames import with_struct_fields
from staffspan.llm.learning import fit_cumulative_logit, sample_labelled_docs, sigmoid
from staffspan.llm.sparse import SparseMatrix, build_count_matrix
from staffspan.llm.words import (
    HashIndex,
    WordSpans,
    tokenize_normalized,
    counts_to_offsets,
    hash_spans,
    sorted_sets,
    to_struct_array,
    make_text_udf,
)
from staffspan.sources.workspace import stage_to_parquet

# Word prefixes of these byte lengths are also features, so known stems generalize to unseen forms.
_STEM_BYTES = (4, 5, 6, 7)

# Added to each text's word count so that a single word cannot dominate a very short text's score.
_PADDING_WORDS = 50

# Longer texts are split into sections and take the maximum section score. Scoring a book whole
# would dilute an abusive passage, and its harmless words would add up beyond the training range.
_SECTION_WORDS = 5_000

# Smoothing for feature selection: pseudo-documents added per feature, harmful at the base rate.
_PRIOR_DOCUMENTS = 10
_MIN_DOCUMENTS = 3
_MIN_Z_SCORE = 2


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model where ``P(grade > grades[k]) = sigmoid(score - thresholds[k])``."""

    features: HashIndex
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        sections, offsets = tokenize_normalized(texts).in_segments(_SECTION_WORDS)
        section_scores = _build_feature_matrix(sections, self.features).times_vector(
            self.weights
        )
        scores = np.maximum.reduceat(section_scores, offsets[:-1])
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        return to_struct_array(
            {
                "severity": self.grades[0] + exceedance_probs @ np.diff(self.grades),
                "grade": self.grades[(exceedance_probs >= 0.5).sum(axis=1)],
            }
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    *,
    max_rows: int = 20_000,
    max_features: int = 2_000,
    lasso: float = 0.08,
    ridge: float = 0.03,
    seed: int = 0,
) -> SeverityModel:
    """Fit a model to the integer ``grade_col`` of ``labels`` (0 is harmless, higher is worse).

    Training uses a sample of at most ``max_rows`` labelled documents. Spark selects up to
    ``max_features`` words and stems most associated with harm, and only those reach the solver.
    Penalties are relative to the summed loss, so regularization weakens with more labels. If the
    labels contain a single grade the model always predicts it; with no labels it predicts 0.
    """
    sample = stage_to_parquet(
        sample_labelled_docs(docs, labels, grade_col, max_rows, seed)
    )
    features = _select_features(sample, max_features)
    featurize_udf = make_text_udf(
        partial(_feature_lists, features=features),
        "array<struct<column: int, value: float>>",
    )
    table = sample.select(
        "doc_id", "label", featurize_udf("text").alias("entries")
    ).toArrow()
    table = table.sort_by("doc_id")
    grades, ranks = np.unique(
        table["label"].to_numpy().astype(np.int32), return_inverse=True
    )
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, np.int32)
        return SeverityModel(
            features, np.zeros(len(features)), np.zeros(0), constant_grade
        )

    entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    rows = pc.list_parent_indices(entries).to_numpy()
    num_examples = len(table)
    matrix = SparseMatrix(rows, columns, values, (num_examples, len(features)))
    fitted_params = fit_cumulative_logit(
        matrix, ranks, np.ones(num_examples), lasso / num_examples, ridge / num_examples
    )
    return SeverityModel(features, *fitted_params, grades)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add each full text's expected ``severity``, median ``grade`` and a ``toxic`` flag, which is
    true when the severity is at least ``threshold``.

    Null or empty texts are scored as having no known features, and very long texts take their
    maximum section score. Rows are scored independently, without a shuffle. Empty input returns
    an empty DataFrame.
    """
    scored = with_struct_fields(
        docs, make_text_udf(model.predict, "severity double, grade int")("text")
    )
    return scored.withColumn("toxic", F.col("severity") >= threshold)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` would flag as toxic, leaving columns unchanged."""
    severity_udf = make_text_udf(
        lambda texts: model.predict(texts).field("severity"), "double"
    )
    return docs.filter(severity_udf("text") < threshold)


def _select_features(sample: DataFrame, max_features: int) -> HashIndex:
    """Select the features most overrepresented in harmful documents of any grade, by z-score."""
    flagged = sample.withColumn("harmful", (F.col("label") > 0).cast("int"))
    base_rate = flagged.agg(F.zeroifnull(F.avg("harmful"))).first()[0]
    feature_set_udf = make_text_udf(_feature_sets, "array<long>")
    doc_count = F.count("*")
    stddev = F.sqrt((doc_count + _PRIOR_DOCUMENTS) * base_rate * (1 - base_rate))
    z_score = F.try_divide(F.sum("harmful") - doc_count * base_rate, stddev)
    top_features = (
        flagged.select("harmful", F.explode(feature_set_udf("text")).alias("feature"))
        .groupBy("feature")
        .agg(doc_count.alias("documents"), z_score.alias("evidence"))
        .filter(
            (F.col("documents") >= _MIN_DOCUMENTS) & (F.col("evidence") >= _MIN_Z_SCORE)
        )
        .orderBy(F.desc("evidence"), "feature")
        .take(max_features)
    )
    return HashIndex(np.array([row.feature for row in top_features], np.int64))


def _hash_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    text_indices = words.owners()
    parts = [(text_indices, words.hashes())]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.lengths > length)
        stems = hash_spans(
            words.data, words.starts[long_words], np.full(len(long_words), length)
        )
        parts.append((text_indices[long_words], ~stems))
    return tuple(map(np.concatenate, zip(*parts)))


def _feature_sets(texts: pa.Array) -> pa.ListArray:
    text_indices, hashes = _hash_features(tokenize_normalized(texts))
    offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return sorted_sets(hashes[np.argsort(text_indices, kind="stable")], offsets)


def _build_feature_matrix(words: WordSpans, features: HashIndex) -> SparseMatrix:
    """Build a sparse text-by-feature matrix of ``sqrt(count) / padded_length ** 0.25``.

    Length normalization is weak so that a long harmless passage does not dilute an abusive one.
    """
    text_indices, hashes = _hash_features(words)
    matched, columns = features.find(hashes)
    lengths = words.counts() + _PADDING_WORDS
    counts = build_count_matrix(
        text_indices[matched], columns, (len(lengths), len(features))
    )
    return counts._replace(
        values=np.sqrt(counts.values / np.sqrt(lengths[counts.rows]))
    )


def _feature_lists(texts: pa.Array, features: HashIndex) -> pa.ListArray:
    rows, columns, values, _ = _build_feature_matrix(
        tokenize_normalized(texts), features
    )
    entries = to_struct_array(
        {"column": columns.astype(np.int32), "value": values.astype(np.float32)}
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), entries
    )
