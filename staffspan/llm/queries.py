"""Queries that run each corpus operator with production settings on a Parquet data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan.llm.decontamination import flag_contaminated
from staffspan.llm.jaccard import SimilarityConfig, find_similarity_groups
from staffspan.llm.line_dedup import drop_frequent_lines
from staffspan.llm.mixing import MixConfig, plan_mix
from staffspan.llm.quality import fit_quality, score_quality
from staffspan.llm.repetition import evaluate_repetition
from staffspan.llm.sharding import assign_shards
from staffspan.llm.token_counts import Vocabulary, count_tokens, read_pieces
from staffspan.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from staffspan.llm.url_rules import (
    ALLOW,
    BLOCK,
    build_glob_rule,
    apply_url_rules,
    build_site_rules,
)
from staffspan.operators.running import with_preceding

SHARDS = 24
GOOD_QUALITY_THRESHOLD = 0.3
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"

# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)

SITE_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

# Hosts that advertise spam, gambling, drugs or adult content, and paths that contain no prose.
BLOCKED_GLOBS = (
    "*adult-*",
    "*casino*",
    "*-bets.*",
    "*-pills.*",
    "*spam-*",
    "ads-*",
    "*.ads-*",
    "*/*.exe",
    "*/*.zip",
    "*/wp-admin/*",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum across 24 size-balanced shards.

    Null text is treated as empty, so its checksum is 0.
    """
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, together=["text"]
    )
    return sharded_df.select(
        "doc_id",
        "size",
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign each distinct ``source`` a ``weight``, round-robin in name order with nulls last."""
    sources_df = docs.select("source", F.isnull("source").alias("is_null")).distinct()
    ranked_df = with_preceding(
        sources_df, [], ["is_null", "source"], counts={"turn": F.lit(True)}
    )
    weight = F.get(
        F.lit(list(SOURCE_WEIGHTS)), (F.col("turn") % len(SOURCE_WEIGHTS)).cast("int")
    )
    return ranked_df.select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, source_weights(docs), MIX_CONFIG)
    sampled_words = F.col("copies") * F.col("size")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10+ documents and return line counts and a hash of each cleaned text."""
    cleaned_df = drop_frequent_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_similarity_groups(
        docs, SimilarityConfig(shingle_words=4, threshold=0.85)
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts and filter flags, with ``*_share`` columns last."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics_df = evaluate_repetition(docs).drop("text")
    return metrics_df.select(
        sorted(metrics_df.columns, key=lambda name: name.endswith("_share"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching site rule, falling back to blocked globs."""
    site_rules = build_site_rules(SITE_RULES)
    rules = [*site_rules, *(build_glob_rule(BLOCK, glob) for glob in BLOCKED_GLOBS)]
    matched_rule = F.col("rule")
    is_site_rule = matched_rule.isin([site_rule.name for site_rule in site_rules])
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, matched_rule).alias("rule"),
        "verdict",
        F.when(~is_site_rule, matched_rule).alias("blocked_by"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using the model in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    pieces = read_pieces(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary(pieces)
    )
    return counts_df.select("doc_id", "source", "lang", "n_tokens", "log_probability")


def toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a severity model on the documents in ``data_dir`` and their ``toxic`` labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_severity(docs, labels, "toxic")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, median grade and toxicity flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out about 20% of the labels as a test set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored_df = score_quality(
        docs, fit_quality(docs, labels.filter(~held_out), "quality")
    )
    predicted = (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best-matching item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )
