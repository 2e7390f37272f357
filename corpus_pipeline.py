"""Build training shards from raw documents: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves the input columns.
"""

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffspan.llm.decontamination import drop_contaminated
from staffspan.llm.jaccard import SimilarityConfig, drop_near_duplicates
from staffspan.llm.mixing import mix_sources
from staffspan.llm.queries import (
    MIX_CONFIG,
    SHARDS,
    read_table,
    source_weights,
    toxicity_model,
)
from staffspan.llm.sharding import assign_shards, write_shards
from staffspan.llm.toxicity import drop_toxic
from staffspan.session import build_session
from staffspan.sources.files import exists
from staffspan.sources.workspace import run_staged_steps


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``labels`` table. Null texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps one row for the lowest ID in each cluster. Rows with no words or no ID are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a verbatim or paraphrased benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source proportions, emitting each row zero, one or two times.

    Null is treated as its own source. Upsampled rows keep their original ``doc_id``.
    """
    return mix_sources(docs, source_weights(docs), MIX_CONFIG)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into shards of equal byte size, adding ``size``, ``shard`` and ``slot``."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each result is staged in the shared directory, read back, and deleted once the next is written.
    """
    return run_staged_steps(
        read_table(spark, sf_dir, "documents"), _bind_stages(spark, sf_dir)
    )


def publish(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Like ``run``, but write the final shards directly to the new directory ``output``."""
    if exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    *upstream_stages, final_stage = _bind_stages(spark, sf_dir)
    write_shards(
        final_stage(
            run_staged_steps(read_table(spark, sf_dir, "documents"), upstream_stages)
        ),
        output,
    )


def _bind_stages(
    spark: SparkSession, sf_dir: str
) -> list[Callable[[DataFrame], DataFrame]]:
    return [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder to write the shards to")
    options = parser.parse_args(argv)
    publish(build_session("corpus pipeline"), options.data, options.output)


if __name__ == "__main__":
    main()
