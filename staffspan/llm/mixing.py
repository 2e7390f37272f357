"""Mix data sources to target weights, using water-filling with a per-source epoch cap."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan.llm.frames import WORD_PATTERN, join_lookup
from staffspan.sources.schemas import get_unused_column_name
from staffspan.sources.workspace import stage_to_parquet

# Each document's seeded sampling hash has 36 bits, treated as three 12-bit radix digits.
_DIGIT_BITS, _DRAW_BITS = 12, 36


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``budget`` is the target size of the mix as a multiple of the corpus word count. No source
    contributes more than ``max_epochs`` epochs.
    """

    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add each document's word count (``size``) and number of ``copies`` in the mix, along with
    the ``source_size`` and ``target`` of its ``source``.

    The budget is allocated in proportion to each source's ``weight`` in ``weights``. Targets are
    capped at the epoch limit and the excess is redistributed. If every source is capped, the mix
    is smaller than the budget.

    Each document is included once per full epoch of its source. The remaining partial epoch
    samples documents in seeded hash order, stopping within half a document of the target. The
    result does not depend on how the input is partitioned.

    A null source is treated like any other. A source with no positive weight or no words gets no
    copies, and multiple weights for a source are summed. A null or empty text has size 0. Duplicate
    rows all count and are sampled together. Empty input produces empty output.
    """
    planned_docs, plan_col = _with_source_plans(docs, weights, config)
    return planned_docs.withColumns(
        {
            "size": _word_count(),
            "source_size": F.col(plan_col).source_size,
            "target": F.col(plan_col).target,
            "copies": _copy_count(F.col(plan_col), config),
        }
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix by emitting each row, unchanged, once per copy assigned by ``plan_mix``."""
    planned_docs, plan_col = _with_source_plans(docs, weights, config)
    repeats = F.array_repeat(F.lit(0), _copy_count(F.col(plan_col), config).cast("int"))
    return planned_docs.withColumn(plan_col, F.explode(repeats)).drop(plan_col)


def _with_source_plans(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, str]:
    """Return ``docs`` with its source's sampling plan in a struct column, and the column's name."""
    hashed_docs = stage_to_parquet(
        docs.select(_source_key(), _sampling_hash(config), _word_count()).toDF(
            "key", "draw", "size"
        )
    )
    target_words = F.round("target").cast("long")
    sources = _with_targets(
        _join_source_weights(hashed_docs, weights), config
    ).withColumns(
        {
            "epochs": F.zeroifnull(F.floor(F.try_divide(target_words, "source_size"))),
            "owed": F.zeroifnull(F.try_mod(target_words, "source_size")),
        }
    )
    key_col = get_unused_column_name(docs, "source")
    plan_col = get_unused_column_name(docs, "plan")
    plans = sources.join(
        _find_sampling_cutoffs(hashed_docs, sources), "key", "left"
    ).select(
        F.col("key").alias(key_col),
        F.struct("source_size", "target", "epochs", "cutoff").alias(plan_col),
    )
    keyed_docs = docs.withColumn(key_col, _source_key())
    return (
        join_lookup(
            keyed_docs, stage_to_parquet(plans), key_col, "inner", spread_by=["doc_id"]
        ).drop(key_col),
        plan_col,
    )


def _copy_count(plan: Column, config: MixConfig) -> Column:
    return plan.epochs + (_sampling_hash(config) < F.zeroifnull(plan.cutoff)).cast(
        "long"
    )


def _word_count() -> Column:
    return F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")


def _sampling_hash(config: MixConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - _DRAW_BITS
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key, as null fields compare equal."""
    return F.struct(F.col("source").cast("string").alias("name"))


def _join_source_weights(hashed_docs: DataFrame, weights: DataFrame) -> DataFrame:
    # Sum as decimals so that the result does not depend on row order.
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key().alias("key"))
        .agg(F.sum(F.col("weight").cast("decimal(30, 12)")).alias("weight"))
    )
    source_sizes = hashed_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    return stage_to_parquet(
        source_sizes.join(source_weights, "key", "left").withColumn(
            "weight", F.zeroifnull("weight")
        )
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until no additional source reaches its cap.
    """
    max_words = F.col("source_size") * float(config.max_epochs)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("source_size")))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (config.budget * total_words - config.max_epochs * capped_words)
            / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _find_sampling_cutoffs(hashed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the sampling hash ``cutoff`` for each source with a partial epoch.

    Documents that hash below the cutoff supply the remaining (``owed``) words. The cutoff is found
    by radix selection on summed word counts, one digit per pass, so a window partition has at most
    one row per digit value regardless of the source's size.
    """
    cutoff_buckets = sources.filter("owed > 0").select(
        "key", "owed", F.lit(0).cast("long").alias("prefix")
    )
    preceding_words = F.sum("size").over(
        Window.partitionBy("key").orderBy("prefix")
    ) - F.col("size")
    for shift in range(_DRAW_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        cutoff_buckets = (
            join_lookup(
                hashed_docs,
                stage_to_parquet(cutoff_buckets.drop("size")),
                "key",
                "inner",
                spread_by=["draw"],
            )
            .filter(F.shiftright("draw", shift + _DIGIT_BITS) == F.col("prefix"))
            .groupBy("key", "owed", F.shiftright("draw", shift).alias("prefix"))
            .agg(F.sum("size").alias("size"))
            .withColumn("owed", F.col("owed") - preceding_words)
            .filter("0 <= owed AND owed < size")
        )
    rounds_up = (2 * F.col("owed") >= F.col("size")).cast("long")
    return cutoff_buckets.select("key", (F.col("prefix") + rounds_up).alias("cutoff"))
