"""Additive regression model for the time to staff a position."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.functions.text import normalize_text, words
from staffspan.operators.skew import salted_join
from staffspan.reports.staffing import time_to_staff
from staffspan.sources.workspace import stage_to_parquet

FOLDS = 5

# Added before the log transform so that positions filled immediately are not extreme outliers.
_SHIFT_DAYS = 20

# Smoothing pseudocount: each effect is shrunk as if this many extra positions had a zero residual.
_PRIOR_ROWS = 2

# Feature columns in fitting order. The second pass corrects the first.
_BACKFITTING_ORDER = ("region", "title", "branch") * 2


def time_to_staff_estimate(
    tracker: DataFrame, transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return ``predicted_days`` for each tracker row, with ``actual_days`` if it has been filled.

    Title words, region and branch have multiplicative effects, which are additive in log space.
    Backfitting estimates each effect in turn as the mean residual left by the others. Effects are
    stored in DataFrames, so feature cardinality is not limited. Predictions are out-of-fold: each
    fold is scored by a model trained on the other folds.
    """
    filled = time_to_staff(tracker, transactions, as_of).filter(
        F.isnotnull("filled_on")
    )
    is_holdout = F.pmod(F.xxhash64("pn_id"), F.lit(FOLDS)) == F.col("model")
    samples = stage_to_parquet(
        tracker.join(filled, "pn_id", "left")
        .select(
            "pn_id",
            F.col("days_open").alias("actual_days"),
            words("job_title").alias("title"),
            F.array(normalize_text("work_region")).alias("region"),
            F.array(normalize_text("branch_name")).alias("branch"),
            F.explode(F.lit(list(range(FOLDS)))).alias("model"),
        )
        .withColumn(
            "target", F.when(~is_holdout, F.log(F.col("actual_days") + _SHIFT_DAYS))
        )
    )
    intercept = F.coalesce(F.avg("target"), F.log(F.lit(_SHIFT_DAYS))).alias("estimate")
    samples = samples.join(
        F.broadcast(samples.groupBy("model").agg(intercept)), "model"
    )
    for feature_column in _BACKFITTING_ORDER:
        samples = stage_to_parquet(_with_effects(samples, feature_column))
    predicted_days = F.greatest(F.exp("estimate") - _SHIFT_DAYS, F.lit(0.0))
    return samples.filter(is_holdout).select(
        "pn_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _with_effects(samples: DataFrame, feature_column: str) -> DataFrame:
    """Add the mean effect of each row's ``feature_column`` values to its ``estimate``."""
    exploded = samples.withColumn("trait", F.explode_outer(feature_column))
    residual = F.col("target") - F.col("estimate")
    effect = F.sum(residual) / (F.count(residual) + _PRIOR_ROWS)
    effects = exploded.groupBy("model", "trait").agg(effect.alias("effect"))
    return (
        salted_join(exploded, effects, ["model", "trait"], "left", spread_by=["pn_id"])
        .groupBy(samples.columns)
        .agg(F.zeroifnull(F.avg("effect")).alias("effect"))
        .withColumn("estimate", F.col("estimate") + F.col("effect"))
        .drop("effect")
    )
