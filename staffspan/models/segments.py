"""K-means clustering of people by career pattern."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.functions.status import (
    is_active,
    is_in_program,
    is_on_strength,
    is_substantive,
    is_term,
)
from staffspan.operators.history import PERSON_KEY, report_day, build_validity_spans
from staffspan.operators.spans import day_count
from staffspan.session import run_concurrently
from staffspan.settings import CALENDAR, Period
from staffspan.sources.workspace import checkpoint

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)

# Shares are quantized to this many steps for training, which bounds the training set size.
_GRID_STEPS = 20


def service_shares(transactions: DataFrame, period: Period) -> DataFrame:
    """Compute each person's program, term, leave and substantive shares of on-strength days."""
    share_conditions = {
        "program_share": is_in_program(),
        "term_share": is_term(),
        "leave_share": ~is_active(),
        "substantive_share": is_substantive(),
    }
    days = day_count()
    shares = [
        (F.sum(days * condition.cast("int")) / F.sum(days)).alias(name)
        for name, condition in share_conditions.items()
    ]
    on_strength = build_validity_spans(transactions, period).filter(is_on_strength())
    return on_strength.groupBy(*PERSON_KEY).agg(*shares)


def career_segments(
    transactions: DataFrame,
    since: date = CALENDAR.start,
    as_of: date | None = None,
    num_segments: int = 5,
) -> DataFrame:
    """Return each person's ``service_shares`` with their k-means cluster as ``segment``."""
    period = Period(since, report_day(transactions, as_of))
    person_shares = checkpoint(service_shares(transactions, period))
    if person_shares.isEmpty():
        return person_shares.withColumn("segment", F.lit(0))
    share_columns = person_shares.drop(*PERSON_KEY).columns
    grid_cell = F.array(
        *(F.round(F.col(name) * _GRID_STEPS) / _GRID_STEPS for name in share_columns)
    )
    cell_counts = (
        person_shares.groupBy(grid_cell.alias("cell"))
        .count()
        .sortWithinPartitions("cell")
    )
    training_data = checkpoint(
        cell_counts.withColumn("features", array_to_vector("cell"))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, weightCol="count", predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        person_shares.sparkSession,
        [partial(estimator.fit, training_data) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    person_features = person_shares.withColumn(
        "features", array_to_vector(F.array(*share_columns))
    )
    return best_model.transform(person_features).drop("features")
