"""Predict each record's status one year ahead, using models trained on earlier yearly snapshots.

The latest year is held out as a backtest. Its first day is the *cutoff*: features and training
labels use only rows dated on or before it.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.categories import tenure
from staffspan.functions.dates import day
from staffspan.functions.status import (
    has_code,
    is_indeterminate,
    is_on_strength,
    is_sunset_notice,
    is_term,
)
from staffspan.operators.history import (
    RECORD_KEY,
    record_window,
    differs_from_previous,
    report_day,
    get_rows_as_of,
    build_validity_spans,
)
from staffspan.settings import Period
from staffspan.sources.workspace import checkpoint

HORIZON = timedelta(days=365)


def departure_risk(
    transactions: DataFrame, model_path: str, as_of: date | None = None
) -> DataFrame:
    """Predict the ``risk`` that each record on strength at the cutoff is off strength a year later."""
    scores = backtest(
        transactions, is_on_strength(), ~is_on_strength(), as_of, model_path
    )
    return scores.toDF(*RECORD_KEY, "departed", "risk")


def term_conversion_chance(
    transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Predict the ``chance`` that each term on strength at the cutoff is permanent a year later."""
    on_term = is_on_strength() & is_term()
    permanent = is_on_strength() & is_indeterminate()
    return backtest(transactions, on_term, permanent, as_of).toDF(
        *RECORD_KEY, "converted", "chance"
    )


def backtest(
    transactions: DataFrame,
    eligible: Column,
    outcome: Column,
    as_of: date | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Return the actual ``outcome`` and predicted ``probability`` per record eligible at the cutoff.

    ``eligible`` and ``outcome`` are evaluated on the row in effect. If ``model_path`` is given, it
    must not exist yet; the model is saved there and reloaded for scoring.
    """
    as_of = report_day(transactions, as_of)
    snapshots = checkpoint(
        _build_yearly_snapshots(transactions, as_of - HORIZON, eligible, outcome)
    )
    model = _fit(snapshots.filter(F.isnotnull("label")))
    if model_path:
        model.save(model_path)
        model = PipelineModel.load(model_path)
    scores = model.transform(snapshots.filter(F.isnull("label"))).select(
        *RECORD_KEY, vector_to_array("probability")[1].alias("probability")
    )
    outcomes = get_rows_as_of(transactions, as_of).select(
        *RECORD_KEY, outcome.alias("outcome")
    )
    return outcomes.join(scores, list(RECORD_KEY))


def _build_yearly_snapshots(
    transactions: DataFrame, cutoff: date, eligible: Column, outcome: Column
) -> DataFrame:
    """Snapshot eligible records' features (``traits``) at the cutoff and each full year before it.

    The ``label`` is the outcome at the next snapshot, so it is null at the cutoff.
    """
    window = record_window()
    spell_start = F.when(
        differs_from_previous([is_on_strength(), tenure()], window), F.col("eff_date")
    )
    running_aggs = {
        "hired_on": F.min("eff_date").over(window),
        "engaged_on": F.max("began").over(window),
        "extensions": F.count_if(has_code("reason_descr", codes.EXTENSION)).over(
            window
        ),
        "absences": F.count_if(~is_on_strength()).over(window),
        "had_notice": F.bool_or(is_sunset_notice()).over(window),
    }
    min_years = F.ceil(F.datediff(day(cutoff), "last_day") / HORIZON.days).cast("int")
    max_years = F.floor(F.datediff(day(cutoff), "first_day") / HORIZON.days).cast("int")
    next_outcome = F.lead(outcome.cast("double")).over(
        Window.partitionBy(*RECORD_KEY).orderBy("seen_on")
    )
    return (
        build_validity_spans(transactions, Period.until(cutoff))
        .withColumn("began", spell_start)
        .withColumns(running_aggs)
        .withColumn(
            "years_back",
            F.explode(F.when(min_years <= max_years, F.sequence(min_years, max_years))),
        )
        .withColumn(
            "seen_on", F.date_sub(day(cutoff), F.col("years_back") * HORIZON.days)
        )
        .withColumn("label", next_outcome)
        .filter(eligible)
        .select(*RECORD_KEY, _feature_tokens().alias("traits"), "label")
    )


def _feature_tokens() -> Column:
    """Encode a snapshot's features as tokens, with bucketed durations and the main interactions."""

    def bucket_duration(start_col: str, bucket_days: int, max_bucket: int) -> Column:
        return F.least(
            F.floor(F.datediff("seen_on", start_col) / bucket_days), F.lit(max_bucket)
        )

    job = F.concat_ws("/", tenure(), "appt_type")
    features = {
        "job": [job],
        "class": ["empl_class"],
        "pay": ["pay_status"],
        "region": ["work_region"],
        "side": [job, "in_program"],
        "notice": [job, "had_notice"],
        "half_years_engaged": [job, bucket_duration("engaged_on", 183, 8)],
        "years_since_hire": [bucket_duration("hired_on", 365, 10)],
        "extensions": [job, F.least("extensions", F.lit(4))],
        "absences": [F.least("absences", F.lit(3))],
    }
    return F.array(
        *(F.concat_ws("/", F.lit(name), *parts) for name, parts in features.items())
    )


def _fit(examples: DataFrame) -> PipelineModel:
    """Fit on deduplicated examples weighted by count, which keeps each iteration cheap."""
    # Add one pseudo-example per class so the model can be fitted even if a class never occurs.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.array().cast("array<string>").alias("traits"),
        F.col("id").cast("double").alias("label"),
    )
    weighted = (
        examples.select("traits", "label")
        .union(prior)
        .groupBy("traits", "label")
        .count()
    )
    stages = [
        HashingTF(inputCol="traits", outputCol="features", numFeatures=2**13),
        LogisticRegression(weightCol="count", regParam=0.02, maxIter=50, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        checkpoint(weighted.sortWithinPartitions("traits", "label"))
    )
