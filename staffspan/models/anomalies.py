"""Anomaly detection for employment histories that are likely to contain data entry errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffspan.functions.text import empty_as_null, normalize_text
from staffspan.operators.history import RECORD_KEY, record_window, standing_rows
from staffspan.operators.running import with_preceding
from staffspan.operators.skew import salted_join
from staffspan.sources.workspace import stage_to_parquet

# A finding is rare when it occurs in fewer than one in this many transitions with the same context.
RARE_ODDS_THRESHOLD = 30

# Longer histories are more likely to contain a rare but valid transition, so this fraction of
# log(length) is subtracted from the score. It is below 1 because errors are also more likely.
_LENGTH_ALLOWANCE = 0.5

_CODE_COLUMNS = ("reason_descr", "pay_status", "empl_class", "appt_type", "in_program")

# Each group is the feature to check, followed by the features it is conditioned on. A value that
# both adjacent rows contradict is more likely an error than one that persists in the next row.
_FEATURE_GROUPS = (
    ("reason_descr", "previous_pay_status"),
    ("reason_descr", "previous_pay_status", "pay_status", "empl_class"),
    ("pay_status", "previous_pay_status", "reason_descr"),
    ("pay_status", "previous_pay_status", "reason_descr", "next_pay_status"),
    ("pay_status", "next_pay_status", "next_reason_descr"),
    ("empl_class", "previous_empl_class", "reason_descr"),
    ("empl_class", "previous_empl_class", "reason_descr", "next_empl_class"),
    ("empl_class", "next_empl_class", "next_reason_descr"),
    ("appt_type", "previous_appt_type", "reason_descr"),
    ("appt_type", "previous_appt_type", "reason_descr", "next_appt_type"),
    ("appt_type", "next_appt_type", "next_reason_descr"),
    ("in_program", "previous_in_program", "position"),
    ("in_program", "previous_in_program", "position", "next_in_program"),
    ("position", "reason_descr"),
    ("gap", "previous_pay_status"),
    ("entry", "reason_descr"),
)


def unusual_histories(transactions: DataFrame) -> DataFrame:
    """Rank every dated record by anomaly ``score`` and explain its least likely transition.

    Feature value frequencies are counted per context over the whole extract. A transition's
    ``surprise`` sums the log odds against its rare findings. A record's score increases with its
    maximum surprise, minus a penalty for history length. Missing codes and spelling variants are
    ignored because the audits already report them.
    """
    transitions = stage_to_parquet(_build_transitions(transactions))
    type_scores = _score_transition_types(
        stage_to_parquet(transitions.groupBy("kind_id", "kind").count())
    )
    score = F.zeroifnull(F.max("surprise")) - _LENGTH_ALLOWANCE * F.log(F.count("*"))
    scored = (
        salted_join(transitions, type_scores, ["kind_id"], "left", spread_by=["txn_id"])
        .groupBy(*RECORD_KEY)
        .agg(
            F.round(F.log1p(F.exp(score)), 6).alias("score"),
            F.zeroifnull(F.sum("rare_findings")).alias("rare_findings"),
            F.max(
                F.struct("surprise", "txn_id", "eff_date", "worst.explanation")
            ).alias("worst"),
        )
        .withColumn("descending", -F.col("score"))
    )
    order_by = ["descending", *RECORD_KEY]
    return with_preceding(
        stage_to_parquet(scored), [], order_by, counts={"ahead": F.lit(True)}
    ).select(
        (F.col("ahead") + 1).alias("rank"),
        *RECORD_KEY,
        "score",
        "rare_findings",
        F.col("worst.txn_id").alias("suspect_txn_id"),
        F.col("worst.eff_date").alias("suspect_date"),
        "worst.explanation",
    )


def _build_transitions(transactions: DataFrame) -> DataFrame:
    """Return effective rows with a ``kind`` struct of all features used by ``_FEATURE_GROUPS``."""

    def bucket_days(days: Column) -> Column:
        return F.format_string(
            "up to %d days", F.pow(4, F.ceil(F.log2(days) / 2)).cast("long")
        )

    window, features = record_window(), {}
    for name in _CODE_COLUMNS:
        features[name] = code = empty_as_null(normalize_text(name))
        features[f"previous_{name}"] = F.lag(code, default="(no row)").over(window)
        features[f"next_{name}"] = F.lead(code, default="(no row)").over(window)
    prev_position, next_position = (
        shift("position_no").over(window) for shift in (F.lag, F.lead)
    )
    features["position"] = (
        F.when(F.isnull("position_no"), "missing")
        .when(F.col("position_no") == prev_position, "kept")
        .when(prev_position == next_position, "new for one row")
        .when(prev_position.isNotNull(), "new")
    )
    gap_days = F.datediff("eff_date", F.lag("eff_date").over(window))
    entry_delay = F.datediff("entered_on", "eff_date")
    timing_suffix = F.when(entry_delay < 0, " early").when(entry_delay >= 0, " late")
    features["gap"] = F.when(gap_days > 0, bucket_days(gap_days))
    features["entry"] = F.concat(bucket_days(F.abs(entry_delay) + 1), timing_suffix)
    transition_type = F.struct(*features).alias("kind")
    rows = standing_rows(transactions).withColumns(features)
    type_id = F.xxhash64(F.to_json(transition_type)).alias("kind_id")
    return rows.select(*RECORD_KEY, "txn_id", "eff_date", type_id, transition_type)


def _score_transition_types(type_counts: DataFrame) -> DataFrame:
    """Compute ``surprise``, ``rare_findings`` and the ``worst`` finding per transition type.

    Frequencies are computed from the type counts because the number of distinct types levels off
    as the number of transitions grows.
    """

    def describe_feature(name: str) -> Column:
        description = F.concat(F.lit(f"{name} '"), f"kind.{name}", F.lit("'"))
        return F.coalesce(description, F.lit(f"no {name}"))

    def build_finding(name: str, *context_features: str) -> Column:
        context = F.concat_ws(" and ", *map(describe_feature, context_features))
        return F.struct(
            F.struct(F.lit(name).alias("aspect"), context.alias("text")).alias(
                "context"
            ),
            F.when(F.isnotnull(f"kind.{name}"), describe_feature(name)).alias(
                "finding"
            ),
        )

    finding_structs = F.array(*(build_finding(*names) for names in _FEATURE_GROUPS))
    findings = stage_to_parquet(
        type_counts.select("kind_id", "count", F.inline(finding_structs)).dropna(
            subset="finding"
        )
    )
    finding_counts = findings.groupBy("context", "finding").agg(
        F.sum("count").alias("alike")
    )
    context_totals = findings.groupBy("context").agg(F.sum("count").alias("total"))
    frequencies = salted_join(
        finding_counts, context_totals, ["context"], spread_by=["finding"]
    )
    odds = (F.col("total") + 1) / F.col("alike")
    explanation = F.concat_ws(" given ", "finding", "context.text")
    return (
        salted_join(
            findings, frequencies, ["context", "finding"], spread_by=["kind_id"]
        )
        .groupBy("kind_id")
        .agg(
            F.sum(F.greatest(F.log(odds / RARE_ODDS_THRESHOLD), F.lit(0.0))).alias(
                "surprise"
            ),
            F.count_if(odds > RARE_ODDS_THRESHOLD).alias("rare_findings"),
            F.max(F.struct(odds.alias("odds"), explanation.alias("explanation"))).alias(
                "worst"
            ),
        )
    )
