"""Classifier that predicts occupational groups from job titles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan.functions.positions import classification
from staffspan.functions.text import empty_as_null, normalize_text, words
from staffspan.operators.skew import salted_join
from staffspan.sources.workspace import checkpoint


def classification_from_title(position_list: DataFrame) -> DataFrame:
    """Return each position's title, recorded classification and ``predicted`` classification.

    A title's features (``cue``) are the full title, each of its words and an empty string shared
    by all titles as a fallback. For each feature, the other positions vote with their
    classifications, and the most confident result wins. Excluding a position's own vote can only
    promote the runner-up, so only the top two groups per feature are needed.
    """
    positions = checkpoint(
        position_list.filter(F.col("position_code") != "")
        .groupBy("position_code")
        .agg(
            F.min(empty_as_null("job_title")).alias("job_title"),
            F.min(empty_as_null(classification())).alias("classification"),
        )
    )
    full_title = F.concat(F.lit("title "), normalize_text("job_title"))
    features = F.concat(words("job_title"), F.array(full_title, F.lit("")))
    position_features = positions.withColumn("cue", F.explode(features))

    def exclude_own_vote(candidate_column: str) -> Column:
        own_vote = (
            F.col(f"{candidate_column}.group")
            .eqNullSafe(F.col("classification"))
            .cast("long")
        )
        return F.col(candidate_column).withField(
            "votes", F.col(f"{candidate_column}.votes") - own_vote
        )

    top_candidate = F.greatest(
        exclude_own_vote("leader"), exclude_own_vote("runner_up")
    )
    total_votes = F.col("voters") - F.isnotnull("classification").cast("long")
    scored_prediction = F.struct(
        (F.col("cue") != "").alias("is_specific"),
        (top_candidate["votes"] / (total_votes + 1)).alias("clarity"),
        top_candidate["group"].alias("group"),
    )
    return (
        salted_join(
            position_features,
            _aggregate_feature_votes(position_features),
            ["cue"],
            "left",
            spread_by=["position_code"],
        )
        .groupBy(*positions.columns)
        .agg(
            F.max(F.when(top_candidate["votes"] > 0, scored_prediction))["group"].alias(
                "predicted"
            )
        )
    )


def _aggregate_feature_votes(position_features: DataFrame) -> DataFrame:
    """Return each feature's ``voters`` count and top two groups, ``leader`` and ``runner_up``."""
    vote_counts = (
        position_features.filter(F.isnotnull("classification"))
        .groupBy("cue", F.col("classification").alias("group"))
        .agg(F.count("*").alias("votes"))
    )
    rank_window = Window.partitionBy("cue").orderBy(F.desc("votes"), F.desc("group"))
    candidate = F.struct("votes", "group")
    top_groups = (
        vote_counts.withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy("cue")
        .agg(F.max(candidate).alias("leader"), F.min(candidate).alias("runner_up"))
    )
    return top_groups.join(
        vote_counts.groupBy("cue").agg(F.sum("votes").alias("voters")), "cue"
    )
