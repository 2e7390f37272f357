"""Entry points that train and run each model on the tables in ``data_dir`` with default settings."""

from pyspark.sql import DataFrame, SparkSession

from staffspan.models import (
    anomalies,
    forecast,
    matching,
    outlook,
    segments,
    staffing_time,
    titles,
)
from staffspan.sources.inputs import load_position_list, load_tracker, load_transactions
from staffspan.sources.workspace import make_temp_path


def departure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employee's probability of being off strength within a year.

    Backtests on the latest year and returns one row per record that was on strength a year ago,
    with the actual outcome. Sum the probabilities to estimate the number of replacements needed.
    """
    return outlook.departure_risk(
        load_transactions(spark, data_dir), make_temp_path(spark, "model")
    )


def term_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each term employee's probability of being permanent a year later.

    Backtests on the latest year and returns one row per record that was on a term a year ago,
    with the actual outcome. Sum the probabilities to estimate future permanent salary commitments.
    """
    return outlook.term_conversion_chance(load_transactions(spark, data_dir))


def headcount_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's headcount six months ahead.

    Backtests on the latest six month ends and returns one row per region and month, with the
    actual headcount for measuring forecast accuracy.
    """
    return forecast.headcount_forecast(load_transactions(spark, data_dir))


def time_to_staff_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to staff each tracker position from its title, region and branch.

    Returns one row per tracker row, including planned positions. The estimate indicates how far
    in advance staffing must start.
    """
    return staffing_time.time_to_staff_estimate(
        load_tracker(spark, data_dir), load_transactions(spark, data_dir)
    )


def classification_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each position's occupational group from its job title.

    Returns one row per position code. Use the predictions to impute missing class codes and to
    flag existing codes that disagree.
    """
    return titles.classification_from_title(load_position_list(spark, data_dir))


def career_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by their shares of program, term, leave and substantive time.

    Returns one row per person, assigned to one of five segments that represent typical employment
    patterns. Segment numbers are arbitrary labels.
    """
    return segments.career_segments(load_transactions(spark, data_dir))


def unusual_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employment records by how likely they are to contain a data entry error.

    Returns one row per record, with a description of its rarest transition, to help prioritize
    manual review.
    """
    return anomalies.unusual_histories(load_transactions(spark, data_dir))


def match_planned_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching untracked position for each planned or mistyped tracker row.

    Returns one row per tracker row with an unknown position number, with the match evidence. No
    position is suggested twice. Each confirmed match restores staff to the published tables.
    """
    return matching.match_planned_positions(
        load_tracker(spark, data_dir),
        load_position_list(spark, data_dir),
        load_transactions(spark, data_dir),
    )
