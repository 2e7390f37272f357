"""Approximate reports with known error, computed from fixed-size sketches and samples."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.functions.status import is_on_strength, is_serving
from staffspan.operators.history import RECORD_KEY, find_spells, build_validity_spans
from staffspan.operators.running import with_preceding
from staffspan.operators.spans import day_count, explode_months
from staffspan.reports.workforce import latest_categories
from staffspan.settings import CALENDAR, Period
from staffspan.sources.workspace import checkpoint

PERCENTS = (10, 25, 50, 75, 90, 99)

# 2^13 registers take about 4 KB, for a standard error near 1%.
_HLL_LG_CONFIG_K = 13

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def monthly_staff_sketches(
    transactions: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Build a HyperLogLog sketch of serving persons per month and region."""
    monthly_spells = explode_months(
        find_spells(transactions, calendar, is_serving(), "work_region")
    )
    sketch = F.hll_sketch_agg("person_id", _HLL_LG_CONFIG_K)
    return monthly_spells.groupBy("month_start", "work_region").agg(
        sketch.alias("sketch")
    )


def distinct_staff(sketches: DataFrame) -> DataFrame:
    """Estimate distinct persons per region by month, year and overall from monthly sketches."""
    period_names = [
        F.date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy")
    ]
    return (
        sketches.withColumn(
            "period_name", F.explode(F.array(*period_names, F.lit("all")))
        )
        .groupBy("period_name", "work_region")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("persons"))
    )


def interval_quantiles(
    transactions: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate quantiles of closed validity interval lengths in days, by employment class."""
    fractions = [percent / 100 for percent in percents]
    length_quantiles = F.percentile_approx(day_count(), fractions, _QUANTILE_ACCURACY)
    return (
        build_validity_spans(transactions)
        .filter(F.isnotnull("next_eff_date"))
        .groupBy("empl_class")
        .agg(F.count("*").alias("intervals"), length_quantiles.alias("length_days"))
        .withColumn("pct", F.lit(list(percents)))
        .select("empl_class", "intervals", F.inline(F.arrays_zip("pct", "length_days")))
        .select("empl_class", "pct", "intervals", "length_days")
    )


def find_frequent_keys(
    extract: DataFrame,
    columns: Sequence[str] = ("person_id", "position_no"),
    inverse_support: int = 100,
) -> DataFrame:
    """Find and count values of ``columns`` that occur in at least ``1 / inverse_support`` of rows.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates per column. A second
    scan counts only those candidates, which avoids shuffling the full set of keys.
    """
    candidates = extract.freqItems(list(columns), support=0.5 / inverse_support).first()
    candidate_columns = {
        name: F.when(F.col(name).isin(values), F.col(name))
        for name, values in zip(columns, candidates)
    }
    counts = (
        extract.withColumns(candidate_columns)
        .unpivot([], list(columns), "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("row_estimate"))
        .withColumn(
            "all_rows", F.expr("sum(row_estimate) OVER (PARTITION BY key_column)")
        )
    )
    is_frequent = F.isnotnull("key_value") & (
        F.col("row_estimate") * inverse_support >= F.col("all_rows")
    )
    return counts.filter(is_frequent).drop("all_rows")


def category_audit_sample(
    transactions: DataFrame,
    as_of: date | None = None,
    percent: int = 5,
    min_per_stratum: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw an exact-size random sample of on-strength records, stratified by latest category.

    Records are ranked by a seeded hash, so the sample is independent of the input's row order
    and partitioning.
    """
    population = checkpoint(
        latest_categories(transactions, as_of)
        .filter(is_on_strength())
        .select(
            *RECORD_KEY,
            "txn_id",
            "category",
            F.xxhash64(F.lit(seed), *RECORD_KEY).alias("lot")
        )
    )
    stratum_size = F.count("*")
    sample_size = F.least(
        stratum_size,
        F.greatest(F.ceil(stratum_size * percent / 100), F.lit(min_per_stratum)),
    )
    # There are four categories, so this is always small enough to broadcast.
    strata = population.groupBy("category").agg(
        stratum_size.alias("stratum_size"), sample_size.alias("quota")
    )
    return (
        with_preceding(
            population, ["category"], ["lot", "txn_id"], counts={"drawn": F.lit(True)}
        )
        .join(F.broadcast(strata), "category")
        .filter("drawn < quota")
        .withColumn("weight", F.col("stratum_size") / F.col("quota"))
        .select(*RECORD_KEY, "txn_id", "category", "stratum_size", "weight")
    )
