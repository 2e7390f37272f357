"""Headcount forecasting by region."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffspan.functions.dates import day
from staffspan.functions.status import is_serving
from staffspan.operators.history import report_day, find_spells
from staffspan.operators.spans import explode_month_ends, sum_overlapping_spans
from staffspan.settings import Period, latest_month_end, month_end

TREND_MONTHS = 12


def headcount_forecast(
    transactions: DataFrame, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Return forecast and actual headcount by region for the latest ``months`` month ends.

    The cutoff is the month end before them. A region's future growth is modelled as a coefficient
    times its growth over the past year. Each horizon's coefficient is fitted by least squares
    across all regions, using only growth fully observed by the cutoff. After the sweep-line
    aggregation there is one row per region and month.
    """
    end_date = latest_month_end(report_day(transactions, as_of))
    cutoff = month_end(end_date, -months)
    serving_spells = find_spells(
        transactions,
        Period.until(end_date),
        is_serving() & F.isnotnull("work_region"),
        "work_region",
        noticed_on=F.last_day("eff_date"),
    )
    series = explode_month_ends(
        sum_overlapping_spans(
            serving_spells, ["work_region"], through=end_date, heads=F.lit(1)
        )
    )

    headcount = F.col("heads")
    region_window = Window.partitionBy("work_region").orderBy("month_end")
    future_counts = F.array(
        *(F.lead(headcount, i + 1).over(region_window) for i in range(months))
    )
    trend = (headcount - F.lag(headcount, TREND_MONTHS, 0).over(region_window)).cast(
        "double"
    )
    examples = (
        series.withColumns({"trend": trend, "later": future_counts})
        .withColumnRenamed("month_end", "origin")
        .filter(F.col("origin") <= day(cutoff))
        .select("*", F.posexplode("later").alias("ahead", "actual"))
        .withColumn("month_end", F.last_day(F.add_months("origin", F.col("ahead") + 1)))
    )
    training_trend = F.when(F.col("month_end") <= day(cutoff), F.col("trend"))
    horizon_window = Window.partitionBy("ahead")
    coefficient = F.try_divide(
        F.sum(training_trend * (F.col("actual") - headcount)).over(horizon_window),
        F.sum(training_trend * training_trend).over(horizon_window),
    )
    forecast = F.greatest(
        headcount + F.zeroifnull(coefficient) * F.col("trend"), F.lit(0.0)
    )
    return (
        examples.withColumn("forecast", forecast)
        .filter((F.col("origin") == day(cutoff)) & (headcount > 0))
        .select("work_region", "month_end", "actual", "forecast")
    )
