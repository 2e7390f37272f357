"""Running aggregates over ordered groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan.sources.workspace import checkpoint


def with_preceding(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    counts: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``counts`` holds conditions to count and ``maxima`` holds expressions to take the maximum of.
    ``order`` must be unique within a group, and the columns in ``by`` must not be null.

    A window partitioned by group processes each group in one task, so it is used only when the
    caller has checked for skew and set ``small_groups``. Otherwise the rows are range partitioned
    evenly, each partition is scanned independently, and only partition totals are carried forward.
    """
    counts, maxima = counts or {}, maxima or {}
    indicators = {name: F.when(condition, 1) for name, condition in counts.items()}
    rows = rows.withColumns({**indicators, **maxima})
    agg_funcs: dict[str, Callable[[str], Column]] = {
        **dict.fromkeys(counts, F.sum),
        **dict.fromkeys(maxima, F.max),
    }

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding_window)
            for name, agg_func in agg_funcs.items()
        }

    if small_groups:
        running_aggs = aggregate_preceding(by, order)
        return rows.withColumns(
            running_aggs | {name: F.zeroifnull(running_aggs[name]) for name in counts}
        )

    # Checkpoint so that all downstream reads and retries see the same sampled range boundaries.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_offsets = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(aggregate_preceding(by, ["_range"]))
        .select(*by, "_range", F.struct(*agg_funcs).alias("_carried"))
    )
    return (
        partitioned_df.withColumns(aggregate_preceding([*by, "_range"], order))
        .join(partition_offsets, [*by, "_range"])
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}")
                for name in counts
            }
        )
        .withColumns({name: F.greatest(name, f"_carried.{name}") for name in maxima})
        .drop("_range", "_carried")
    )
