"""Trace backfill chains of people acting in each other's positions.

Acting assignment A *backfills* assignment B if they belong to different people and A's acting
position is B's home position. A pooled position would produce a quadratic number of edges, so the
edges are never materialized. Instead, each position propagates its best value, plus the second
best so that the person who supplied the best is not matched to themselves.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffspan.operators.skew import find_skewed_keys, salted_join
from staffspan.sources.workspace import stage_to_parquet


def trace_backfills(assignments: DataFrame) -> DataFrame:
    """Add each assignment's nearest chain head (``head_txn_id``) and distance to it (``depth``).

    ``assignments`` must have ``txn_id``, ``person_id``, ``position_no`` and ``home_position_no``.
    A head is an assignment that backfills no other. Ties go to the head with the lowest ID, and
    both new columns are null if no head is reachable.

    Each iteration relaxes paths by one edge, until convergence. Each assignment also has a
    shortcut pointer up its chain whose length doubles per iteration (pointer jumping), so long
    chains need few iterations.
    """
    linked = _with_min_backfilled_value(stage_to_parquet(assignments), "txn_id")
    head_path = F.struct(
        F.lit(0).cast("long").alias("depth"), F.col("txn_id").alias("head")
    )
    initial_columns = {
        "route": F.when(F.isnull("best"), head_path),
        "shortcut": F.col("best"),
    }
    paths = stage_to_parquet(linked.withColumns(initial_columns).drop("best"))
    shortcut_length = 1
    while True:
        paths = stage_to_parquet(_relax_paths(paths, shortcut_length))
        if paths.filter("improved").isEmpty():
            break
        # Overestimating a shortcut's length is harmless. The cap keeps the sums from overflowing.
        shortcut_length = min(2 * shortcut_length, 2**31)
    return paths.select(
        *assignments.columns,
        F.col("route.head").alias("head_txn_id"),
        F.col("route.depth").cast("int").alias("depth"),
    )


def _relax_paths(paths: DataFrame, shortcut_length: int) -> DataFrame:
    shortcut_targets = paths.select(
        F.col("txn_id").alias("shortcut"),
        F.col("shortcut").alias("onward"),
        F.col("route").alias("far"),
    )
    candidates = _with_min_backfilled_value(paths, "route")
    skewed_keys = find_skewed_keys(paths, ["shortcut"])
    joined = salted_join(
        candidates,
        shortcut_targets,
        ["shortcut"],
        "left",
        spread_by=["txn_id"],
        heavy=skewed_keys,
    )
    shortest_path = F.least(
        "route",
        F.col("best").withField("depth", F.col("best.depth") + 1),
        F.col("far").withField("depth", F.col("far.depth") + shortcut_length),
    )
    updates = {
        "route": shortest_path,
        "improved": ~shortest_path.eqNullSafe(F.col("route")),
        "shortcut": F.col("onward"),
    }
    return joined.withColumns(updates).drop("best", "far", "onward")


def _with_min_backfilled_value(assignments: DataFrame, value_column: str) -> DataFrame:
    """Add ``best``, the minimum ``value_column`` over the assignments that each row backfills."""
    row_number = F.row_number().over(
        Window.partitionBy("home_position_no").orderBy("offer")
    )
    top_candidates = (
        assignments.dropna(subset=[value_column, "home_position_no"])
        .groupBy("home_position_no", "person_id")
        .agg(F.struct(F.min(value_column).alias("value"), "person_id").alias("offer"))
        .withColumn("place", row_number)
        .filter("place <= 2")
        .groupBy(F.col("home_position_no").alias("position_no"))
        .agg(F.min("offer").alias("first"), F.max("offer").alias("second"))
    )
    other_person_values = [
        F.when(
            F.col(f"{candidate}.person_id") != F.col("person_id"),
            F.col(f"{candidate}.value"),
        )
        for candidate in ("first", "second")
    ]
    joined = salted_join(
        assignments, top_candidates, ["position_no"], "left", spread_by=["txn_id"]
    )
    return joined.withColumn("best", F.coalesce(*other_person_values)).drop(
        "first", "second"
    )
