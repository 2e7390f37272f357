"""Graph algorithms whose iteration count is logarithmic in the depth of the graph.

Each iteration is staged to shared storage, which keeps query plans short and limits the cost of a
lost executor to one iteration. There is no iteration limit: every loop runs until convergence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.operators.skew import salted_join
from staffspan.sources.workspace import stage_to_parquet


def find_roots(nodes: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Add each node's ``root`` and ``depth`` by following ``parent`` pointers.

    Each ``node`` must be unique, and its ``parent`` must be another node or null. Both new columns
    are null if the path leads into a cycle. Outside cycles, each column in ``totals`` is replaced
    by its sum over the node and all its descendants.

    Uses pointer jumping: after k iterations, ``_hop`` is the ancestor 2^k levels up, or null if
    the root is closer, and the totals cover the same number of levels down.
    """
    pointers = stage_to_parquet(
        nodes.withColumns(
            {
                "_hop": F.col("parent"),
                "root": F.coalesce("parent", "node"),
                "depth": F.isnotnull("parent").cast("long"),
            }
        )
    )
    # Depths are contiguous, so if an iteration resolves no new nodes, only cycles remain.
    previous_count = None
    while (unresolved_count := pointers.filter(F.isnotnull("_hop")).count()) not in (
        0,
        previous_count,
    ):
        pointers = stage_to_parquet(_jump_pointers(pointers, totals))
        previous_count = unresolved_count
    resolved_columns = {
        name: F.when(F.isnull("_hop"), F.col(name)) for name in ("root", "depth")
    }
    return pointers.withColumns(resolved_columns).drop("_hop")


def _jump_pointers(pointers: DataFrame, totals: Sequence[str]) -> DataFrame:
    ancestors = pointers.select(
        F.col("node").alias("_hop"), F.struct("_hop", "root", "depth").alias("_ahead")
    )
    updated = salted_join(
        pointers, ancestors, ["_hop"], "left", spread_by=["node"]
    ).withColumns(
        {
            "_hop": F.col("_ahead._hop"),
            "root": F.coalesce("_ahead.root", "root"),
            "depth": F.col("depth") + F.zeroifnull("_ahead.depth"),
        }
    )
    if totals:
        sums = F.struct(*(F.sum(name).alias(name) for name in totals))
        descendant_totals = pointers.groupBy(F.col("_hop").alias("node")).agg(
            sums.alias("_below")
        )
        updated = updated.join(descendant_totals, "node", "left").withColumns(
            {name: F.col(name) + F.zeroifnull(f"_below.{name}") for name in totals}
        )
    return updated.drop("_ahead", "_below")


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each connected ``node`` with the minimum node of its ``component``.

    The minimum node itself is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and the edges of a
    high-degree node are aggregated rather than collected.
    """
    edges = stage_to_parquet(
        input_edges.filter(F.col(src_column) != F.col(dst_column))
        .select(
            F.greatest(src_column, dst_column).alias("high"),
            F.least(src_column, dst_column).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stage_to_parquet(_small_star(stage_to_parquet(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return salted_join(
        edges, min_neighbours, [endpoint], "left", spread_by=["high", "low"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = _with_min_neighbour(edges, "high")
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the high endpoint of every edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
