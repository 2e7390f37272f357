"""Position graphs: reporting hierarchies, backfill chains and staff mobility."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.positions import extract_position_number
from staffspan.functions.status import has_code, is_on_strength, is_substantive
from staffspan.operators.backfills import trace_backfills
from staffspan.operators.graphs import find_roots, connected_components
from staffspan.operators.history import (
    PERSON_KEY,
    RECORD_KEY,
    record_window,
    report_day,
    get_rows_as_of,
    standing_rows,
)
from staffspan.operators.positions import POSITION_KEY, count_incumbents_as_of
from staffspan.operators.skew import find_skewed_keys, salted_join
from staffspan.sources.workspace import checkpoint


def reporting_chains(position_list: DataFrame) -> DataFrame:
    """Return each position's supervisor, root and depth, flagging chains that reach a cycle."""
    return find_roots(_build_supervisor_edges(position_list)).select(
        F.col("node").alias("position_code"),
        F.col("parent").alias("parent_code"),
        F.col("root").alias("top_code"),
        F.col("depth").cast("int").alias("depth"),
        F.isnull("root").alias("looped"),
    )


def manager_staffing_rollup(
    position_list: DataFrame, transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count the positions, staffed positions and incumbents in each position's subtree."""
    edges = _build_supervisor_edges(position_list)
    direct_reports = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("direct_reports")
    )
    staffing = salted_join(
        edges.join(direct_reports, "node", "left").withColumn(
            "position_text", extract_position_number("node")
        ),
        count_incumbents_as_of(transactions, report_day(transactions, as_of)),
        POSITION_KEY,
        "left",
        spread_by=["node"],
        heavy=find_skewed_keys(
            position_list.withColumn("position_text", extract_position_number()),
            POSITION_KEY,
        ),
    )
    node_measures = {
        "team_positions": F.lit(1),
        "team_staffed": F.isnotnull("holders"),
        "team_holders": F.zeroifnull("holders"),
    }
    nodes = staffing.select(
        "node",
        "parent",
        F.zeroifnull("direct_reports").alias("direct_reports"),
        *(value.cast("long").alias(name) for name, value in node_measures.items()),
    )
    teams = find_roots(nodes, totals=list(node_measures)).filter(F.isnotnull("root"))
    return teams.select(
        F.col("node").alias("position_code"), "direct_reports", *node_measures
    )


def backfill_chains(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each acting or assigned record with the root appointment of its backfill chain."""
    current_rows = get_rows_as_of(transactions, report_day(transactions, as_of)).filter(
        is_on_strength()
    )
    jobs = checkpoint(
        current_rows.select("txn_id", *RECORD_KEY, "appt_type", "position_no")
    )
    home_positions = (
        jobs.filter(is_substantive())
        .groupBy(*PERSON_KEY)
        .agg(F.min_by("position_no", "empl_record").alias("home_position_no"))
    )
    acting_jobs = jobs.filter(has_code("appt_type", codes.ACTING, codes.ASSIGNMENT))
    acting_with_home = salted_join(
        acting_jobs, home_positions, PERSON_KEY, "left", spread_by=["txn_id"]
    )
    return trace_backfills(
        acting_with_home.select(
            "txn_id", *PERSON_KEY, "position_no", "home_position_no"
        )
    )


def mobility_clusters(transactions: DataFrame) -> DataFrame:
    """Find connected components of positions linked by records moving directly between them."""
    edges = checkpoint(
        standing_rows(transactions)
        .select(
            "position_no", F.lag("position_no").over(record_window()).alias("came_from")
        )
        .filter(F.isnotnull("position_no"))
        .distinct()
    )
    components = connected_components(edges, "position_no", "came_from")
    members = components.toDF("position_no", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    positions = (
        edges.select("position_no")
        .distinct()
        .join(members, "position_no", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "position_no"))
    )
    skewed_keys = find_skewed_keys(members, ["cluster_id"])
    joined = salted_join(
        positions,
        cluster_sizes,
        ["cluster_id"],
        "left",
        spread_by=["position_no"],
        heavy=skewed_keys,
    )
    return joined.select("position_no", "cluster_id", "cluster_size").fillna(
        1, ["cluster_size"]
    )


def _build_supervisor_edges(position_list: DataFrame) -> DataFrame:
    """Map each position code (``node``) to the lowest other known code it reports to (``parent``)."""
    raw_edges = position_list.filter(F.col("position_code") != "").select(
        "position_code", "reports_to"
    )
    known_codes = raw_edges.select(
        F.col("position_code").alias("reports_to")
    ).distinct()
    resolved_edges = salted_join(
        raw_edges.distinct(),
        known_codes.withColumn("parent", F.col("reports_to")),
        ["reports_to"],
        "left",
        spread_by=["position_code"],
        heavy=find_skewed_keys(raw_edges, ["reports_to"]),
    )
    parent = F.min(F.nullif("parent", "position_code"))
    return resolved_edges.groupBy(F.col("position_code").alias("node")).agg(
        parent.alias("parent")
    )
