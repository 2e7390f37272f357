"""Record linkage that suggests a position for each planned or mistyped tracker row.

Three rules run in order, each on the rows and positions that are still unmatched:

* ``number``: the digits entered match the position's number.
* ``timing``: among positions with the row's title and region, this one was first staffed closest
  to the date predicted by the time-to-staff model. If several rows pick the same position, the
  closest one gets it and the others are retried once.
* ``description``: the position has the row's title and region and has never been held.

A holdout evaluation (``trial``) runs alongside the real matching: a fifth of the known links are
masked and must be recovered against the same competing candidates. No rule compares rows with
positions pairwise.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan.functions.dates import parse_date
from staffspan.functions.positions import (
    transaction_position_number,
    normalize_position_number,
    extract_position_number,
)
from staffspan.functions.status import is_serving
from staffspan.functions.text import empty_as_null, normalize_text
from staffspan.models.staffing_time import time_to_staff_estimate
from staffspan.operators.history import filter_dated_rows, get_latest_per_key
from staffspan.operators.positions import POSITION_KEY, join_tracker_lookup
from staffspan.operators.running import with_preceding
from staffspan.operators.skew import salted_join
from staffspan.sources.workspace import stage_to_parquet

_BLOCKING_KEY = ("trial", "title", "region")
_ROW = ["trial", "pn_id"]
_POSITION = ["trial", "position_code"]

_HOLDOUT_MODULUS = 5


def match_planned_positions(
    tracker: DataFrame,
    position_list: DataFrame,
    transactions: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row per tracker row whose number is in neither the position list nor the extract.

    ``position_code`` is the suggested untracked position, assigned to at most one row, or null.
    ``equally_good`` counts the tied candidates. ``hit_rate`` is the holdout precision of matches
    with the same ``basis`` and closeness. It estimates the probability of a correct match given
    that the row's position is listed, which a planned one may not be. Typos cannot be held out,
    so for ``number`` it is the rate at which the job titles agree.
    """
    positions = _known_positions(position_list, transactions, tracker)
    rows = _prepare_tracker_rows(
        tracker, positions, time_to_staff_estimate(tracker, transactions, as_of)
    )
    unmatched_rows = rows
    unmatched_positions = stage_to_parquet(_build_candidate_pools(positions))
    rule_matches = []
    for rule in (
        _match_by_number,
        _match_by_timing,
        _match_by_timing,
        _match_by_description,
    ):
        rule_matches.append(stage_to_parquet(rule(unmatched_rows, unmatched_positions)))
        unmatched_rows = unmatched_rows.join(rule_matches[-1], _ROW, "left_anti")
        unmatched_positions = unmatched_positions.join(
            rule_matches[-1], _POSITION, "left_anti"
        )
    matches = reduce(DataFrame.unionByName, rule_matches)

    group_key = ["basis", "closeness"]
    hit_rate = (F.count_if("is_right") + 1) / (F.count("is_right") + 2)
    # Three rules with about twenty closeness levels: always small enough to broadcast.
    hit_rates = F.broadcast(matches.groupBy(*group_key).agg(hit_rate.alias("hit_rate")))
    suggestions = rows.filter("NOT trial").join(
        matches.join(hit_rates, group_key), _ROW, "left"
    )
    return suggestions.select(
        "pn_id", "position_ref", "position_code", "basis", "hit_rate", "equally_good"
    )


def _is_holdout() -> Column:
    return F.pmod(F.xxhash64(*POSITION_KEY), F.lit(_HOLDOUT_MODULUS)) == 0


def _known_positions(
    position_list: DataFrame, transactions: DataFrame, tracker: DataFrame
) -> DataFrame:
    """Return one row per position number in the list or extract, with each source's attributes."""
    listed = position_list.groupBy(
        extract_position_number().alias("position_text")
    ).agg(
        F.min("position_code").alias("position_code"),
        F.min(empty_as_null(normalize_text("job_title"))).alias("title"),
        F.min(empty_as_null(normalize_text("city"))).alias("city"),
    )
    region = empty_as_null(normalize_text("work_region"))
    first_service = F.min(
        F.when(is_serving(), F.struct("eff_date", region.alias("region")))
    )
    held = (
        filter_dated_rows(transactions)
        .groupBy(transaction_position_number().alias("position_text"))
        .agg(first_service.alias("first_service"), F.lit(True).alias("was_held"))
    )
    tracked = tracker.groupBy(F.col("position_ref").alias("position_text")).agg(
        F.min(region).alias("tracked_region"), F.lit(True).alias("is_tracked")
    )
    joined = listed.join(held, list(POSITION_KEY), "full").join(
        tracked, list(POSITION_KEY), "left"
    )
    return stage_to_parquet(joined.filter(F.col("position_text") != "").fillna(False))


def _prepare_tracker_rows(
    tracker: DataFrame, positions: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Return the unlinked tracker rows, plus a ``trial`` copy that also includes holdout rows."""
    links = positions.select(
        *POSITION_KEY, F.isnotnull("position_code").alias("is_listed")
    )
    is_unlinked = F.isnull("is_listed")
    expected_date = F.date_add(
        parse_date("approved_on"), F.col("predicted_days").cast("int")
    )
    return stage_to_parquet(
        join_tracker_lookup(tracker, links)
        .join(estimates, "pn_id")
        .withColumn("trial", F.explode(F.lit([True, False])))
        .filter(is_unlinked | (F.col("trial") & F.col("is_listed") & _is_holdout()))
        .select(
            *_ROW,
            "position_ref",
            F.when(is_unlinked, normalize_position_number("position_ref")).alias(
                "position_text"
            ),
            F.when(~is_unlinked, F.col("position_ref")).alias("hidden_number"),
            normalize_text("job_title").alias("title"),
            normalize_text("work_region").alias("region"),
            expected_date.alias("staffed_on"),
        )
    )


def _build_candidate_pools(positions: DataFrame) -> DataFrame:
    """Return untracked listed positions, plus a ``trial`` copy that also includes holdout ones.

    The list has cities but no regions, so each city is mapped to the most common region among its
    tracked positions.
    """
    city_regions = (
        positions.dropna(subset=["city", "tracked_region"])
        .groupBy("city", "tracked_region")
        .count()
        .groupBy("city")
        .agg(
            F.max(F.struct("count", "tracked_region"))["tracked_region"].alias(
                "city_region"
            )
        )
    )
    listed = positions.filter(F.isnotnull("position_code"))
    return (
        salted_join(listed, city_regions, ["city"], "left", spread_by=POSITION_KEY)
        .withColumn("trial", F.explode(F.lit([True, False])))
        .filter(~F.col("is_tracked") | (F.col("trial") & _is_holdout()))
        .withColumn("region", F.coalesce("first_service.region", "city_region"))
        .withColumn("staffed_on", F.col("first_service.eff_date"))
        .select(
            *_BLOCKING_KEY, *POSITION_KEY, "position_code", "was_held", "staffed_on"
        )
    )


def _resolve_match_conflicts(
    pairs: DataFrame, basis: str, is_correct: Column | None = None
) -> DataFrame:
    """Keep the candidate pair with the lowest ``doubt`` (always at least 1) for each position."""
    matches_holdout = extract_position_number() == F.col("hidden_number")
    scored = pairs.withColumn("certainty", -F.col("doubt"))
    return get_latest_per_key(scored, _POSITION, ["certainty", "pn_id"]).select(
        *_ROW,
        "position_code",
        "equally_good",
        F.lit(basis).alias("basis"),
        F.ceil(F.log2("doubt")).alias("closeness"),
        (matches_holdout if is_correct is None else is_correct).alias("is_right"),
    )


def _match_by_number(rows: DataFrame, pools: DataFrame) -> DataFrame:
    candidates = pools.select(
        *_POSITION, *POSITION_KEY, F.col("title").alias("listed_title")
    )
    pairs = salted_join(rows, candidates, ["trial", *POSITION_KEY], spread_by=["pn_id"])
    scored = pairs.withColumns(
        dict.fromkeys(["doubt", "equally_good"], F.lit(1).cast("long"))
    )
    return _resolve_match_conflicts(
        scored, "number", F.when(~F.col("trial"), F.expr("title = listed_title"))
    )


def _match_by_description(rows: DataFrame, pools: DataFrame) -> DataFrame:
    """Pair each block's n-th row with its n-th never-held position, as all candidates are tied."""

    def add_row_index(df: DataFrame, order_col: str) -> DataFrame:
        valid_rows = df.dropna(subset=list(_BLOCKING_KEY))
        return with_preceding(
            valid_rows, _BLOCKING_KEY, [order_col], counts={"turn": F.lit(True)}
        )

    never_held = pools.filter("NOT was_held").select(*_BLOCKING_KEY, "position_code")
    joined = add_row_index(rows, "pn_id").join(
        add_row_index(never_held, "position_code"), [*_BLOCKING_KEY, "turn"]
    )
    block_sizes = never_held.groupBy(*_BLOCKING_KEY).agg(
        F.count("*").alias("equally_good")
    )
    pairs = salted_join(joined, block_sizes, _BLOCKING_KEY, spread_by=["pn_id"])
    return _resolve_match_conflicts(
        pairs.withColumn("doubt", F.col("equally_good")), "description"
    )


def _match_by_timing(rows: DataFrame, pools: DataFrame) -> DataFrame:
    """Match on the nearest staffing date, using windows for a backward and a forward as-of join."""
    key = [*_BLOCKING_KEY, "staffed_on"]
    candidate = F.struct(
        F.min("position_code").alias("position_code"),
        F.count("*").alias("equally_good"),
    )
    candidates = pools.dropna(subset=key).groupBy(*key).agg(candidate.alias("offer"))
    timeline = rows.select(*key).dropna().distinct().join(candidates, key, "full")
    dated_candidate = F.when(F.isnotnull("offer"), F.struct("staffed_on", "offer"))
    neighbours = []
    for direction in (F.asc, F.desc):
        window = Window.partitionBy(*_BLOCKING_KEY).orderBy(direction("staffed_on"))
        last_candidate = F.last(dated_candidate, ignorenulls=True).over(window)
        distance = F.abs(F.datediff(last_candidate["staffed_on"], "staffed_on")) + 1
        neighbour = F.struct(
            distance.alias("doubt"), last_candidate["offer"].alias("offer")
        )
        neighbours.append(F.when(last_candidate.isNotNull(), neighbour))
    nearest = timeline.select(*key, F.least(*neighbours).alias("nearest")).select(
        *key, "nearest.*"
    )
    best_candidates = nearest.filter(F.isnotnull("offer")).select(
        *key, "doubt", "offer.*"
    )
    return _resolve_match_conflicts(
        salted_join(rows, best_candidates, key, spread_by=["pn_id"]), "timing"
    )
