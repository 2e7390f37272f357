"""Compare the generic operators with brute-force implementations on random data."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staffspan.operators import skew, spans
from staffspan.operators.backfills import trace_backfills
from staffspan.operators.graphs import find_roots, connected_components
from staffspan.operators.history import PERSON_KEY, get_history
from staffspan.operators.running import with_preceding
from tests.checks import assert_same_rows, collect_sorted_rows
from tests.samples import make_df, make_transactions_df, txn

SPAN_SCHEMA = {"key": "string", "first_day": "date", "last_day": "date", "value": "int"}
DAYS = [date(2023, 12, 1) + timedelta(days=n) for n in range(150)]


def random_spans(count):
    rng = random.Random(count)
    start_offsets = [rng.randrange(100) for _ in range(count)]
    return [
        (
            rng.choice("aab"),
            DAYS[start],
            DAYS[start + rng.choice([0, 1, 7, 40])],
            rng.randrange(9),
        )
        for start in start_offsets
    ]


def get_covering_values(rows, key, day):
    return [value for k, start, end, value in rows if k == key and start <= day <= end]


def make_skewed_df(session, value_col, num_rows, key_type="bigint"):
    """Build a DataFrame where about a third of the rows have key 1 and some have a null key."""
    rng = random.Random(num_rows)
    keys = [
        rng.choice([1, 1, None, *rng.sample(range(2, 90), 3)]) for _ in range(num_rows)
    ]
    return make_df(
        session, {"key": key_type, value_col: "int"}, list(zip(keys, range(num_rows)))
    )


def test_sum_overlapping_spans_matches_daily_totals(spark):
    rows = random_spans(30)
    summed_spans = spans.sum_overlapping_spans(
        make_df(spark, SPAN_SCHEMA, rows), ["key"], total=F.col("value")
    )
    totals = [
        (key, day, sum(get_covering_values(rows, key, day)))
        for key in "ab"
        for day in DAYS
    ]
    daily_df = spans.explode_days(summed_spans.filter("total > 0"))
    assert collect_sorted_rows(daily_df, "key", "calendar_date", "total") == [
        row for row in totals if row[2]
    ]


def test_merged_spans_are_maximal(spark):
    rows = random_spans(12)

    def is_boundary(key, day, step):
        return get_covering_values(rows, key, day) and not get_covering_values(
            rows, key, day + timedelta(days=step)
        )

    merged_spans = spans.merge_overlapping_spans(
        make_df(spark, SPAN_SCHEMA, rows), ["key"]
    )
    for column, step in [("first_day", -1), ("last_day", 1)]:
        boundaries = [
            (key, day) for key in "ab" for day in DAYS if is_boundary(key, day, step)
        ]
        assert collect_sorted_rows(merged_spans, "key", column) == boundaries


def test_finds_min_covering_value_for_any_date(spark):
    rows = [
        *random_spans(40),
        ("a", date.min, date.max, 8),
        ("b", DAYS[140], date.max, 3),
    ]
    probes = [(key, day) for key in "abc" for day in [date.min, *DAYS, date.max]]
    probes_df = make_df(spark, {"key": "string", "day": "date"}, probes)
    min_values = spans.find_min_covering_value(
        make_df(spark, SPAN_SCHEMA, rows), probes_df, ["key"], "day", "value"
    )
    assert collect_sorted_rows(min_values) == [
        (*p, min(get_covering_values(rows, *p)))
        for p in probes
        if get_covering_values(rows, *p)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(crowded, how):
    df = make_skewed_df(crowded, "row", 200)
    lookup = make_skewed_df(crowded, "partner", 30, key_type="int")
    salted_df = skew.salted_join(df, lookup, ["key"], how, spread_by=["row"])
    assert_same_rows(salted_df, df.join(lookup, "key", how))


@pytest.mark.parametrize("sizes", [(120, 20), (20, 120), (90, 80), (90, 4), (4, 90)])
def test_salted_left_join_handles_skew_on_both_sides(crowded, sizes):
    left = make_skewed_df(crowded, "row", sizes[0])
    right = make_skewed_df(crowded, "partner", sizes[1])
    salted_df = skew.salted_many_to_many_left_join(
        left, right, ["key"], left_spread_by=["row"], right_spread_by=["partner"]
    )
    assert_same_rows(salted_df, left.join(right, "key", "left"))


def test_get_history_preserves_duplicate_transactions(either_session):
    df = make_transactions_df(
        either_session, [txn("1/5/2024", txn_id=1)] * 30 + [txn("1/6/2024")]
    )
    assert_same_rows(get_history(df.limit(1), df, PERSON_KEY), df)


def test_only_skewed_key_is_salted_into_balanced_buckets(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    df = session.range(3_000_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 3000) AS key"
    )
    skewed_keys = skew.find_skewed_keys(df, ["key"])
    bucket_sizes = collect_sorted_rows(
        df.groupBy("key", skewed_keys.one_lane(["id"])).count()
    )
    buckets_per_key = Counter(key for key, _, _ in bucket_sizes)
    assert [key for key, count in buckets_per_key.items() if count > 1] == [-1]
    assert max(size for _, _, size in bucket_sizes) <= skew.DEFAULT_ROWS_PER_SALT_BUCKET


@pytest.mark.parametrize("small_groups", [False, True])
def test_running_aggregates_carry_across_range_partitions(spark, small_groups):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(session, "row", 400).fillna(1)
    is_odd = F.col("row") % 2 == 1
    value = F.when(F.col("row") % 40 == 7, F.hash("row"))
    window = (
        Window.partitionBy("key")
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = {
        "odd": F.count_if(is_odd).over(window),
        "top": F.max(value).over(window),
    }
    aggregates = {"counts": {"odd": is_odd}, "maxima": {"top": value}}
    result = with_preceding(
        df, ["key"], ["row"], **aggregates, small_groups=small_groups
    )
    assert_same_rows(result, df.withColumns(expected_columns))


def test_find_roots_handles_deep_hierarchies_and_detects_cycles(crowded):
    rng = random.Random(5)
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        70: 71,
        71: 72,
        72: 70,
    }
    parents |= {
        node: rng.choice([0, 0, None, rng.randrange(node)]) for node in range(73, 200)
    }

    def get_path_to_root(node):
        path = [node]
        while parents[path[-1]] is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return path if parents[path[-1]] is None else []

    paths = {node: get_path_to_root(node) for node in parents}
    subtree_sizes = Counter(ancestor for path in paths.values() for ancestor in path)
    nodes = make_df(crowded, {"node": "int", "parent": "int"}, parents.items())
    result = find_roots(
        nodes.withColumn("team", F.lit(1).cast("long")), totals=["team"]
    )
    assert collect_sorted_rows(
        result.dropna(subset="root"), "node", "root", "depth", "team"
    ) == [
        (node, path[-1], len(path) - 1, subtree_sizes[node])
        for node, path in paths.items()
        if path
    ]
    rootless_nodes = result.filter("root IS NULL AND depth IS NULL")
    assert collect_sorted_rows(rootless_nodes, "node") == [
        (node,) for node, path in paths.items() if not path
    ]


def test_connected_components_on_chains_stars_and_random_edges(crowded):
    rng = random.Random(8)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200)), (7, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    labels = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    edges_df = make_df(
        crowded, {"a": "int", "b": "int"}, [*edges, *edges[:9], (3, None)]
    )
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_trace_backfills_matches_breadth_first_search(crowded):
    rng = random.Random(13)
    home_positions = {
        person: rng.choice([None, 1, *rng.sample(range(90), 6)]) for person in range(70)
    }
    persons = rng.choices(list(home_positions), k=100)
    assignments = [
        (person, rng.randrange(90), home_positions[person]) for person in persons
    ]
    chain = [(position, position, position + 1) for position in range(100, 140)]
    cycle = [(200, 200, 201), (201, 201, 200)]
    assignments = dict(
        enumerate([*assignments, *chain, *cycle, (300, 300, 300), (301, None, None)])
    )
    backfilled = {
        txn_id: [
            other_txn_id
            for other_txn_id, (other_person, _, home_position) in assignments.items()
            if home_position is not None
            and home_position == position
            and other_person != person
        ]
        for txn_id, (person, position, _) in assignments.items()
    }
    paths = {txn_id: (0, txn_id) for txn_id in assignments if not backfilled[txn_id]}
    for _ in assignments:
        for txn_id, parent_ids in backfilled.items():
            if candidates := [
                (paths[p][0] + 1, paths[p][1]) for p in parent_ids if p in paths
            ]:
                paths[txn_id] = min(candidates)
    schema = dict.fromkeys(
        ["txn_id", "person_id", "position_no", "home_position_no"], "bigint"
    )
    result = trace_backfills(
        make_df(crowded, schema, [(n, *fields) for n, fields in assignments.items()])
    )
    assert collect_sorted_rows(result, "txn_id", "depth", "head_txn_id") == [
        (txn_id, *paths.get(txn_id, (None, None))) for txn_id in assignments
    ]
