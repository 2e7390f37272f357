"""Sketches and samples stay within their stated error bounds compared with exact results."""

import math
from collections import Counter

import pytest

from staffspan.definitions import get_definition
from staffspan.reports import estimates, queries
from staffspan.sources.inputs import load_transactions
from tests.checks import collect_sorted_rows, query_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_interval_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    sorted_lengths_sql = f"""
        SELECT empl_class, list_sort(list(next_eff_date - eff_date))
        FROM ({get_definition("standing_rows")}) WHERE next_eff_date IS NOT NULL GROUP BY 1
    """
    lengths = dict(query_duckdb(data_dir, sorted_lengths_sql))
    quantiles = collect_sorted_rows(queries.approx_interval_quantiles(spark, data_dir))
    assert len(quantiles) == len(lengths) * len(estimates.PERCENTS)
    for empl_class, percentile, count, length in quantiles:
        ranks = [
            rank for rank, value in enumerate(lengths[empl_class], 1) if value == length
        ]
        assert count == len(lengths[empl_class])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 100 + 1
        )


def test_frequent_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    exact_sql = """
        SELECT name, value, count(*) AS n
        FROM (UNPIVOT hr_transactions ON person_id, position_no)
        GROUP BY ALL HAVING n * 100 >= (SELECT count(*) FROM hr_transactions) ORDER BY ALL
    """
    assert collect_sorted_rows(
        queries.approx_busy_keys(spark, data_dir)
    ) == query_duckdb(data_dir, exact_sql)


def test_audit_sample_meets_quota_for_each_category(spark, data_dir):
    population_sql = f"""
        SELECT person_id, empl_record, txn_id, category FROM ({get_definition("latest_categories")})
        WHERE pay_status IN ('Active', 'Leave of Absence', 'Leave With Pay')
    """
    population = set(query_duckdb(data_dir, population_sql))
    stratum_sizes = Counter(row[3] for row in population)
    quotas = {
        name: min(size, max(5, math.ceil(size / 20)))
        for name, size in stratum_sizes.items()
    }
    sample = queries.category_audit_sample(spark, data_dir).collect()
    assert Counter(row.category for row in sample) == quotas
    assert len({row[:4] for row in sample} & population) == len(sample)
    for row in sample:
        size = stratum_sizes[row.category]
        assert (row.stratum_size, row.weight) == (size, size / quotas[row.category])


def test_audit_sample_depends_on_seed_not_partitioning(spark, medium_dir):
    transactions = load_transactions(spark, medium_dir)
    sample = collect_sorted_rows(estimates.category_audit_sample(transactions))
    assert (
        collect_sorted_rows(
            estimates.category_audit_sample(transactions.repartition(5))
        )
        == sample
    )
    assert (
        collect_sorted_rows(estimates.category_audit_sample(transactions, seed=1))
        != sample
    )
