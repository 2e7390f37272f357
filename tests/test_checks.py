"""Test that the comparison against the reference SQL detects incorrect results."""

import pytest

from staffspan.catalog import QUERIES
from tests.checks import diff_against_reference


def test_diff_detects_missing_duplicate_and_perturbed_rows(spark, awkward_dir):
    name = "fiscal_year_person_years"
    result = QUERIES[name](spark, awkward_dir)
    perturbed = result.withColumn("person_years", result.person_years + 1e-5)
    assert list(diff_against_reference(result.limit(1), name, awkward_dir)) == [
        "defined"
    ]
    assert list(diff_against_reference(result.union(result), name, awkward_dir)) == [
        "computed"
    ]
    assert list(diff_against_reference(perturbed, name, awkward_dir)) == [
        "computed",
        "defined",
    ]
