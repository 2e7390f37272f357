"""Daily tables written directly from spans contain exactly the rows of the Spark expansion."""

import pytest
from staffspan.session import releasing_shuffles
from staffspan.settings import Period
from staffspan.sources import day_files
from tests.samples import iso, txn

WINTER = Period(iso("2024-09-11"), iso("2025-02-10"))
WINTER_DAYS = 153


@pytest.fixture(autouse=True)
def any_size(monkeypatch):
    monkeypatch.setattr(day_files, "_ROWS_WORTH_A_WORKER", 0)


def make_staff_transactions(num_persons):
    return [txn("1/5/2020", person_id=person_id) for person_id in range(num_persons)]


def get_max_generated_rows(activity):
    nodes = [
        node
        for plan in activity.plans
        for node in plan
        if node["nodeName"] == "Generate"
    ]
    accumulator_ids = [
        metric["accumulatorId"] for node in nodes for metric in node["metrics"]
    ]
    return max(
        activity.counters.get(accumulator_id, 0) for accumulator_id in accumulator_ids
    )


@pytest.mark.parametrize("chosen, during", [(None, "true"), ("false", "false")])
def test_shuffle_cleanup_respects_and_restores_session_config(spark, chosen, during):
    session = spark.newSession()
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if chosen:
        session.conf.set(conf_key, chosen)
    with releasing_shuffles(session):
        assert session.conf.get(conf_key) == during
    assert session.conf.get(conf_key, None) == chosen
