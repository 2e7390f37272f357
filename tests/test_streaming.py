"""Streaming jobs neither lose nor duplicate rows across interruptions, restarts and redelivery."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from staffspan.catalog import STREAM_JOBS
from staffspan.definitions import get_definition
from staffspan.sources.inputs import load_changes, load_extract
from staffspan.sources.schemas import CHANGES_SCHEMA, TABLE_SCHEMAS
from staffspan.sources.workspace import stage_to_parquet
from staffspan.streaming.change_feed import LandedChanges, QuickCorrections
from staffspan.streaming.feeds import read_file_stream, replay_as_stream
from staffspan.streaming.live_extract import LiveLatestTransactions
from tests.activity import recorded
from tests.checks import diff_against_reference, collect_sorted_rows, query_duckdb
from tests.samples import EXTRACT_DATE, make_change, make_extract_df, make_df, iso, txn


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_job_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, stop_before_completing, name
):
    job_class = STREAM_JOBS[name]
    rows = pq.read_table(f"{awkward_dir}/{job_class.feed}.parquet")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    third = len(rows) // 3
    pq.write_table(rows[third:], feed_dir / "late-rows-first.parquet")
    pq.write_table(rows[:-third], feed_dir / "some-sent-again.parquet")
    stream = read_file_stream(
        spark, str(feed_dir), TABLE_SCHEMAS[job_class.feed], files_per_batch=1
    )

    def create_job():
        job = job_class(spark, str(tmp_path / "state"))
        job.load_from(awkward_dir)
        return job

    interrupted_job = create_job()
    stop_before_completing(f"{interrupted_job.table.folder}/batch=2")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        interrupted_job.catch_up(stream)
    assert interrupted_job.table.batches()[-1] == 1

    columns = [
        row[0] for row in query_duckdb(awkward_dir, f"DESCRIBE {get_definition(name)}")
    ]
    assert (
        diff_against_reference(
            create_job().catch_up(stream).select(*columns), name, awkward_dir
        )
        == {}
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_transactions",
        "stream_position_staffing",
        "stream_term_starts",
        "stream_daily_headcount",
    ],
)
def test_small_batch_scans_only_a_fraction_of_stored_transactions(
    spark, large_dir, tmp_path, name
):
    extract = load_extract(spark, large_dir)
    state_dir = str(tmp_path / "state")
    job = STREAM_JOBS[name](spark, state_dir)
    job.load_from(large_dir)
    if not job.starts_from:
        job.apply(extract, 0)
    unskewed_keys = extract.groupBy("person_id").count().filter("count < 100")
    changes = load_changes(spark, large_dir).join(unskewed_keys, "person_id", "semi")
    # The next day's batch reads more because future-dated rows also become effective, including
    # one for a person who accounts for 10% of all rows.
    for batch_id, (days_later, max_fraction) in enumerate([(0, 0.06), (1, 0.25)], 1):
        batch_changes = changes.orderBy("change_id").offset(10 * batch_id).limit(10)
        batch_df = stage_to_parquet(
            batch_changes.withColumn(
                "data_update_date", F.lit(EXTRACT_DATE) + days_later
            )
        )
        with recorded(spark, tmp_path) as activity:
            job.apply(batch_df, batch_id)
        state_paths = ("/extract/", "/agenda/", "/transactions/")
        assert (
            0
            < sum(map(activity.rows_read_from, state_paths))
            < max_fraction * extract.count()
        )


def test_start_fails_when_batches_exist_without_offsets(spark, tmp_path):
    job = LandedChanges(spark, str(tmp_path / "state"))
    job.apply(
        make_df(spark, CHANGES_SCHEMA, [make_change(1, "insert", 1, "1/5/2024")]), 1
    )
    (tmp_path / "feed").mkdir()
    with pytest.raises(RuntimeError, match="offsets is gone"):
        job.start(read_file_stream(spark, str(tmp_path / "feed"), CHANGES_SCHEMA))


def test_latest_transaction_is_updated_after_each_batch(spark, tmp_path):
    job = LiveLatestTransactions(spark, str(tmp_path))
    job.load(
        make_extract_df(spark, [txn("1/1/2024"), txn("6/1/2024"), txn("10/1/2024")])
    )
    other_person_fields = {
        "person_id": 2,
        "in_program": "N",
        "data_update_date": iso("2024-10-01"),
    }
    steps = [
        (make_change(1, "delete", 2, "6/1/2024"), [(1,)]),
        (make_change(2, "insert", 9, "1/1/2024", **other_person_fields), [(3,)]),
        (make_change(3, "update", 3, "10/1/2024", in_program="N"), []),
    ]
    for batch_id, (change, expected) in enumerate(steps, 1):
        job.apply(make_df(spark, CHANGES_SCHEMA, [change]), batch_id)
        assert collect_sorted_rows(job.read(), "txn_id") == expected


def test_out_of_order_correction_is_matched_exactly_once(spark, tmp_path):
    job = QuickCorrections(spark, str(tmp_path))
    corrections = [
        make_change(2, "update", 1, "01/05/2024", at="2024-10-01 09:00:01.9"),
        make_change(3, "delete", 1, "TBD", at="2024-10-02 09:00"),
        make_change(4, "update", 1, "1/5/2024", at="2024-10-02 09:00:00.000001"),
    ]
    inserts = [make_change(1, "insert", 1, "1/5/2024", at="2024-10-01 09:00")]
    for batch_id, changes in enumerate(
        [corrections, inserts, corrections + inserts], 1
    ):
        job.apply(make_df(spark, CHANGES_SCHEMA, changes), batch_id)
    assert collect_sorted_rows(
        job.read(), "change_id", "seconds_later", "date_moved"
    ) == [
        (2, 1, False),
        (3, 86_400, True),
    ]


def test_replay_produces_multiple_micro_batches(spark, awkward_dir, tmp_path):
    changes = spark.read.parquet(f"{awkward_dir}/hr_updates.parquet")
    job = LandedChanges(spark, str(tmp_path / "state"))
    job.catch_up(replay_as_stream(changes, CHANGES_SCHEMA, str(tmp_path / "feed")))
    assert job.table.batches() == job.quarantine.batches() == [1, 2, 3]
    quarantined = set(
        collect_sorted_rows(job.quarantine.read(), "change_id", "raw_date")
    )
    assert quarantined and quarantined <= set(
        collect_sorted_rows(changes, "change_id", "eff_date")
    )
