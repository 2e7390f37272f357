from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from staffspan.sources.workspace import (
    get_workspace_folder,
    stage_to_parquet,
    run_staged_steps,
)
from tests.checks import collect_sorted_rows


def list_staged_tables(spark):
    return set(Path(urlparse(get_workspace_folder(spark)).path).glob("stage-*"))


def doubled(rows):
    return stage_to_parquet(rows.select((F.col("id") * 2).alias("id")))


def test_staged_steps_retain_only_result_and_existing_tables(spark):
    input_df = stage_to_parquet(spark.range(3))
    initial_tables = list_staged_tables(spark)
    intermediate_table_counts = []

    def step(rows):
        intermediate_table_counts.append(
            len(list_staged_tables(spark) - initial_tables)
        )
        return run_staged_steps(rows, [doubled])

    assert collect_sorted_rows(run_staged_steps(input_df, [step] * 3)) == [
        (0,),
        (8,),
        (16,),
    ]
    assert intermediate_table_counts == [0, 1, 1]
    assert (
        initial_tables < list_staged_tables(spark)
        and len(list_staged_tables(spark) - initial_tables) == 1
    )
    assert input_df.count() == 3


def test_cleanup_preserves_table_staged_after_failed_step(spark):
    def failing_step(rows):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_staged_steps(spark.range(3), [doubled, failing_step])
    staged_df = stage_to_parquet(spark.range(3))
    run_staged_steps(staged_df, [doubled, doubled])
    assert staged_df.count() == 3
