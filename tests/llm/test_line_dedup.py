import random
from collections import Counter

import pytest

from staffspan.llm import line_dedup
from staffspan.llm.line_dedup import LineRuns, drop_frequent_lines, hash_lines
from tests.activity import recorded
from tests.checks import collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    assert_input_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_colliding_columns,
)


def brute_force_dedup_lines(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_frequencies = Counter()
    for _, text in {row[:2] for row in rows}:
        doc_frequencies.update(
            {normalize(line) for line in (text or "").split("\n")} - {""}
        )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_frequencies[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_hashed_lines_df(spark, first_id, *texts):
    return hash_lines(make_docs_df(spark, enumerate(texts, first_id)))


@pytest.mark.parametrize("batches", [1, 4])
def test_line_dedup_matches_brute_force(at_scale, batches):
    rng = random.Random(0)
    lines = [
        "Menu",
        " MENU\t\r",
        "\xa0menu",
        "Été",
        "été",
        "",
        " ",
        *map(str, range(60)),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=n % 7))) for n in range(150)]
    rows += [(200 + n, "hot\nline " + str(n)) for n in range(70)]
    rows += [(300, "hot\n" * 20_000), *make_edge_case_rows()]
    docs = with_colliding_columns(
        make_docs_df(at_scale, rows), "n_lines", "position", "batch"
    )
    cleaned = drop_frequent_lines(docs, min_documents=7, batches=batches).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in cleaned]
    assert Counter(actual) == Counter(brute_force_dedup_lines(rows, 7))
    assert_input_columns_preserved(cleaned)


def test_line_frequency_counts_distinct_documents(spark):
    rows = [(1, "a\na\na\nb\n"), (2, " B\nc"), (3, "d"), (3, "d"), (4, "b")]
    cleaned = drop_frequent_lines(make_docs_df(spark, rows), min_documents=2, batches=2)
    assert collect_sorted_rows(cleaned, "doc_id", "text", "n_lines", "n_dropped") == [
        (1, "a\na\na\n", 5, 1),
        (2, "c", 2, 1),
        (3, "d", 1, 0),
        (3, "d", 1, 0),
        (4, "", 1, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(make_docs_df(spark, [])).collect() == []


def test_runs_are_compacted_by_level_and_persist_across_restarts(spark, tmp_path):
    assert LineRuns(spark, str(tmp_path), 3).frequent().isEmpty()
    levels = []
    for batch in range(4):
        runs = LineRuns(spark, str(tmp_path), min_documents=3, fan_in=2)
        for _ in range(2):
            runs.add(
                batch,
                make_hashed_lines_df(
                    spark, batch, f"shared\nown {batch}\npair {batch // 2}"
                ),
            )
        levels.append(sorted(run.level for run in runs.runs))
        assert runs.frequent().count() == (batch >= 2)
    assert levels == [[0], [1], [0, 1], [2]]
    assert spark.sql("SHOW TABLES LIKE 'line_run_*'").isEmpty()
    with pytest.raises(ValueError, match="up to 3 documents"):
        LineRuns(spark, str(tmp_path), min_documents=5)


def test_add_skips_known_frequent_lines_without_shuffling_stored_runs(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path / "runs"), min_documents=2)
    runs.add(0, make_hashed_lines_df(spark, 0, "menu", "menu"))
    with recorded(spark, tmp_path) as activity:
        runs.add(1, make_hashed_lines_df(spark, 2, "menu\nnews"))
    assert spark.read.parquet(str(tmp_path / "runs" / runs.runs[1].name)).count() == 1
    nodes = (node for plan in activity.plans for node in plan)
    join = next(node for node in nodes if node["nodeName"] == "SortMergeJoin")
    assert "LeftAnti" in join["simpleString"] and "Exchange" not in str(
        join["children"][1]
    )


def test_interrupted_batch_is_not_counted(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(line_dedup, "write_note", raise_interrupted)
        LineRuns(spark, str(tmp_path), 2).add(
            0, make_hashed_lines_df(spark, 0, "once\ntwice", "twice")
        )
    runs = LineRuns(spark, str(tmp_path), 2)
    runs.add(0, make_hashed_lines_df(spark, 0, "once\ntwice", "twice"))
    assert runs.frequent().count() == 1
