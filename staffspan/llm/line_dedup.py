"""Remove lines shared by many documents, using LSM-style sorted runs of line hashes.

A run is a bucketed, sorted Parquet table of hashes and their document counts. All runs use the
same bucketing, so joining a batch to them is a sort-merge join that shuffles only the batch.
"""

import uuid
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffspan.llm.frames import WHITESPACE, ascii_lower, row_key, shuffle_partitions
from staffspan.operators.skew import salted_join
from staffspan.sources.files import list_partition_values, read_metadata, write_note
from staffspan.sources.schemas import get_unused_column_name
from staffspan.sources.workspace import make_temp_path, stage_to_parquet

_RUN_SCHEMA = "line_hash binary, documents long"


class Run(NamedTuple):
    level: int
    name: str


class LineRuns:
    """Tracks the document frequency of each line across all batches added to ``folder``.

    Each batch is written as a level-0 run, and ``fan_in`` runs at one level are compacted into a
    single run at the next, so the number of runs grows logarithmically. A manifest of the active
    runs is committed only after they are written, so an interrupted job leaves the counts unchanged
    and a later job can resume from the same folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fan_in: int = 3
    ) -> None:
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1, and fan_in at least 2")
        self._spark = spark
        self._folder = folder
        self._fan_in = fan_in
        versions = reversed(list_partition_values(spark, folder, "state"))
        state = next(
            filter(
                None, (read_metadata(spark, f"{folder}/state={v}") for v in versions)
            ),
            {},
        )
        if state.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"{folder} counts lines up to {state['min_documents']} documents"
            )
        self._min_documents = min_documents
        self._buckets = state.get("buckets") or shuffle_partitions(spark)
        self._last_batch = state.get("last_batch", -1)
        self._opened: dict[str, DataFrame] = {}
        self.runs = [Run(*run) for run in state.get("runs", [])]

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Update the counts with the ``hash_lines`` output for a batch of new documents.

        Batch ids must increase; replayed batches are skipped. Lines that are already frequent in
        a run need no further counting, so an anti-join drops them. This avoids storing boilerplate
        again with every batch.
        """
        if batch_id <= self._last_batch:
            return
        counts = lines.groupBy("line_hash").agg(
            F.count_distinct("document").alias("documents")
        )
        for run in self.runs:
            frequent_lines = self._read(run).filter(
                F.col("documents") >= self._min_documents
            )
            counts = counts.join(frequent_lines.hint("merge"), "line_hash", "left_anti")
        runs = self._compacted([*self.runs, self._write(counts, level=0)])
        version = (
            max(list_partition_values(self._spark, self._folder, "state"), default=0)
            + 1
        )
        state = {
            "min_documents": self._min_documents,
            "buckets": self._buckets,
            "last_batch": batch_id,
            "runs": runs,
        }
        write_note(self._spark, f"{self._folder}/state={version}", state)
        self.runs, self._last_batch = runs, batch_id

    def frequent(self) -> DataFrame:
        """Return each ``line_hash`` that occurs in at least ``min_documents`` documents."""
        counts = self._merged(self.runs)
        return counts.filter(F.col("documents") >= self._min_documents).select(
            "line_hash"
        )

    def _compacted(self, runs: list[Run]) -> list[Run]:
        level, run_count = Counter(run.level for run in runs).most_common(1)[0]
        if run_count < self._fan_in:
            return runs
        merged = self._write(
            self._merged([run for run in runs if run.level == level]), level + 1
        )
        return self._compacted([*(run for run in runs if run.level != level), merged])

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Sum the document counts across ``runs``.

        Runs are read as plain Parquet files because, on a union of bucketed tables, Spark 4.1
        plans the aggregation by bucket but scans by file.
        """
        counts = self._spark.read.schema(_RUN_SCHEMA).parquet(*map(self._path, runs))
        return counts.groupBy("line_hash").agg(F.sum("documents").alias("documents"))

    def _write(self, counts: DataFrame, level: int) -> Run:
        run = Run(level, f"line_run_{uuid.uuid4().hex}")
        writer = counts.repartition(self._buckets, "line_hash").write
        writer.bucketBy(self._buckets, "line_hash").sortBy("line_hash").saveAsTable(
            run.name, format="parquet", path=self._path(run)
        )
        self._read(run)
        return run

    def _read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table.

        Spark only gets bucketing metadata from the catalog, so this registers an external table
        and drops it once the DataFrame is resolved.
        """
        if run.name not in self._opened:
            location = self._path(run).replace("'", r"\'")
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {run.name} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            self._opened[run.name] = self._spark.table(run.name).select(
                "line_hash", "documents"
            )
            self._spark.sql(f"DROP TABLE {run.name}")
        return self._opened[run.name]

    def _path(self, run: Run) -> str:
        return f"{self._folder}/{run.name}"


def drop_frequent_lines(
    docs: DataFrame, *, min_documents: int = 10, min_length: int = 1, batches: int = 4
) -> DataFrame:
    """Remove lines whose normalized form occurs in at least ``min_documents`` documents.

    Documents are hash-partitioned into ``batches`` and added sequentially to a new ``LineRuns``;
    the number of batches does not affect the result. See ``hash_lines`` for normalization and
    ``remove_lines`` for the output. Rows with the same id and text, including nulls, count as one
    document and are all returned.
    """
    batch_expr = F.pmod(F.xxhash64("document"), F.lit(batches))
    lines = stage_to_parquet(
        hash_lines(docs, min_length).withColumn("batch", batch_expr), ["batch"]
    )
    runs = LineRuns(
        docs.sparkSession, make_temp_path(docs.sparkSession, "lines"), min_documents
    )
    for batch_id in range(batches):
        runs.add(batch_id, lines.filter(F.col("batch") == batch_id))
    return remove_lines(docs, lines, runs.frequent())


def hash_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``document``, ``position`` and a 128-bit ``line_hash`` for each normalized line.

    Normalization trims whitespace and lowercases A-Z. Lines shorter than ``min_length`` characters
    after trimming are omitted, so they are never removed from the text.
    """
    lines = docs.select(
        row_key().alias("document"), _split_lines().alias("lines")
    ).select("document", F.posexplode("lines").alias("position", "line"))
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
    return stripped.filter(F.length("line") >= min_length).select(
        "document",
        "position",
        F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash"),
    )


def remove_lines(
    docs: DataFrame, lines: DataFrame, hashes_to_drop: DataFrame
) -> DataFrame:
    """Remove the lines of ``text`` whose hash is in ``hashes_to_drop``.

    ``lines`` is the materialized output of ``hash_lines``. Adds ``n_lines`` (the count before
    removal) and ``n_dropped``. A null or empty text counts as one empty line and is returned as an
    empty string. A text with every line removed is also returned as an empty string. Empty input
    produces empty output.
    """
    key_col, dropped_col, lines_col = (
        get_unused_column_name(docs, name) for name in ("document", "dropped", "lines")
    )
    matched_lines = salted_join(
        lines,
        stage_to_parquet(hashes_to_drop),
        ["line_hash"],
        "left_semi",
        spread_by=["document"],
    )
    dropped_by_doc = matched_lines.groupBy(F.col("document").alias(key_col)).agg(
        F.collect_set("position").alias(dropped_col)
    )
    dropped_positions = F.coalesce(dropped_col, F.array().cast("array<int>"))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_positions
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(stage_to_parquet(dropped_by_doc), key_col, "left")
        .withColumn(lines_col, _split_lines())
        .withColumns(
            {
                "text": F.array_join(
                    F.transform(kept_positions, lambda pos: F.get(lines_col, pos)), "\n"
                ),
                "n_lines": F.size(lines_col).cast("long"),
                "n_dropped": F.size(dropped_positions).cast("long"),
            }
        )
        .drop(key_col, dropped_col, lines_col)
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")
