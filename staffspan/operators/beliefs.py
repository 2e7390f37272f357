"""Bitemporal history: which row was known to be in effect over each range of logged changes.

A date is *fixed* if it has a row that no change affects. Such a date cannot be removed, so the
effect of a change never extends past it. Fixed dates therefore split a record into independent
*segments*, identified by the ``stretch`` column.

A segment has one numbered *state* for each change that affects it, with the extract as state 0.
Only those states are computed, each with one row per date, so an unchanged segment costs no more
than its own rows. No step needs all rows of a skewed record in a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.operators.history import RECORD_KEY, TRANSACTION_KEY, get_latest_per_key
from staffspan.operators.running import with_preceding
from staffspan.operators.skew import find_skewed_keys, salted_join
from staffspan.operators.spans import MAX_TASKS, split_into_segment_tree_blocks
from staffspan.sources.workspace import stage_to_parquet

_TRACKED_COLUMNS = (
    "in_program",
    "appt_type",
    "empl_class",
    "pay_status",
    "position_no",
)
_INTRADAY_ORDER = ("eff_seq", "txn_id")
_INTERVAL_COLUMNS = (*RECORD_KEY, "eff_date", "next_eff_date", *_TRACKED_COLUMNS)
_DATE_KEY = (*RECORD_KEY, "eff_date")
_SEGMENT_KEY = (*RECORD_KEY, "stretch")
_STATE_KEY = (*_SEGMENT_KEY, "state")

_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class _RowCountPartitioner:
    """Repartitions DataFrames of about ``count`` rows to keep the rows per task bounded.

    Spark sizes tasks by compressed bytes, and these rows compress very well. If a key is skewed
    (``is_heavy``), repartitioning is skipped so that rows can be reduced before the shuffle.
    """

    count: int
    is_heavy: bool = False

    def deal(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        if self.is_heavy:
            return df
        num_partitions = min(math.ceil(self.count / _ROWS_PER_TASK), MAX_TASKS)
        return df.repartition(
            max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *key
        )


def as_known_history(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per validity interval and maximal range of changes that left it unmodified.

    ``from_change_id`` is null if the range starts at the extract, and ``until_change_id`` is null
    if it is still current. Both inputs must have parsed dates. Duplicates and row order do not
    affect the result.
    """
    has_small_change_groups = not find_skewed_keys(changes, TRANSACTION_KEY)
    payload = F.when(
        F.isnotnull("eff_date"),
        F.struct(*RECORD_KEY, "eff_date", "eff_seq", *_TRACKED_COLUMNS),
    )
    change_entries = changes.select(
        *TRANSACTION_KEY,
        F.when(F.col("change_kind") != codes.DELETE, payload).alias("row"),
        F.struct("change_id", "changed_at").alias("since"),
    )
    extract_entries = transactions.select(*TRANSACTION_KEY, payload.alias("row"))
    entries = change_entries.unionByName(extract_entries, allowMissingColumns=True)
    entry_count = entries.count()
    entries = _RowCountPartitioner(
        entry_count, bool(find_skewed_keys(entries, TRANSACTION_KEY))
    ).deal(entries, TRANSACTION_KEY)
    versions = stage_to_parquet(
        _build_version_ranges(entries.distinct(), has_small_change_groups)
    )

    has_skewed_record = bool(find_skewed_keys(versions, RECORD_KEY))
    version_partitioner = _RowCountPartitioner(entry_count, has_skewed_record)
    versions = stage_to_parquet(_assign_segments(versions, version_partitioner))
    unchanged = get_latest_per_key(
        version_partitioner.deal(versions.filter("is_calm"), _DATE_KEY),
        _DATE_KEY,
        _INTRADAY_ORDER,
    )
    unchanged = unchanged.withColumn("next_eff_date", F.col("next_fixed"))

    affected = versions.filter("is_calm IS NOT TRUE")
    affected_partitioner = _RowCountPartitioner(affected.count(), has_skewed_record)
    states = stage_to_parquet(_number_segment_states(affected, affected_partitioner))
    latest_per_block = stage_to_parquet(
        _get_latest_per_block(affected, states, affected_partitioner)
    )
    exploded_count = (
        latest_per_block.agg(F.expr("sum(shiftleft(1L, _level))")).first()[0] or 0
    )
    delta_partitioner = _RowCountPartitioner(2 * exploded_count)
    deltas = _compute_interval_deltas(
        _get_effective_rows_by_state(latest_per_block, delta_partitioner),
        states,
        delta_partitioner,
    )
    interval_changes = _find_interval_changes(
        _RowCountPartitioner(2 * exploded_count, not has_small_change_groups).deal(
            deltas, TRANSACTION_KEY
        )
    )
    version_ranges = _build_version_ranges(
        interval_changes, has_small_change_groups
    ).unionByName(
        unchanged.select(*TRANSACTION_KEY, *_INTERVAL_COLUMNS), allowMissingColumns=True
    )
    return version_ranges.select(
        *TRANSACTION_KEY,
        F.col("since.change_id").alias("from_change_id"),
        F.col("until.change_id").alias("until_change_id"),
        F.col("since.changed_at").alias("known_from"),
        F.col("until.changed_at").alias("known_until"),
        *_INTERVAL_COLUMNS,
    )


def _build_version_ranges(entries: DataFrame, small_groups: bool) -> DataFrame:
    """Flatten each non-null ``row``, bounded by its change (``since``) and the next (``until``)."""
    reverse_order = {
        "is_first": F.isnull("since"),
        "lateness": F.bitwise_not("since.change_id"),
    }
    with_next_change = with_preceding(
        entries.withColumns(reverse_order),
        TRANSACTION_KEY,
        list(reverse_order),
        maxima={"next": F.struct("lateness", "since")},
        small_groups=small_groups,
    )
    until = F.col("next.since").alias("until")
    return with_next_change.filter(F.isnotnull("row")).select(
        *TRANSACTION_KEY, "row.*", "since", until
    )


def _assign_segments(
    versions: DataFrame, partitioner: _RowCountPartitioner
) -> DataFrame:
    """Add each version's segment (``stretch``), next fixed date (``next_fixed``) and ``is_calm``.

    A segment starts at a fixed date or at the start of the record. ``is_calm`` is true if no
    change affects the segment.
    """
    is_unchanged = F.isnull("since") & F.isnull("until")
    date_window = Window.partitionBy(*RECORD_KEY).orderBy("eff_date")
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    date_segments = (
        partitioner.deal(
            versions.select(*_DATE_KEY, is_unchanged.alias("is_untouched")), RECORD_KEY
        )
        .groupBy(*_DATE_KEY)
        .agg(
            F.bool_or("is_untouched").alias("is_fixed"),
            F.every("is_untouched").alias("is_calm"),
        )
        .withColumn("stretch", F.count_if("is_fixed").over(date_window))
        .withColumn("following", F.lead("eff_date").over(date_window))
        .select(
            *_DATE_KEY,
            "stretch",
            F.max_by("following", "eff_date").over(segment_window).alias("next_fixed"),
            F.every("is_calm").over(segment_window).alias("is_calm"),
        )
    )
    return _join_version_lookup(
        versions, versions, date_segments, _DATE_KEY, partitioner
    )


def _join_version_lookup(
    df: DataFrame,
    versions: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    partitioner: _RowCountPartitioner,
) -> DataFrame:
    """Left join ``df`` to ``lookup``, measuring skew on its staged source, ``versions``."""
    if partitioner.is_heavy:
        skewed_keys = find_skewed_keys(versions, key)
        return salted_join(
            df, lookup, key, "left", spread_by=["txn_id", "since"], heavy=skewed_keys
        )
    return partitioner.deal(df, key).join(
        partitioner.deal(lookup, key).hint("merge"), list(key), "left"
    )


def _number_segment_states(
    versions: DataFrame, partitioner: _RowCountPartitioner
) -> DataFrame:
    """Return each ``change`` that affects a segment, with the number of the ``state`` it starts."""
    boundaries = versions.select(
        *_SEGMENT_KEY, F.explode(F.array("since", "until")).alias("change")
    )
    numbered = with_preceding(
        partitioner.deal(
            boundaries.filter(F.isnotnull("change")), _SEGMENT_KEY
        ).distinct(),
        _SEGMENT_KEY,
        ["change"],
        counts={"state": F.lit(True)},
        small_groups=not partitioner.is_heavy,
    )
    return numbered.withColumn("state", F.col("state") + 1)


def _get_latest_per_block(
    versions: DataFrame, states: DataFrame, partitioner: _RowCountPartitioner
) -> DataFrame:
    """Return the latest row per date within each aligned block of a segment's states.

    Rows that share a date are deduplicated per block first, so only a logarithmic number of them
    is replicated to each state, however many there are.
    """
    final_states = (
        partitioner.deal(states, _SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
        .agg(F.max("state").alias("final"))
    )
    lookups = [
        (
            [*_SEGMENT_KEY, "since"],
            states.selectExpr(*_SEGMENT_KEY, "change AS since", "state AS began"),
        ),
        (
            [*_SEGMENT_KEY, "until"],
            states.selectExpr(*_SEGMENT_KEY, "change AS until", "state AS ended"),
        ),
        (_SEGMENT_KEY, final_states),
    ]
    with_state_bounds = versions
    for key, lookup in lookups:
        with_state_bounds = _join_version_lookup(
            with_state_bounds, versions, lookup, key, partitioner
        )
    first_state = F.zeroifnull("began")
    last_state = F.coalesce(F.col("ended") - 1, "final", F.lit(0))
    blocks = split_into_segment_tree_blocks(with_state_bounds, first_state, last_state)
    return get_latest_per_key(
        blocks, [*_SEGMENT_KEY, "eff_date", "_level", "_block"], _INTRADAY_ORDER
    ).select(
        *_SEGMENT_KEY,
        "eff_date",
        "next_fixed",
        *_INTRADAY_ORDER,
        *_TRACKED_COLUMNS,
        "_level",
        "_block",
    )


def _get_effective_rows_by_state(
    latest_per_block: DataFrame, partitioner: _RowCountPartitioner
) -> DataFrame:
    """Return the effective row per segment, state and date, with its ``next_eff_date``."""
    block_states = F.expr(
        "sequence(shiftleft(_block, _level), shiftleft(_block + 1, _level) - 1)"
    )
    rows_by_state = partitioner.deal(
        latest_per_block.withColumn("state", F.explode(block_states)), _STATE_KEY
    )
    effective_rows = get_latest_per_key(
        rows_by_state, [*_STATE_KEY, "eff_date"], _INTRADAY_ORDER
    )
    next_date = F.lead("eff_date").over(
        Window.partitionBy(*_STATE_KEY).orderBy("eff_date")
    )
    return effective_rows.withColumn(
        "next_eff_date", F.coalesce(next_date, "next_fixed")
    )


def _compute_interval_deltas(
    effective_rows: DataFrame, states: DataFrame, partitioner: _RowCountPartitioner
) -> DataFrame:
    """Return each ``change`` that opens an interval (``sign`` 1) or closes one (``sign`` -1)."""
    interval_columns = [*TRANSACTION_KEY, *_INTERVAL_COLUMNS, "stretch"]
    deltas = effective_rows.selectExpr(
        *interval_columns, "stack(2, state, 1, state + 1, -1) AS (state, sign)"
    )
    # The deltas cancel out for an interval that is present in two consecutive states.
    return (
        partitioner.deal(deltas, _STATE_KEY)
        .groupBy(*interval_columns, "state")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
        .join(
            partitioner.deal(states, _STATE_KEY).hint("merge"), list(_STATE_KEY), "left"
        )
        .filter("state = 0 OR change IS NOT NULL")
    )


def _find_interval_changes(deltas: DataFrame) -> DataFrame:
    """Return the new interval (``row``) per transaction and change (``since``), or null if none."""
    opened_interval = F.max(F.when(F.col("sign") > 0, F.struct(*_INTERVAL_COLUMNS)))
    return deltas.groupBy(*TRANSACTION_KEY, F.col("change").alias("since")).agg(
        opened_interval.alias("row")
    )
