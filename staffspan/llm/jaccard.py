"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

The incidence matrix has a row per document and a column per shingle. Multiplying it by its
transpose gives the pairwise overlaps. Bounds derived from set sizes prune most of that product:

1. Candidate filtering: a document with too many shingles unique to it cannot match any other.
   A hash-based sample of the shingles is enough to prune most such documents. Exact duplicates
   are collapsed into one row.
2. Prefix filtering: with shingles sorted by ascending document frequency, two similar documents
   share a shingle in their prefixes (Chaudhuri et al., 2006). A shingle's blocking key is the
   smallest doc id containing it, and each document is assigned to the blocks of its prefix. This
   keeps boilerplate from generating candidate pairs.
3. Tiling: each block is split into stripes of bounded size, and a task multiplies two stripes.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffspan.llm.frames import join_lookup
from staffspan.llm.shingles import shingle_sets, iter_tiles
from staffspan.llm.words import counts_to_offsets, range_sums, make_text_udf
from staffspan.operators.graphs import connected_components
from staffspan.operators.skew import find_skewed_keys
from staffspan.sources.schemas import get_unused_column_name
from staffspan.sources.workspace import stage_to_parquet

# The shingle sampling fraction is this margin plus (1 - threshold), the largest fraction of a
# document's shingles that can be unique to it if it has a match.
_SCREEN_MARGIN = 0.1

# A document counts as one stripe row per this many shingles, which bounds memory use per tile.
_SHINGLES_PER_ROW = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. ``stripe_rows`` controls the tile size and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    stripe_rows: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.stripe_rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly on it is not lost to rounding."""
        return Fraction(self.threshold).limit_denominator()


class SimilarPairs(NamedTuple):
    """Result of the similarity self-join.

    ``pairs`` has ``doc_a`` < ``doc_b``, ``overlap`` and ``jaccard`` for each matching pair of
    canonical documents. ``copies`` maps the ``doc_id`` of each exact duplicate to its ``leader``,
    the canonical document with the same text.
    """

    pairs: DataFrame
    copies: DataFrame


def find_similarity_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for
    each input row. Other columns are ignored. Empty input produces empty output.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length
    forms a single shingle. A null or blank text has no shingles and matches nothing. A row with a
    null id also matches nothing and gets a null component. Rows sharing an id are treated as one
    document, matched on one of their texts, and are all returned.

    Cost is linear for a large group of near duplicates: every stripe is first compared with its
    block's pivot (the most representative document), and two documents connected to the pivot
    need not be compared with each other.
    """
    matrix = _build_incidence_matrix(docs, config)
    members = _block_members(matrix.rows, config)
    find_edges = partial(_find_spanning_edges, threshold=config.ratio)
    schema = "block long, doc_id long, root long, attached boolean"
    edges = stage_to_parquet(
        _build_diagonal_tiles(members, matrix.rows).mapInArrow(find_edges, schema)
    )
    unattached = stage_to_parquet(
        members.filter("stripes > 1").join(
            edges.filter("NOT attached"), ["block", "doc_id"], "semi"
        )
    )
    if not unattached.isEmpty():
        tiles = _build_cross_tiles(unattached, members, matrix.rows, config)
        edges = edges.union(tiles.mapInArrow(find_edges, schema))

    components = connected_components(edges, "doc_id", "root").toDF(
        "leader", "component"
    )
    duplicate_components = join_lookup(
        matrix.copies, components, "leader", "left", spread_by=["doc_id"]
    )
    all_components = components.toDF("doc_id", "component").union(
        duplicate_components.select("doc_id", F.coalesce("component", "leader"))
    )
    return matrix.sizes.join(all_components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all matching pairs of distinct texts.

    Edge cases are handled as in ``find_similarity_groups``. Prefer that function when groups are
    enough, since the number of pairs is quadratic in the group size.
    """
    matrix = _build_incidence_matrix(docs, config)
    members = _block_members(matrix.rows, config)
    pairs = _build_cross_tiles(members, members, matrix.rows, config).mapInArrow(
        partial(_find_all_edges, threshold=config.ratio),
        "doc_a long, doc_b long, overlap long, jaccard double",
    )
    return SimilarPairs(pairs.distinct(), matrix.copies)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id in each similarity group.

    All columns are preserved. Each null or blank text forms its own group, and all rows with a
    null id are kept.
    """
    duplicates = stage_to_parquet(
        find_similarity_groups(docs, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
    )
    duplicate_ids = duplicates.select("doc_id")
    unique_docs = join_lookup(
        docs, duplicate_ids, "doc_id", "left_anti", spread_by=["text"]
    )
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs.to(docs.schema)
    row_num_col = get_unused_column_name(docs, "place")
    first_rows = (
        join_lookup(docs, repeated_ids, "doc_id", "left_semi", spread_by=["text"])
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(_text_digest())),
        )
        .filter(F.col(row_num_col) == 1)
    )
    return unique_docs.unionByName(first_rows.drop(row_num_col)).to(docs.schema)


class _IncidenceMatrix(NamedTuple):
    sizes: DataFrame  # doc_id and n_shingles of every input row
    rows: DataFrame  # doc_id and shingles of the canonical documents that may have a match
    copies: DataFrame  # doc_id and leader of exact duplicates of a document with a smaller id


def _build_incidence_matrix(
    docs: DataFrame, config: SimilarityConfig
) -> _IncidenceMatrix:
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "digest", _text_digest()
    )
    to_shingles = partial(shingle_sets, length=config.shingle_words)
    sample_fraction = 1 - config.threshold + _SCREEN_MARGIN
    size_udf = make_text_udf(
        lambda batch: pc.list_value_length(to_shingles(batch)), "int"
    )
    sample_udf = make_text_udf(
        lambda batch: _sample_shingles(to_shingles(batch), sample_fraction),
        "array<long>",
    )
    sizes = stage_to_parquet(
        texts.select(
            "doc_id", "digest", size_udf("text").cast("long").alias("n_shingles")
        )
    )
    sampled_shingles = texts.select(
        "doc_id", F.explode(sample_udf("text")).alias("shingle")
    )
    candidates = stage_to_parquet(
        _filter_candidates(sizes, sampled_shingles, config.ratio)
    )
    canonical_ids = stage_to_parquet(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("leader"))
    )
    canonical_mapping = join_lookup(
        candidates, canonical_ids, "digest", "inner", spread_by=["doc_id"]
    )

    canonical_digests = canonical_ids.select(
        F.col("leader").alias("doc_id"), F.col("digest").alias("wanted")
    )
    doc_shingles = (
        join_lookup(
            texts.drop("digest"),
            canonical_digests,
            "doc_id",
            "inner",
            spread_by=["text"],
        )
        .filter(_text_digest() == F.col("wanted"))
        .dropDuplicates(["doc_id"])
        .select(
            "doc_id",
            make_text_udf(to_shingles, "array<long>")("text").alias("shingles"),
        )
    )
    return _IncidenceMatrix(
        sizes.drop("digest"),
        stage_to_parquet(doc_shingles),
        stage_to_parquet(
            canonical_mapping.filter("doc_id != leader").select("doc_id", "leader")
        ),
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _sample_shingles(sets: pa.ListArray, fraction: float) -> pa.ListArray:
    """Keep the shingles of each set that fall in a fixed ``fraction`` of the hash space."""
    shingles = sets.flatten().to_numpy()
    is_sampled = (shingles & 0xFFFF) < fraction * 0x10000
    counts = range_sums(is_sampled, sets.offsets.to_numpy())
    return pa.ListArray.from_arrays(counts_to_offsets(counts), shingles[is_sampled])


def _filter_candidates(
    sizes: DataFrame, sampled_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``digest`` of documents not ruled out by their unshared shingles."""
    unshared_counts = (
        sampled_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("own.n_shingles")
    may_match = _meets_threshold(size - F.zeroifnull("private"), threshold, size)
    return (
        sizes.groupBy("doc_id")
        .agg(
            F.min(F.struct("digest", "n_shingles")).alias("own"),
            F.count("*").alias("rows"),
        )
        .filter(F.isnotnull("doc_id") & (size > 0))
        .join(unshared_counts, "doc_id", "left")
        # Keep duplicate ids: their unshared shingles may come from another text with the same id.
        .filter(may_match | (F.col("rows") > 1))
        .select("doc_id", "own.digest")
    )


def _block_members(doc_shingles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row per ``block`` member: ``doc_id``, ``load``, ``stripes`` and ``pivot``."""
    threshold = config.ratio
    assignments = stage_to_parquet(_assign_prefix_blocks(doc_shingles, threshold))
    block_stats = assignments.groupBy("block").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        _stripe_count(config).alias("stripes"),
        F.max(F.struct("typicality", "doc_id")).doc_id.alias("pivot"),
    )
    multi_doc_blocks = stage_to_parquet(block_stats.filter("members > 1"))
    min_pair_size = F.col("size") + F.col("least_size")
    return stage_to_parquet(
        join_lookup(
            assignments, multi_doc_blocks, "block", "inner", spread_by=["doc_id"]
        )
        .filter(
            _meets_threshold(F.col("reach"), threshold / (1 + threshold), min_pair_size)
        )
        .select("block", "doc_id", "load", "stripes", "pivot")
    )


def _assign_prefix_blocks(doc_shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each document to the blocks of its rarest shingles.

    ``reach`` is an upper bound on the document's overlap with another, given that their rarest
    shared shingle is in the block.
    """
    doc_window = Window.partitionBy("doc_id")
    freq_desc_window = doc_window.orderBy(F.desc("holders"), F.desc("block"))
    size = F.sum("count").over(doc_window)
    return (
        _build_matrix_entries(doc_shingles)
        .groupBy("doc_id", "holders", "block")
        .count()
        .withColumns(
            {
                "size": size,
                "reach": F.sum("count").over(freq_desc_window),
                "typicality": F.sum(F.col("count") * F.col("holders")).over(doc_window)
                / size,
            }
        )
        .filter(
            (F.col("holders") > 1)
            & _meets_threshold(F.col("reach"), threshold, F.col("size"))
        )
        .groupBy("doc_id", "block", "size", "typicality")
        .agg(F.max("reach").alias("reach"))
        .withColumn("load", F.ceil(F.col("size") / _SHINGLES_PER_ROW))
    )


def _build_matrix_entries(doc_shingles: DataFrame) -> DataFrame:
    """Return ``doc_id``, document frequency (``holders``) and ``block`` per shingle occurrence.

    Entries are shuffled by shingle once. Entries of skewed shingles skip that shuffle and instead
    look up statistics that were aggregated map-side.
    """
    entries = doc_shingles.select("doc_id", F.explode("shingles").alias("shingle"))
    agg_exprs = [F.count("*"), F.min("doc_id")]
    skewed_keys = find_skewed_keys(entries, ["shingle"])
    is_skewed = skewed_keys.lane_count() > 1
    shingle_window = Window.partitionBy("shingle")
    result = entries.filter(~is_skewed).select(
        "doc_id", *(expr.over(shingle_window) for expr in agg_exprs)
    )
    if skewed_keys:
        skewed_entries = entries.filter(is_skewed)
        shingle_stats = stage_to_parquet(
            skewed_entries.groupBy("shingle").agg(*agg_exprs)
        )
        skewed_result = join_lookup(
            skewed_entries, shingle_stats, "shingle", "inner", spread_by=["doc_id"]
        )
        result = result.union(skewed_result.drop("shingle"))
    return result.toDF("doc_id", "holders", "block")


def _build_diagonal_tiles(members: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Build one self-join tile per stripe, each including its block's pivot."""
    is_pivot = F.col("doc_id") == F.col("pivot")
    stripe_ids = F.when(is_pivot, _all_stripe_ids("stripes")).otherwise(
        F.array(_assign_stripe("stripes"))
    )
    side_flags = {"probing": F.lit(True), "probed": F.lit(True)}
    tile_rows = members.join(doc_shingles, "doc_id").withColumn(
        "stripe", F.explode(stripe_ids)
    )
    return _collect_tile_members(tile_rows.withColumns(side_flags), "stripe")


def _build_cross_tiles(
    probes: DataFrame,
    members: DataFrame,
    doc_shingles: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Build a tile for each pair of a ``probes`` stripe and a ``members`` stripe in a block."""
    stripe_counts = stage_to_parquet(
        probes.groupBy("block").agg(_stripe_count(config).alias("probe_stripes"))
    )
    both_sides = probes.withColumn("probing", F.lit(True)).unionByName(
        members.withColumn("probing", F.lit(False))
    )
    is_probe = F.col("probing")
    probe_stripes = F.when(
        is_probe, F.array(_assign_stripe("probe_stripes"))
    ).otherwise(_all_stripe_ids("probe_stripes"))
    member_stripes = F.when(is_probe, _all_stripe_ids("stripes")).otherwise(
        F.array(_assign_stripe("stripes"))
    )
    tile_rows = (
        join_lookup(both_sides, stripe_counts, "block", "inner", spread_by=["doc_id"])
        .join(doc_shingles, "doc_id")
        .withColumn("probe_stripe", F.explode(probe_stripes))
        .withColumn("stripe", F.explode(member_stripes))
    )
    return _collect_tile_members(
        tile_rows.withColumn("probed", ~is_probe), "probe_stripe", "stripe"
    )


def _collect_tile_members(tile_rows: DataFrame, *stripe_cols: str) -> DataFrame:
    member = F.struct("doc_id", "probing", "probed", "shingles")
    tile_keys = ["block", "pivot", *stripe_cols]
    return (
        tile_rows.repartition(*tile_keys)
        .groupBy(tile_keys)
        .agg(F.collect_list(member).alias("members"))
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each tile member's component ``root`` and whether it is ``attached`` to the pivot."""
    for batch in filter(len, batches):
        tile_results = []
        blocks = batch["block"].to_numpy()
        pivots = batch["pivot"].to_numpy()
        for block, pivot, tile in zip(blocks, pivots, iter_tiles(batch["members"])):
            doc_ids, roots = tile.forest(threshold)
            is_attached = np.isin(roots, roots[doc_ids == pivot])
            tile_results.append(
                (np.full(len(roots), block), doc_ids, roots, is_attached)
            )
        columns = [np.concatenate(parts) for parts in zip(*tile_results)]
        yield pa.record_batch(columns, ["block", "doc_id", "root", "attached"])


def _find_all_edges(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in iter_tiles(batch["members"]):
            left, right, overlap = tile.links(threshold)
            jaccard = overlap / (tile.sizes[left] + tile.sizes[right] - overlap)
            columns = [tile.doc_ids[left], tile.doc_ids[right], overlap, jaccard]
            edges = pa.record_batch(columns, ["doc_a", "doc_b", "overlap", "jaccard"])
            yield edges.filter(columns[0] < columns[1])


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _stripe_count(config: SimilarityConfig) -> Column:
    return F.least(F.ceil(F.sum("load") / config.stripe_rows), F.count("*"))


def _assign_stripe(stripe_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(stripe_count_col))


def _all_stripe_ids(stripe_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(stripe_count_col) - 1)
