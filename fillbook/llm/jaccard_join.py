"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Prune sets that have too many exclusive shingles to be similar to any other set.
3. Sort the remaining sets so that similar ones are adjacent, and partition them into tiles of
   bounded size. A large group of near duplicates spans many tiles.
4. Apply prefix filtering: pair two tiles if they share one of their sets' rarest shingles, which
   similar sets always do. Only the relevant sets are shuffled to each tile pair.
5. Find the similar pairs (edges) in each tile pair, and within each tile, by a dual traversal of
   signature trees.

When only the clusters are needed, neighbouring tiles are compared first, and distant tiles only for
sets that are not yet in the same cluster. No step samples or is lossy. Shingles are compared by
64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fillbook.llm import tiles
from fillbook.llm.columns import join_null_safe, sanitized_text, with_struct_fields
from fillbook.llm.components import connected_components
from fillbook.llm.shingles import (
    count_exclusive_shingles,
    fingerprint_shingle_set,
    extract_shingles,
)
from fillbook.llm.signature_tree import find_similar_pairs
from fillbook.operators.relational import broadcast_if_small, lookup_join
from fillbook.storage.scratch import materialize

# Smaller sets still count as this many shingles, which bounds the number of sets per tile.
_MIN_SET_WEIGHT = 128
_LOCALITY_HASHES = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity (intersection size over union size).
        shingle_words: Number of words per shingle.
        tile_shingles: Number of shingles per tile, to within one set. Affects only speed and memory.
        reach: Number of tiles on either side that count as neighbours. Affects only speed.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    tile_shingles: int = 2**17
    reach: int = 8

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError(
                "The threshold must be a Fraction above 0 and no more than 1"
            )
        if min(self.shingle_words, self.tile_shingles, self.reach) < 1:
            raise ValueError(
                "The sizes of shingles and tiles, and the reach, must be at least 1"
            )

    def least_overlap(self, set_size: Column) -> Column:
        """Return the minimum number of shingles a set of this size shares with any similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.call_function(
            "div", set_size * numerator + (denominator - 1), F.lit(denominator)
        )


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``n_links``
    counts the other rows similar to it, including exact duplicates. Null, empty or blank text has
    no shingles and matches nothing. Each row is a separate document, so duplicate rows match each
    other, and a shared id alone is not a match. ``component_id`` is null only if every id in the
    component is null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = _fingerprint_documents(documents, config)
    sets = _deduplicate_sets(fingerprints)
    forests = _build_spanning_forests(
        _group_all_tile_pairs(documents, sets, config), config.threshold
    )
    degrees = forests.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = _with_smallest_id(sets, connected_components(forests)).join(
        degrees, "node", "left"
    )
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    clusters = clusters.select("fingerprint", "smallest_id", n_links)
    return lookup_join(fingerprints, clusters, ["fingerprint"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, preserving all columns.

    Rows tied for that id are all kept, as are texts with no words. The clusters match those of
    :func:`cluster_near_duplicates`, but edges are not counted, so a group in which most texts are
    similar to each other is processed in linear time.
    """
    fingerprints = _fingerprint_documents(documents, config)
    sets = _deduplicate_sets(fingerprints)
    clusters = _with_smallest_id(sets, _find_component_roots(documents, sets, config))
    clustered_docs = lookup_join(
        fingerprints,
        clusters.select("fingerprint", "smallest_id"),
        ["fingerprint"],
        "inner",
    )
    duplicates = clustered_docs.where(~F.col("doc_id").eqNullSafe(F.col("smallest_id")))
    duplicate_keys = materialize(duplicates.select("doc_id", "text_hash"), "dropped")
    return _join_documents(documents, duplicate_keys, "left_anti")


def find_near_duplicate_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for each similar pair of distinct sets.

    Documents with identical sets are represented by their smallest id. A group of n near duplicates
    has up to n squared pairs; :func:`cluster_near_duplicates` counts them without listing them.
    """

    def score_pairs(tile_pair: pa.Table) -> pa.Table:
        sets, i, j, overlap = _find_similar_edges(tile_pair, config.threshold)
        sizes = sets["n_shingles"].to_numpy()
        ids = {"one": sets["doc_id"].take(i), "other": sets["doc_id"].take(j)}
        return pa.table(
            {**ids, "similarity": overlap / (sizes[i] + sizes[j] - overlap)}
        )

    tile_pairs = _group_all_tile_pairs(
        documents, _deduplicate_sets(_fingerprint_documents(documents, config)), config
    )
    similar_pairs = tile_pairs.applyInArrow(
        score_pairs, "one long, other long, similarity double"
    )
    id_columns = ("one", "other")
    return similar_pairs.select(
        F.least(*id_columns).alias("doc_id"),
        F.greatest(*id_columns).alias("other_id"),
        "similarity",
    )


def _find_component_roots(
    documents: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the connected components of the sets without computing every edge in a component."""
    ranked_sets = _order_shingles_by_frequency(
        _select_candidates(documents, sets, config), config
    )
    prefixes = tiles.build_tiled_prefixes(ranked_sets, config.tile_shingles)

    def find_edges(assignments: DataFrame) -> DataFrame:
        return _build_spanning_forests(
            tiles.group_by_tile_pair(ranked_sets, assignments), config.threshold
        ).drop("links")

    roots = connected_components(
        find_edges(tiles.assign_nearest_tile_pairs(prefixes, config.reach))
    )
    long_range_shingles = materialize(
        tiles.find_shingles_beyond_reach(prefixes, config.reach), "widespread"
    )
    if long_range_shingles.isEmpty():
        return roots
    extra_edges = find_edges(
        tiles.assign_cross_component_tile_pairs(
            lookup_join(prefixes, long_range_shingles, ["shingle"], "left_semi"), roots
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.unionByName(extra_edges))
    )


def _build_spanning_forests(tile_pairs: GroupedData, threshold: Fraction) -> DataFrame:
    """Reduce each tile pair's edges to one ``node``, ``root``, ``links`` row per matched set."""

    def build_forest(tile_pair: pa.Table) -> pa.Table:
        sets, i, j, _ = _find_similar_edges(tile_pair, threshold)
        nodes = sets["node"].to_numpy()
        copies = sets["copies"].to_numpy()
        degrees = np.bincount(i, copies[j], len(nodes)) + np.bincount(
            j, copies[i], len(nodes)
        )
        columns = {
            "node": nodes,
            "root": _find_local_roots(nodes, i, j),
            "links": degrees.astype(int),
        }
        return pa.table(columns).filter(degrees > 0)

    return materialize(
        tile_pairs.applyInArrow(build_forest, "node long, root long, links long"),
        "links",
    )


def _with_smallest_id(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``smallest_id``, the minimum ``doc_id`` in each set's component."""
    node_to_root = roots.unionByName(roots.withColumn("node", F.col("root")).distinct())
    sets_with_root = materialize(
        sets.join(node_to_root, "node").select("node", "doc_id", "root"), "roots"
    )
    component_ids = sets_with_root.groupBy("root").agg(
        F.min("doc_id").alias("smallest_id")
    )
    labelled_sets = sets.join(
        lookup_join(sets_with_root.drop("doc_id"), component_ids, ["root"]),
        "node",
        "left",
    )
    return labelled_sets.withColumn("smallest_id", F.coalesce("smallest_id", "doc_id"))


def _row_join_keys() -> dict[str, Column]:
    """Return join keys that identify a row even if its id is null or duplicated."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(sanitized_text()),
    }


def _join_documents(
    documents: DataFrame, materialized: DataFrame, how: str
) -> DataFrame:
    return join_null_safe(
        documents, broadcast_if_small(materialized), how, **_row_join_keys()
    )


def _fingerprint_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the shingle set fingerprint of each row."""
    keyed = documents.select("doc_id", "text").withColumns(_row_join_keys())
    fingerprints = with_struct_fields(
        keyed, fingerprint_shingle_set(config.shingle_words)
    )
    return materialize(fingerprints.drop("text"), "members")


def _deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with a ``node`` id, ``copies`` and its first row's keys."""
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    sets = (
        fingerprints.where("n_shingles > 0")
        .groupBy("fingerprint", "owner", "n_shingles")
        .agg(
            F.count("*").alias("copies"),
            *(first_row[key].alias(key) for key in _row_join_keys()),
        )
    )
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()), "sets")


def _group_all_tile_pairs(
    documents: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> GroupedData:
    """Group the sets by tile pair, so that any two similar sets share exactly one group."""
    ranked_sets = _order_shingles_by_frequency(
        _select_candidates(documents, sets, config), config
    )
    prefixes = tiles.build_tiled_prefixes(ranked_sets, config.tile_shingles)
    return tiles.group_by_tile_pair(ranked_sets, tiles.assign_all_tile_pairs(prefixes))


def _select_candidates(
    documents: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Select the sets that may share enough shingles to match, with all their ``shingles``."""
    shingle_words = config.shingle_words
    set_size = F.col("n_shingles")
    # This fraction of the hash range yields enough exclusive shingles to prune most unique texts.
    hash_fraction = min(1.0, 1.4 * float(1 - config.threshold) + 0.05)
    exclusive_counts = count_exclusive_shingles(
        documents,
        shingle_words,
        hash_fraction,
        sets.agg(F.sum(set_size)).first()[0] or 0,
    )
    max_overlap = set_size - F.coalesce("n_private", F.lit(0))
    # If two sets collide on the short hash, the exclusive count is unreliable for both.
    has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    candidate_sets = (
        sets.withColumn("ambiguous", has_collision)
        .join(exclusive_counts, "owner", "left")
        .where(F.col("ambiguous") | (max_overlap >= config.least_overlap(set_size)))
        .select("node", "n_shingles", "copies", "doc_id", "text_hash")
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    candidate_texts = _join_documents(
        texts, materialize(candidate_sets, "hopeful"), "inner"
    )
    candidates = materialize(candidate_texts.dropDuplicates(["node"]), "candidates")
    return candidates.withColumn("shingles", extract_shingles(shingle_words)).drop(
        "text"
    )


def _order_shingles_by_frequency(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep each set's shared ``shingles``, rarest first, and add the columns used for tiling.

    Under a global shingle order, any two similar sets share a shingle in their ``prefix``.
    Ordering by frequency keeps boilerplate out of the prefixes. ``locality`` holds the smallest
    hashes after the prefix, which tend to be the same for near duplicates.
    """
    postings = candidates.select("node", F.explode_outer("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("uses", "shingle")))[
        "shingle"
    ]
    postings_by_node = lookup_join(
        postings, shared_shingles, ["shingle"], "inner"
    ).groupBy("node")
    sets = candidates.drop("shingles").join(
        postings_by_node.agg(sorted_shingles.alias("shingles")), "node"
    )

    num_shared = F.size("shingles")
    prefix_length = (num_shared - config.least_overlap(F.col("n_shingles")) + 1).cast(
        "int"
    )
    suffix_hashes = F.sort_array(F.slice("shingles", prefix_length, num_shared))
    ranked_sets = sets.where(prefix_length > 0).withColumns(
        {
            "prefix": F.slice("shingles", 1, prefix_length),
            "locality": F.slice(suffix_hashes, 1, _LOCALITY_HASHES),
            "weight": F.greatest(num_shared, F.lit(_MIN_SET_WEIGHT)),
        }
    )
    return materialize(ranked_sets, "ranked")


def _find_similar_edges(
    tile_pair: pa.Table, threshold: Fraction
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile pair's sets in tree order, and the similar pairs' row indices and overlaps."""
    tile_ids = tile_pair["tile"].to_pylist()
    locality = tile_pair["locality"].to_pylist()
    sets = tile_pair.take(
        sorted(range(len(tile_ids)), key=lambda row: (tile_ids[row], locality[row]))
    )
    split_index = (
        tile_ids.count(min(tile_ids)) if min(tile_ids) < max(tile_ids) else None
    )
    shingles = sets["shingles"].combine_chunks()
    sizes = sets["n_shingles"].to_numpy()
    return sets, *find_similar_pairs(shingles, sizes, threshold, split_index)


def _find_local_roots(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node, given edges between rows ``i`` and ``j``."""
    roots = nodes.copy()
    while (roots[i] != roots[j]).any():
        np.minimum.at(roots, i, roots[j])
        np.minimum.at(roots, j, roots[i])
    return roots
