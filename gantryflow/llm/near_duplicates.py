"""Near-duplicate document clustering using DartMinHash with LSH banding.

Documents with identical shingles are first deduplicated to one representative. Representatives
whose signatures match on a full band are candidates, and every edge is verified against the exact
weighted Jaccard similarity of the two texts.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, least, lit

from gantryflow.llm.arrays import to_list_array, chunk_batches, mix64
from gantryflow.llm.buckets import assign_tiles, assign_pivots
from gantryflow.llm.darts import (
    compute_intersection_weights,
    build_shingle_sets,
    compute_signatures,
)
from gantryflow.llm.texts import select_texts
from gantryflow.operators.graph import connected_components
from gantryflow.operators.joins import bloom_semi_join
from gantryflow.sources.scratch import Workspace

# Approximate maximum number of documents and shingles on each side of a tile.
TILE_DOCUMENTS = 1000
TILE_SHINGLES = 600_000


@dataclass(frozen=True)
class MinHashConfig:
    """The ``similarity`` threshold, shingle size in ``words`` and LSH banding parameters.

    A pair with similarity s is missed with probability (1 - s^rows)^bands: by default 2 in 10,000
    at exactly 0.8, and one in a million at 0.85.
    """

    similarity: float = 0.8
    words: int = 5
    bands: int = 36
    rows: int = 7


def _compute_sketches(texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 1 << 17):
            shingle_sets = build_shingle_sets(chunk["text"], rule.words)
            signatures = compute_signatures(shingle_sets, rule.bands * rule.rows).view(
                np.uint64
            )
            band_hashes = mix64(signatures).reshape(-1, rule.rows).sum(1).view(np.int64)
            entries = np.column_stack(
                [shingle_sets.element.view(np.int64), shingle_sets.weight]
            ).ravel()
            offsets = 2 * np.searchsorted(shingle_sets.owner, np.arange(len(chunk) + 1))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(entries[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "shingles": shingle_sets.totals().astype(np.int64),
                    "bands": to_list_array(band_hashes, [rule.bands] * len(chunk)),
                }
            )

    return texts.mapInArrow(
        sketch_partition, "doc_id long, digest binary, shingles long, bands array<long>"
    )


def _find_similar_pairs(tile: pa.Table, rule: MinHashConfig) -> pa.Table:
    """Return a tile's pairs of non-probe ``source`` and probe ``target`` meeting the threshold."""
    shingle_sets = build_shingle_sets(tile["text"].combine_chunks(), rule.words)
    nodes = tile["node"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    total_weights = shingle_sets.totals()
    intersection_weights = compute_intersection_weights(shingle_sets, is_probe)
    union_weights = (
        total_weights[is_probe, None] + total_weights[~is_probe] - intersection_weights
    )
    probe_indices, candidate_indices = np.nonzero(
        intersection_weights / union_weights >= rule.similarity
    )
    return pa.table(
        {
            "source": nodes[~is_probe][candidate_indices],
            "target": nodes[is_probe][probe_indices],
        }
    )


def _find_spanning_edges(tile: pa.Table, rule: MinHashConfig) -> pa.Table:
    """Return the edges of a spanning forest that connects all similar pairs in a tile."""
    nodes = np.unique(tile["node"])
    sources, targets = (
        np.searchsorted(nodes, endpoints)
        for endpoints in _find_similar_pairs(tile, rule).columns
    )
    root = np.arange(len(nodes))
    while (needs_merge := root[sources] != root[targets]).any():
        sources = root[sources[needs_merge]]
        targets = root[targets[needs_merge]]
        np.minimum.at(root, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_non_root = nodes[root] != nodes
    return pa.table({"source": nodes[is_non_root], "target": nodes[root][is_non_root]})


def _build_similarity_edges(
    workspace: Workspace, texts: DataFrame, sketches: DataFrame, rule: MinHashConfig
) -> DataFrame:
    bucket_members = sketches.select(
        explode("bands").alias("bucket"), "node", "shingles"
    )
    # Compare all buckets that share a pivot together, so a text is shuffled to it only once.
    pivot_assignments = workspace.store(
        assign_pivots(workspace, bucket_members).drop("bucket").distinct()
    )
    candidate_texts = workspace.store(
        bloom_semi_join(texts.toDF("node", "text"), pivot_assignments.select("node"))
    )
    pivots = pivot_assignments.where("node = pivot")
    non_pivots = pivot_assignments.where("node != pivot")
    shingle_fraction = least(col("shingles") / TILE_SHINGLES, lit(1.0))
    tile_fraction = greatest(shingle_fraction, lit(1 / TILE_DOCUMENTS))

    def compare_candidates(
        probes: DataFrame, find_edges: Callable[[pa.Table, MinHashConfig], pa.Table]
    ) -> DataFrame:
        tiles = assign_tiles(
            workspace, probes, non_pivots, "pivot", tile_fraction
        ).join(candidate_texts, "node")
        tile_groups = tiles.drop("shingles").groupBy("pivot", "tile")
        return tile_groups.applyInArrow(
            lambda tile: find_edges(tile, rule), "source long, target long"
        )

    pivot_edges = workspace.store(compare_candidates(pivots, _find_similar_pairs))
    unmatched_df = non_pivots.join(
        pivot_edges.toDF("node", "pivot"), ["node", "pivot"], "anti"
    )
    return pivot_edges.union(
        compare_candidates(workspace.store(unmatched_df), _find_spanning_edges)
    )


def group_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Matching ignores case and whitespace differences, and the similarity threshold is inclusive.
    Texts shorter than a shingle match only exact duplicates. All null, empty and blank texts form
    one cluster. Texts are never truncated.
    """
    texts = select_texts(docs)
    with Workspace() as workspace:
        sketches = workspace.store(_compute_sketches(texts, rule))
        representatives = workspace.store(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        distinct_sketches = sketches.withColumnRenamed("doc_id", "node").join(
            representatives, "node", "semi"
        )
        non_empty_sketches = workspace.store(
            distinct_sketches.where(col("shingles") > 0)
        )
        components = connected_components(
            _build_similarity_edges(workspace, texts, non_empty_sketches, rule)
        )
        clusters = representatives.join(components, "node", "left").select(
            "digest", coalesce("group_id", "node").alias("class_id")
        )
        return workspace.result(
            sketches.join(clusters, "digest").select("doc_id", "class_id")
        )
