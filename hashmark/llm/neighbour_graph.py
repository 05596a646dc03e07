"""Build a neighbour graph with NN-descent (Dong, Charikar and Li, 2011) to find pairs above a similarity threshold.

The graph has one row per ``node`` and ``neighbour``; a pair that meets the threshold is a link. It is
initialized from the leaves of random projection trees. Each round compares every node's neighbours
with each other and keeps the closest. A neighbour list that contains only links is saturated, and its
length doubles. A node whose list is saturated at the maximum length is marked as *crowded*, and the
caller must find its links another way.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.llm import arrays
from hashmark.llm.corpus import apply_arrow_udf
from hashmark.llm.vectors import group_by_dimension, l2_normalize, cosine_range_join
from hashmark.operators.keyed import lookup_join
from hashmark.storage import materialize, release

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "node long, neighbour long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for finding all pairs with a cosine similarity of at least ``threshold``.

    The search stops once recall on ``audit_rows`` sampled nodes reaches ``target_recall`` and the fraction of
    new links in a round is at most ``tolerance``. Each round adds ``trees`` more trees while recall is below target.
    """

    threshold: float = 0.9
    neighbours: int = 8
    doublings: int = 3
    trees: int = 12
    leaf_size: int = 1_024
    audit_rows: int = 2_000
    target_recall: float = 0.98
    tolerance: float = 0.001
    max_rounds: int = 30

    @property
    def list_lengths(self) -> list[int]:
        return [self.neighbours << doubling for doubling in range(self.doublings + 1)]

    @property
    def is_link(self) -> Column:
        return F.col("cosine") >= self.threshold

    @property
    def is_crowded(self) -> Column:
        return F.col("links") >= self.list_lengths[-1]

    def chance_to_meet(self, depth: int, n_trees: int) -> float:
        """Return the probability that an isolated pair at the threshold shares a leaf. The recall sample may lack such pairs."""
        return 1 - (1 - (1 - math.acos(self.threshold) / math.pi) ** depth) ** n_trees


def build_graph(nodes: DataFrame, config: NNDescentConfig) -> tuple[DataFrame, float]:
    """Return the neighbour graph of the materialized ``nodes`` (``node``, ``vector``) and its estimated recall.

    Each row has its ``cosine``, its ``rank`` in the neighbour list and the list's number of ``links``.
    Recall is measured against a brute-force search on a sample of nodes.
    """
    depth = max(0, math.ceil(math.log2(max(nodes.count(), 1) / config.leaf_size)))
    ground_truth = _count_true_links(nodes, config)
    graph = _select_top_neighbours(
        _find_leaf_neighbours(nodes, depth, config, seed=0).withColumn(
            "round", F.lit(0)
        ),
        config,
    )
    n_trees, needs_more_trees = config.trees, False
    for round_number in range(1, config.max_rounds + 1):
        candidates = _find_two_hop_neighbours(graph, nodes, round_number - 1, config)
        if needs_more_trees:
            candidates = candidates.union(
                _find_leaf_neighbours(nodes, depth, config, seed=round_number)
            )
            n_trees += config.trees
        candidates = candidates.withColumn("round", F.lit(round_number))
        graph, previous_graph = (
            _select_top_neighbours(
                graph.select(*candidates.columns).union(candidates), config
            ),
            graph,
        )
        release(previous_graph)

        n_links, n_new_links = (
            graph.filter(config.is_link & ~config.is_crowded)
            .agg(F.count("*"), F.count_if(F.col("round") == round_number))
            .first()
        )
        recall = _estimate_recall(graph, ground_truth, config)
        log.info(
            "round %d: %d links, %d of them new, recall %.4f",
            round_number,
            n_links,
            n_new_links,
            recall,
        )
        needs_more_trees = (
            min(recall, config.chance_to_meet(depth, n_trees)) < config.target_recall
        )
        if not needs_more_trees and n_new_links <= config.tolerance * n_links:
            break
    else:
        log.warning(
            "the neighbour graph had not settled after %d rounds; recall is %.4f",
            config.max_rounds,
            recall,
        )
    return graph, recall


def _count_true_links(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    sample = nodes.orderBy(F.xxhash64("vector")).limit(config.audit_rows)
    queries = sample.select(
        F.col("node").alias("query"),
        "vector",
        F.lit(config.threshold).alias("min_cosine"),
    )
    links = cosine_range_join(queries, nodes).filter("query <> node")
    return links.groupBy(F.col("query").alias("node")).agg(
        F.count("*").alias("true_links")
    )


def _estimate_recall(
    graph: DataFrame, ground_truth: DataFrame, config: NNDescentConfig
) -> float:
    """Return the mean recall over the sampled nodes, excluding crowded nodes because they would inflate it."""
    sample = (
        ground_truth.join(graph.filter("rank = 1"), "node", "left")
        .fillna({"links": 0})
        .filter(~config.is_crowded)
    )
    return sample.agg(
        F.coalesce(F.avg(F.col("links") / F.col("true_links")), F.lit(1.0))
    ).first()[0]


def _select_top_neighbours(candidates: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Keep each node's top candidates, using the shortest list length that its links do not saturate."""
    node_window = Window.partitionBy("node")
    max_length = config.list_lengths[-1]
    length = F.coalesce(
        *(F.when(F.col("links") < length, length) for length in config.list_lengths),
        F.lit(max_length),
    )
    top_neighbours = (
        candidates.groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"), F.min("round").alias("round"))
        .withColumn(
            "rank",
            F.row_number().over(node_window.orderBy(F.desc("cosine"), "neighbour")),
        )
        .filter(F.col("rank") <= max_length)
        .withColumn("links", F.count_if(config.is_link).over(node_window))
        .withColumn("is_last", F.col("rank") == length)
        .filter(F.col("rank") <= length)
    )
    return materialize(top_neighbours, "neighbours")


def _find_leaf_neighbours(
    nodes: DataFrame, depth: int, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Generate candidates from the leaves of random projection trees with ``depth`` hyperplanes each."""
    n_trees = config.trees if depth else 1

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        leaf_ids = np.zeros((len(vectors), n_trees), np.int64)
        for rows, unit_vectors in group_by_dimension(vectors):
            sign_bits = (
                unit_vectors
                @ np.random.default_rng(seed).standard_normal(
                    (unit_vectors.shape[1], n_trees * depth)
                )
                > 0
            )
            leaf_ids[rows] = sign_bits.reshape(len(rows), n_trees, depth) @ (
                1 << np.arange(depth)
            )
        return pa.FixedSizeListArray.from_arrays(leaf_ids.ravel(), n_trees)

    def find_nearest_neighbours(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("node")
        ids = leaf["node"].to_numpy()
        unit_vectors = l2_normalize(leaf["vector"])
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        max_links = np.count_nonzero(cosines >= config.threshold, axis=1).max()
        k = min(int(_neighbour_list_length(max_links, config)), len(ids) - 1)
        columns = np.argpartition(-cosines, k, axis=1)[:, :k].ravel()
        rows = np.repeat(np.arange(len(ids)), k)
        return pa.table(
            _prune_candidates(ids[rows], ids[columns], cosines[rows, columns], config)
        )

    leaf_key = ["length", "tree", "cell"]
    leaf_ids = apply_arrow_udf(assign_leaves, pa.list_(pa.int64()), "vector")
    assignments = nodes.select(
        "node", "vector", F.size("vector").alias("length"), leaf_ids.alias("cells")
    )
    assignments = assignments.select(
        "node", "vector", "length", F.posexplode("cells").alias("tree", "cell")
    )
    # Salt oversized leaves (e.g. from many near-duplicates) to split them into random parts.
    split_counts = assignments.groupBy(*leaf_key).agg(
        F.ceil(F.count("*") / (2 * config.leaf_size)).alias("parts")
    )
    assignments = lookup_join(assignments, split_counts, leaf_key).withColumn(
        "part", F.pmod(F.xxhash64("vector", "tree", F.lit(seed)), "parts")
    )
    return assignments.groupBy(*leaf_key, "part").applyInArrow(
        find_nearest_neighbours, _CANDIDATE_SCHEMA
    )


def _find_two_hop_neighbours(
    graph: DataFrame, nodes: DataFrame, last_round: int, config: NNDescentConfig
) -> DataFrame:
    """Generate candidates with a local join over each node's neighbours and nearest reverse neighbours.

    A pair is considered only if one of its members was added in the last round, and is emitted only if
    it would improve a neighbour list.
    """

    def local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, group_ids = (
                batch["members"].flatten(),
                batch["members"].value_parent_indices().to_numpy(),
            )
            ids, cutoffs, rounds = (
                members.field(name).to_numpy() for name in ("node", "to_beat", "round")
            )
            candidates = []
            for rows, unit_vectors in group_by_dimension(members.field("vector")):
                boundaries = np.flatnonzero(arrays.run_start_mask(group_ids[rows]))[1:]
                for group_rows, group_vectors in zip(
                    np.split(rows, boundaries), np.split(unit_vectors, boundaries)
                ):
                    cosines = group_vectors @ group_vectors.T
                    is_new = rounds[group_rows] == last_round
                    np.fill_diagonal(cosines, -np.inf)
                    left, right = np.nonzero(
                        (cosines > cutoffs[group_rows, None])
                        & (is_new | is_new[:, None])
                    )
                    candidates.append(
                        (
                            ids[group_rows[left]],
                            ids[group_rows[right]],
                            cosines[left, right],
                        )
                    )
            yield pa.record_batch(
                _prune_candidates(*map(np.concatenate, zip(*candidates)), config)
            )

    forward = graph.filter(~config.is_crowded).selectExpr(
        "node AS centre", "neighbour AS node", "round"
    )
    reverse_window = Window.partitionBy("neighbour").orderBy(F.desc("cosine"), "node")
    reverse = graph.withColumn("place", F.row_number().over(reverse_window)).filter(
        F.col("place") <= config.neighbours
    )
    neighbourhoods = (
        forward.union(reverse.select("neighbour", "node", "round"))
        .repartition("centre")
        .groupBy("centre", "node")
        .agg(F.max("round").alias("round"))
        .withColumn("latest", F.max("round").over(Window.partitionBy("centre")))
        .filter(F.col("latest") == last_round)
    )
    node_cutoffs = graph.filter("is_last").selectExpr("node", "cosine AS to_beat")
    node_lookup = (
        nodes.select("node", "vector")
        .join(node_cutoffs, "node", "left")
        .fillna({"to_beat": -2.0})
    )
    members = F.collect_list(F.struct("node", "vector", "to_beat", "round")).alias(
        "members"
    )
    return (
        lookup_join(neighbourhoods, node_lookup, ["node"])
        .groupBy("centre")
        .agg(members)
        .mapInArrow(local_join, _CANDIDATE_SCHEMA)
    )


def _neighbour_list_length(
    link_counts: np.ndarray, config: NNDescentConfig
) -> np.ndarray:
    lengths = np.array(config.list_lengths)
    return lengths[np.searchsorted(lengths[:-1], link_counts, "right")]


def _prune_candidates(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    cosines: np.ndarray,
    config: NNDescentConfig,
) -> dict:
    """Deduplicate candidates and drop those that cannot enter their node's neighbour list, to reduce shuffle size."""
    order = np.lexsort((neighbours, nodes))
    order = order[
        arrays.run_start_mask(nodes[order]) | arrays.run_start_mask(neighbours[order])
    ]
    order = order[np.lexsort((-cosines[order], nodes[order]))]
    is_first = arrays.run_start_mask(nodes[order])
    list_ids = np.cumsum(is_first) - 1
    lengths = _neighbour_list_length(
        np.bincount(list_ids, cosines[order] >= config.threshold), config
    )
    order = order[
        np.arange(len(order)) - np.flatnonzero(is_first)[list_ids] < lengths[list_ids]
    ]
    return {
        "node": nodes[order],
        "neighbour": neighbours[order],
        "cosine": cosines[order],
    }
