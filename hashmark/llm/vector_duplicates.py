"""Group near-duplicate embeddings using the edges of a k-NN graph that meet a similarity threshold.

Identical vectors are deduplicated into one node. A node is *saturated* (``is_crowded``) if its degree exceeds
the neighbour list capacity. Its links are counted exactly, in blocks, against every vector not pruned by the
triangle inequality. Large near-duplicate clusters therefore lose no links, and their pairs are never materialized.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.corpus import apply_arrow_udf, configure_session
from hashmark.llm.groups import merge_components, with_component_id
from hashmark.llm.neighbour_graph import NNDescentConfig, build_graph
from hashmark.llm.vectors import (
    group_by_dimension,
    is_finite_nonzero,
    l2_normalize,
    cosine_range_join,
)
from hashmark.operators.keyed import lookup_join
from hashmark.storage import materialize

BLOCK_NODES = 1_024
# Allows for floating-point error in the arccosine of values near 1.
_ANGLE_TOLERANCE = 1e-6


def vector_duplicate_groups(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the search's ``audited_recall`` for every row.

    Two rows are linked if the search finds that the cosine similarity of their ``embedding``s meets the
    threshold; pairs below it are never linked. ``component_id`` is the smallest id in the connected
    component, and the row with that id is marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Rows with a null id are excluded from the search: they get a null
    component and are kept. Duplicate rows are linked to each other like any identical vectors.
    """
    configure_session(embeddings.sparkSession)
    is_valid = F.col("vec_id").isNotNull() & is_finite_nonzero(F.col("embedding"))
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    by_vector = rows.filter("vector IS NOT NULL").groupBy("vector")
    nodes = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    graph, recall = build_graph(nodes, config)
    saturated = graph.filter((F.col("rank") == 1) & config.is_crowded).select("node")
    links = graph.filter(config.is_link).selectExpr(
        "least(node, neighbour) AS a", "greatest(node, neighbour) AS b"
    )
    nodes = merge_components(nodes.withColumn("component", F.col("node")), links)
    link_counts = _count_unsaturated_links(links.distinct(), saturated, nodes)
    if not saturated.isEmpty():
        saturated_counts = materialize(
            _count_saturated_links(saturated, nodes, config.threshold, block_nodes),
            "crowd-links",
        )
        link_counts = link_counts.union(saturated_counts.select("node", "linked"))
        nodes = merge_components(
            nodes,
            saturated_counts.selectExpr("crowd AS a", "component AS b").filter(
                "a <> b"
            ),
        )

    totals = link_counts.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = with_component_id(nodes).join(totals, "node", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(groups, "vector", "left").select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(linked, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _count_unsaturated_links(
    links: DataFrame, saturated: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the ``node`` and its ``linked`` row count for both endpoints of each link between unsaturated nodes."""
    unsaturated_links = links.join(saturated.toDF("a"), "a", "left_anti").join(
        saturated.toDF("b"), "b", "left_anti"
    )
    endpoints = unsaturated_links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return endpoints.join(
        nodes.selectExpr("node AS other", "copies AS linked"), "other"
    ).select("node", "linked")


def _count_saturated_links(
    saturated: DataFrame, nodes: DataFrame, threshold: float, block_nodes: int
) -> DataFrame:
    """Return partial counts of links with a saturated endpoint. A ``crowd`` is one component's saturated nodes."""

    def with_counts(block: pa.Table, link_counts: np.ndarray) -> pa.Table:
        return pa.table(
            {
                **{name: block[name] for name in ("crowd", "component", "node")},
                "linked": link_counts,
            }
        )

    def count_block_links(members: pa.Table, candidates: pa.Table) -> pa.Table:
        is_link = np.zeros((len(members), len(candidates)), bool)
        if is_link.size:
            is_link = (
                l2_normalize(members["vector"]) @ l2_normalize(candidates["vector"]).T
                >= threshold
            )
            is_link &= (
                members["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
            )
        member_counts = with_counts(members, is_link @ candidates["copies"].to_numpy())
        # Avoid double counting: a saturated candidate's links are counted on the member side of its own group.
        candidate_counts = with_counts(
            candidates,
            (members["copies"].to_numpy() @ is_link)
            * ~candidates["is_crowded"].to_numpy(),
        )
        return pa.concat_tables(
            [
                member_counts.filter(is_link.any(axis=1)),
                candidate_counts.filter(is_link.any(axis=0)),
            ]
        )

    members = nodes.join(saturated, "node", "left_semi").withColumn(
        "crowd", F.col("component")
    )
    members = materialize(members, "crowds")
    candidates = cosine_range_join(
        _compute_search_bounds(members, threshold), nodes
    ).withColumnRenamed("query", "crowd")
    n_blocks = F.ceil(F.count("*") / block_nodes)
    grid_shapes = (
        members.groupBy("crowd")
        .agg(n_blocks.alias("rows"))
        .join(candidates.groupBy("crowd").agg(n_blocks.alias("columns")), "crowd")
    )
    candidates = candidates.join(nodes, "node").join(
        saturated.withColumn("is_crowded", F.lit(True)), "node", "left"
    )

    def group_by_block(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        df = lookup_join(df, grid_shapes, ["crowd"]).withColumn(
            hash_axis, F.pmod(F.xxhash64("node"), hash_axis)
        )
        df = df.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )
        return df.toDF(*df.columns).groupBy("crowd", "rows", "columns")

    block_pairs = group_by_block(members, "rows", "columns").cogroup(
        group_by_block(candidates.fillna({"is_crowded": False}), "columns", "rows")
    )
    return block_pairs.applyInArrow(
        count_block_links, "crowd long, component long, node long, linked long"
    )


def _compute_search_bounds(members: DataFrame, threshold: float) -> DataFrame:
    """Return a pivot vector per ``crowd`` and the minimum similarity to it at which a node could link to any member."""

    def compute_angles(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        cosines = np.zeros(len(vectors))
        for indices, unit_vectors in group_by_dimension(vectors):
            cosines[indices] = (unit_vectors * l2_normalize(pivots.take(indices))).sum(
                axis=1
            )
        return pa.array(np.arccos(np.clip(cosines, -1, 1)))

    pivots = members.groupBy("crowd").agg(F.min_by("vector", "node").alias("centre"))
    angle = apply_arrow_udf(compute_angles, pa.float64(), "vector", "centre")
    with_angles = lookup_join(members, pivots, ["crowd"]).withColumn("angle", angle)
    search_radius = F.max("angle") + math.acos(threshold) + _ANGLE_TOLERANCE
    return with_angles.groupBy(
        F.col("crowd").alias("query"), F.col("centre").alias("vector")
    ).agg(
        F.when(search_radius < math.pi, F.cos(search_radius))
        .otherwise(-2.0)
        .alias("min_cosine")
    )
