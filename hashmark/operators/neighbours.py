"""Exact k-nearest-neighbour search for low-dimensional data.

A k-d tree partitions the points into cells of similar size. Searching each point's own cell gives
an upper bound on its neighbour distances, so only cells within that bound need to be searched next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.keyed import lookup_join, union_by_name
from hashmark.schemas import ddl
from hashmark.storage import materialize

MAX_POINTS_PER_CELL = 500_000
MAX_POINTS_PER_BLOCK = 128
QUERY_BATCH_SIZE = 8_192
# Splits are computed from a bounded sample. Sampling affects cell balance but not the result.
SAMPLE_PER_CELL = 64
MAX_CELLS = 32_768


@dataclass(frozen=True)
class KDTreeNode:
    """An internal k-d tree node. Each child is another node or a leaf cell id."""

    axis: int
    at: float
    below: KDTreeNode | int
    above: KDTreeNode | int


def nearest_neighbours(
    points: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    k: int,
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours outside its group, defined by the first key column.

    Returns the key, the rank as ``place``, the neighbour's key as ``similar_*``, and the Euclidean
    ``distance``. ``points`` is read several times, and each group should contain only a few points.
    """
    key_cols, feature_cols = list(key_cols), list(feature_cols)
    neighbour_key_cols = [f"similar_{name}" for name in key_cols]
    pair_schema = f"{ddl(_pair_columns(points, key_cols))}, distance double"
    search_points, duplicate_pairs = _split_duplicate_points(
        points.select(*key_cols, *feature_cols), key_cols, feature_cols, k
    )
    tree = _build_tree_from_sample(points.select(*feature_cols).distinct(), cell_points)

    def add_cell_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=_assign_cells(tree, batch[feature_cols].to_numpy()))

    def find_neighbours(
        queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        groups = pd.Index(candidates[key_cols[0]].unique())
        distances, indices = _find_nearest_in_cell(
            (
                queries[feature_cols].to_numpy(float),
                groups.get_indexer(queries[key_cols[0]]),
            ),
            (
                candidates[feature_cols].to_numpy(float),
                groups.get_indexer(candidates[key_cols[0]]),
            ),
            k,
        )
        rows, cols = np.nonzero(np.isfinite(distances))
        neighbours = {
            f"similar_{name}": candidates[name].to_numpy()[indices[rows, cols]]
            for name in key_cols
        }
        return (
            queries[key_cols]
            .iloc[rows]
            .assign(**neighbours, distance=distances[rows, cols])
        )

    def find_local_neighbours(candidates: pd.DataFrame) -> pd.DataFrame:
        return find_neighbours(candidates, candidates)

    def replicate_to_nearby_cells(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = batch.pop("bound").fillna(np.inf).to_numpy()
            for cell, rows in _find_cells_within_bounds(
                tree, batch[feature_cols].to_numpy(), bounds
            ):
                yield batch.iloc[rows[batch["cell"].to_numpy()[rows] != cell]].assign(
                    cell=cell
                )

    assigned_schema = f"{ddl(dict(search_points.dtypes))}, cell bigint"
    assigned = materialize(
        search_points.mapInPandas(add_cell_ids, assigned_schema), "placed-points"
    )
    local_pairs = materialize(
        assigned.groupBy("cell").applyInPandas(find_local_neighbours, pair_schema),
        "home-neighbours",
    )
    bounds = local_pairs.groupBy(*key_cols).agg(
        F.when(F.count("*") == k, F.max("distance")).alias("bound")
    )
    queries = assigned.join(bounds, key_cols, "left").mapInPandas(
        replicate_to_nearby_cells, assigned_schema
    )
    queries, candidates = (
        side.groupBy("cell", "party")
        for side in salt_cells(queries, assigned, key_cols, cell_points)
    )
    cross_cell_pairs = queries.cogroup(candidates).applyInPandas(
        find_neighbours, pair_schema
    )
    return (
        union_by_name(local_pairs, cross_cell_pairs, duplicate_pairs)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*key_cols).orderBy("distance", *neighbour_key_cols)
            ),
        )
        .where(F.col("place") <= k)
        .select(*key_cols, "place", *neighbour_key_cols, "distance")
    )


def salt_cells(
    queries: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    queries_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's queries into groups of about ``queries_per_salt`` and replicate its candidates per salt (``party``)."""
    queries = materialize(queries, "visitors")
    salt_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / queries_per_salt).alias("parties")
    )
    query_salt = F.pmod(F.xxhash64(*key_cols), "parties")
    all_salts = F.expr("explode(sequence(0, parties - 1))")
    return (
        lookup_join(queries, salt_counts, ["cell"])
        .withColumn("party", query_salt)
        .drop("parties"),
        lookup_join(candidates, salt_counts, ["cell"])
        .withColumn("party", all_salts)
        .drop("parties"),
    )


def _pair_columns(points: DataFrame, key_cols: list[str]) -> dict[str, str]:
    types = dict(points.dtypes)
    return {
        f"{prefix}{name}": types[name]
        for prefix in ("", "similar_")
        for name in key_cols
    }


def _split_duplicate_points(
    points: DataFrame, key_cols: list[str], feature_cols: list[str], k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points to search, and pairs matching the remaining duplicates to them at distance 0.

    The tree can't split identical points, so only their first k + 1 groups are kept, enough for any query.
    """
    group_rank = F.dense_rank().over(
        Window.partitionBy(*feature_cols).orderBy(key_cols[0])
    )
    search_points = (
        points.withColumn("owner_no", group_rank)
        .where(F.col("owner_no") <= k + 1)
        .drop("owner_no")
    )
    neighbours = search_points.withColumnsRenamed(
        {name: f"similar_{name}" for name in key_cols}
    )
    duplicate_pairs = lookup_join(
        points.join(search_points, key_cols, "left_anti"), neighbours, feature_cols
    )
    return search_points, duplicate_pairs.drop(*feature_cols).withColumn(
        "distance", F.lit(0.0)
    )


def _build_tree_from_sample(
    distinct_points: DataFrame, cell_points: int
) -> KDTreeNode | int:
    num_points = distinct_points.count()
    num_cells = min(
        max(
            num_points // cell_points,
            distinct_points.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_CELLS,
    )
    sample = distinct_points.sample(
        min(1.0, num_cells * SAMPLE_PER_CELL / max(num_points, 1)), seed=0
    )
    return _build_kd_tree(
        sample.toArrow().to_pandas().to_numpy(float), SAMPLE_PER_CELL, count()
    )


def _build_kd_tree(
    points: np.ndarray, leaf_size: int, cell_ids: Iterator[int]
) -> KDTreeNode | int:
    """Split at the median of the widest axis until each leaf has at most ``leaf_size`` points or only duplicates."""
    if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
        return next(cell_ids)
    axis = int(np.ptp(points, axis=0).argmax())
    column = points[:, axis]
    split = float(max(np.median(column), column[column > column.min()].min()))
    return KDTreeNode(
        axis,
        split,
        _build_kd_tree(points[column < split], leaf_size, cell_ids),
        _build_kd_tree(points[column >= split], leaf_size, cell_ids),
    )


def _find_cells_within_bounds(
    tree: KDTreeNode | int, points: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell id with the indices of points inside it or closer to it than their distance bound."""
    stack = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, rows, node_offsets = stack.pop()
        if not isinstance(node, KDTreeNode):
            yield node, rows
            continue
        split_offset = points[rows, node.axis] - node.at
        for child, is_inside in (
            (node.below, split_offset < 0),
            (node.above, split_offset >= 0),
        ):
            child_offsets = node_offsets.copy()
            child_offsets[~is_inside, node.axis] = split_offset[~is_inside]
            within_bound = is_inside | (
                np.linalg.norm(child_offsets, axis=1) < bounds[rows]
            )
            if within_bound.any():
                stack.append((child, rows[within_bound], child_offsets[within_bound]))


def _assign_cells(tree: KDTreeNode | int, points: np.ndarray) -> np.ndarray:
    cells = np.zeros(len(points), dtype=np.int64)
    for cell, rows in _find_cells_within_bounds(tree, points, np.zeros(len(points))):
        cells[rows] = cell
    return cells


def _find_nearest_in_cell(
    query_data: tuple[np.ndarray, np.ndarray],
    candidate_data: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the two-pass search over small blocks within one cell. Inputs are (points, group ids) tuples."""
    (queries, query_groups), (candidates, candidate_groups) = query_data, candidate_data
    distances = np.full((len(queries), k), np.inf)
    indices = np.zeros((len(queries), k), dtype=np.int64)
    tree = _build_kd_tree(candidates, MAX_POINTS_PER_BLOCK, count())
    indices_by_block = dict(
        _find_cells_within_bounds(tree, candidates, np.zeros(len(candidates)))
    )

    def search_block(rows: np.ndarray, block: np.ndarray) -> None:
        for start in range(0, len(rows), QUERY_BATCH_SIZE):
            update_top_k(rows[start : start + QUERY_BATCH_SIZE], block)

    def update_top_k(rows: np.ndarray, block: np.ndarray) -> None:
        squared_distances = sum(
            (queries[rows, axis, None] - candidates[block, axis]) ** 2
            for axis in range(candidates.shape[1])
        )
        squared_distances[query_groups[rows, None] == candidate_groups[block]] = np.inf
        all_distances = np.hstack([distances[rows], np.sqrt(squared_distances)])
        all_indices = np.hstack(
            [indices[rows], np.broadcast_to(block, squared_distances.shape)]
        )
        top_k = np.argpartition(all_distances, k - 1, axis=1)[:, :k]
        distances[rows] = np.take_along_axis(all_distances, top_k, axis=1)
        indices[rows] = np.take_along_axis(all_indices, top_k, axis=1)

    for block_id, rows in _find_cells_within_bounds(
        tree, queries, np.zeros(len(queries))
    ):
        search_block(rows, indices_by_block[block_id])
    query_block_ids = _assign_cells(tree, queries)
    for block_id, rows in _find_cells_within_bounds(
        tree, queries, distances.max(axis=1)
    ):
        search_block(
            rows[query_block_ids[rows] != block_id], indices_by_block[block_id]
        )
    return distances, indices
