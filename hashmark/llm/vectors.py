"""Double-precision cosine similarity for embeddings. Vectors of different dimensions are never compared."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.keyed import union_by_name
from hashmark.storage import materialize

BLOCK_VALUES = 4 << 20
_QUERIES_PER_BATCH = 256


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether all elements of a vector are finite and at least one is nonzero. Never returns null."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors of the same dimension to unit L2 norm, prescaling by a power of two to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, l2_normalize(vectors.take(indices))


def cosine_range_join(
    queries: DataFrame, nodes: DataFrame, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the (``query``, ``node``) pairs whose cosine similarity is at least the query's ``min_cosine``.

    The join is exact. Queries are broadcast in blocks of about ``block_values`` values, and each
    block requires one scan of the nodes.
    """

    def scan_nodes(query_block: Broadcast) -> DataFrame:
        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, thresholds = (
                query_block.value[name].to_numpy() for name in ("query", "min_cosine")
            )
            query_batches = [
                (
                    indices[start : start + _QUERIES_PER_BATCH],
                    unit_vectors[start : start + _QUERIES_PER_BATCH],
                )
                for indices, unit_vectors in group_by_dimension(
                    query_block.value["vector"].combine_chunks()
                )
                for start in range(0, len(indices), _QUERIES_PER_BATCH)
            ]
            for batch in batches:
                for node_indices, node_vectors in group_by_dimension(batch["vector"]):
                    for query_indices, query_vectors in query_batches:
                        if query_vectors.shape[1] == node_vectors.shape[1]:
                            node_hits, query_hits = np.nonzero(
                                node_vectors @ query_vectors.T
                                >= thresholds[query_indices]
                            )
                            yield pa.record_batch(
                                {
                                    "query": query_ids[query_indices[query_hits]],
                                    "node": batch["node"].take(node_indices[node_hits]),
                                }
                            )

        return nodes.select("node", "vector").mapInArrow(
            scan_batches, "query long, node long"
        )

    queries = materialize(queries.select("query", "vector", "min_cosine"), "queries")
    n_blocks = (
        queries.agg(F.sum(F.size("vector") + 2)).first()[0] or 0
    ) // block_values + 1
    matches = []
    for block_index in range(n_blocks):
        query_table = queries.filter(
            F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block_index
        ).toArrow()
        query_block = nodes.sparkSession.sparkContext.broadcast(query_table)
        matches.append(materialize(scan_nodes(query_block), "within-reach"))
        query_block.unpersist()
    return union_by_name(*matches)
