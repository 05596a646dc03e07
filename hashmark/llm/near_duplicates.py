"""Group near-duplicate documents using LSH banding of SetSketch registers and exact verification.

Documents with identical shingle sets collapse into one node. Nodes that match on all registers of a
band share a bucket. Connected components are then found without enumerating any bucket's pairs:

1. Each node is compared with its most frequent bucket leader. This connects even a very large
   group of near-duplicates with one comparison per node.
2. Large buckets that still span several components are caused by a shared passage. Nodes that
   provably have no match there are pruned, and the rest are compared with the bucket's smallest
   set, which is the closest to all of them.
3. Buckets that still span several components are split into bounded tiles, in which nodes from
   different components are compared. Every pair in a bucket is thus connected, compared or pruned.

Pairs are first screened by the joint likelihood of their sketches, and only plausible matches are
verified against the texts. The corpus is scanned twice: once to compute the sketches, and once to
materialize the texts that share a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hashmark.llm import set_sketch, tiles
from hashmark.llm.corpus import (
    apply_arrow_udf,
    broadcast_if_small,
    configure_session,
    temp_column_name,
    row_key_columns,
    sanitized_text,
    left_join_lookup,
)
from hashmark.llm.groups import merge_components, with_component_id
from hashmark.llm.tiles import SimilarityConfig
from hashmark.operators.keyed import lookup_join
from hashmark.storage import materialize

# Approximate number of nodes per block. Every 1,000 shingles count as one additional node.
BLOCK_NODES = 1_000

_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "registers": pa.binary()}
)
_TILE_KEY = ("bucket", "band", "first", "second")
_MEMBER_COLUMNS = ("block", "component", "node")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Words are delimited by ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest
    id reachable through verified links, and the document with that id is marked ``kept``.

    A text without words matches nothing. A row with a null id is excluded from matching: its
    component is null and it is kept. Rows with duplicate ids are compared like any others.
    """
    component_id = F.coalesce("component_id", "doc_id")
    return _assign_components(docs, similarity, block_nodes).select(
        "doc_id",
        "text_key",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each group and all rows with a null id.

    Rows are returned unchanged. Ties on the smallest id are broken by row content.
    """
    retained = _assign_components(docs, similarity, BLOCK_NODES).filter(
        "doc_id = coalesce(component_id, doc_id)"
    )
    key_columns = row_key_columns()
    count_column = temp_column_name("rivals")
    retained_keys = retained.groupBy("doc_id", "component").agg(
        F.min("text_key").alias("text_key"), F.count("*").alias(count_column)
    )
    retained_keys = materialize(retained_keys.drop("component"), "kept-documents")
    joined = left_join_lookup(docs, retained_keys, key_columns)
    row_count = F.col(count_column)
    untied_rows = joined.filter(F.col("doc_id").isNull() | (row_count == 1)).drop(
        count_column
    )
    if retained_keys.filter(row_count > 1).isEmpty():
        return untied_rows
    tie_breaker = F.min_by(F.struct("*"), F.md5(F.to_json(F.struct("*")))).alias(
        count_column
    )
    resolved_ties = (
        joined.filter(row_count > 1)
        .drop(count_column)
        .groupBy(*key_columns.values())
        .agg(tie_breaker)
    )
    return untied_rows.union(resolved_ties.select(f"{count_column}.*"))


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return every row's sketch with its ``component`` and ``component_id``, which are null for excluded rows."""
    configure_session(docs.sparkSession)
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    distinct_sets = sketches.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "size"
    )
    nodes = materialize(
        distinct_sets.agg(
            F.min("node").alias("node"), F.min("doc_id").alias("first_id")
        ),
        "sets",
    )
    members = materialize(
        _find_shared_buckets(sketches.join(nodes, "node", "left_semi"), similarity),
        "buckets",
    )

    store = _CandidateStore.among(
        docs, sketches.join(members, "node", "left_semi"), similarity
    )
    nodes = merge_components(
        nodes.withColumn("component", F.col("node")),
        store.links(_build_leader_tiles(members)),
    )
    members, layouts = _regroup_buckets(members, nodes, block_nodes)
    large_buckets = layouts.filter("other_blocks > 1").select("bucket")
    if not large_buckets.isEmpty():
        candidates = materialize(
            store.hopeful(members.join(large_buckets, "bucket", "left_semi")), "buckets"
        )
        leaders = candidates.groupBy("bucket").agg(
            F.min(F.struct("size", "node"))["node"].alias("leader")
        )
        nodes = merge_components(
            nodes,
            store.links(
                _build_leader_tiles(lookup_join(candidates, leaders, ["bucket"]))
            ),
        )
        members = members.join(large_buckets, "bucket", "left_anti").unionByName(
            candidates
        )
        members, layouts = _regroup_buckets(members, nodes, block_nodes)
    nodes = merge_components(nodes, store.links(_open_tiles(members, layouts)))

    components = with_component_id(nodes).select(
        "fingerprint", "component", "component_id"
    )
    return lookup_join(sketches, components, ["fingerprint"], "left")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sketch every row and assign it a unique ``node`` id. Rows excluded from matching get a null fingerprint."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = set_sketch.build_shingle_sets(
            texts, similarity.shingle_words
        )
        fingerprints = [
            xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        registers = [
            row.tobytes()
            for row in set_sketch.build_sketches(
                shingles, offsets, similarity.registers
            )
        ]
        columns = [
            np.diff(offsets),
            pa.array(fingerprints, pa.binary()),
            pa.array(registers),
        ]
        return pa.StructArray.from_arrays(columns, type=_SKETCH_TYPE)

    key_columns = row_key_columns()
    sketch = apply_arrow_udf(sketch_batch, _SKETCH_TYPE, sanitized_text()).alias(
        "sketch"
    )
    return (
        docs.withColumns(key_columns)
        .select(*key_columns, sketch)
        .select(*key_columns, "sketch.*", F.monotonically_increasing_id().alias("node"))
        .withColumn(
            "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("fingerprint"))
        )
    )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of buckets with multiple nodes, with each bucket's smallest node id as ``leader``."""
    band_bytes = similarity.band_registers * set_sketch.REGISTER_DTYPE.itemsize
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    # Encode the band in the bucket id (bucket % bands) to save a column in the largest shuffle.
    band_hash = F.shiftrightunsigned(
        F.xxhash64(
            F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
        ),
        2,
    )
    banded = banded.select(
        "node",
        (band_hash - band_hash % similarity.bands + F.col("band")).alias("bucket"),
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = lookup_join(banded, shared_buckets.drop("n"), ["bucket"])
    return members.withColumn("band", (F.col("bucket") % similarity.bands).cast("int"))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build a two-node tile pairing each node with its most frequent bucket leader."""
    pairs = (
        members.filter("node <> leader")
        .groupBy("node")
        .agg(F.mode("leader", deterministic=True).alias("leader"))
    )
    tile_members = pairs.selectExpr(
        "node AS bucket", "posexplode(array(leader, node)) AS (block, node)"
    )
    return tile_members.selectExpr(
        "bucket",
        "0 AS band",
        "0 AS first",
        "1 AS second",
        "block",
        "node",
        "node AS component",
    )


def _regroup_buckets(
    members: DataFrame, nodes: DataFrame, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members with their size and current component, and the layout of each multi-component bucket.

    A layout holds the ``largest`` component, its block count and the block count for all other components.
    """

    def block_count(weight: Column) -> Column:
        return F.ceil(weight / (1000 * block_nodes)).cast("int")

    members = members.select("bucket", "band", "node").join(
        nodes.select("node", "size", "component"), "node"
    )
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum(F.col("size") + 1000).alias("weight")
    )
    layouts = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        block_count(F.max("weight")).alias("largest_blocks"),
        block_count(F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    return members, materialize(layouts.filter("other_blocks > 0"), "bucket-layouts")


def _open_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles that cover every cross-component pair in every bucket.

    A bucket's largest component gets its own blocks, numbered after the others. These are never paired
    with each other, so comparing a few outliers with a very large component takes one pass over it.
    """
    is_largest = F.col("component") == F.col("largest")
    other_blocks = F.col("other_blocks")
    node_hash = F.hash("node")
    n_partners = F.when(is_largest, other_blocks).otherwise(
        other_blocks + F.col("largest_blocks")
    )
    return (
        members.join(layouts, "bucket")
        .withColumn(
            "block",
            F.when(
                is_largest, other_blocks + F.pmod(node_hash, "largest_blocks")
            ).otherwise(F.pmod(node_hash, other_blocks)),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {
                "first": F.least("block", "partner"),
                "second": F.greatest("block", "partner"),
            }
        )
        .select(*_TILE_KEY, "block", "node", "component")
    )


@dataclass(frozen=True)
class _CandidateStore:
    """Materialized sketches and texts of the nodes that share a bucket, used for pruning and verification."""

    sketches: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def among(
        cls, docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
    ) -> Self:
        """Build the store in one scan of ``docs``, shuffling them only if there are too many keys to broadcast."""
        key_columns = row_key_columns()
        sketches = materialize(sketches.drop("fingerprint"), "suspect-sketches")
        keys = broadcast_if_small(sketches.select("node", *key_columns))
        texts = (
            docs.withColumns(key_columns)
            .select(*key_columns, "text")
            .join(keys, list(key_columns))
        )
        return cls(
            sketches,
            materialize(
                texts.select("node", sanitized_text().alias("text")), "suspect-texts"
            ),
            similarity,
        )

    def links(self, tile_members: DataFrame) -> DataFrame:
        """Return verified links (``a``, ``b``) between the components of nodes that share a tile."""
        similarity = self.similarity

        def group_by_tile(df: DataFrame, *fields: str) -> DataFrame:
            return df.groupBy(*_TILE_KEY).agg(
                F.sort_array(F.collect_set(F.struct(*_MEMBER_COLUMNS, *fields))).alias(
                    "members"
                )
            )

        def screen_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = (
                    batch.select(_TILE_KEY)
                    .take(batch["members"].value_parent_indices())
                    .columns
                )
                columns += map(batch["members"].flatten().field, _MEMBER_COLUMNS)
                yield pa.record_batch(columns, [*_TILE_KEY, *_MEMBER_COLUMNS]).filter(
                    tiles.screen_candidates(batch, similarity)
                )

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = pa.array(
                    tiles.verify_candidates(batch, similarity),
                    pa.struct({"a": pa.int64(), "b": pa.int64()}),
                )
                yield pa.RecordBatch.from_struct_array(links)

        with_sketches = tile_members.join(self.sketches, "node")
        candidates = group_by_tile(with_sketches, "size", "registers").mapInArrow(
            screen_batches, with_sketches.select(*_TILE_KEY, *_MEMBER_COLUMNS).schema
        )
        return group_by_tile(self._with_texts(candidates), "text").mapInArrow(
            verify_batches, "a long, b long"
        )

    def hopeful(self, members: DataFrame) -> DataFrame:
        """Filter bucket ``members`` to those that could match a node in another component, in linear time.

        Uses an upper bound on Jaccard similarity. The intersection is at most the number of the node's
        shingles that also occur in another component. The union is at least the node's size plus the
        minimum number of component-exclusive shingles held by any member of the bucket.
        """
        shingle_words = self.similarity.shingle_words

        def shingle_batch(texts: pa.Array) -> pa.Array:
            shingles, offsets = set_sketch.build_shingle_sets(texts, shingle_words)
            return pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64))

        texts = self._with_texts(members.select("node", "component").distinct())
        shingle_lists = apply_arrow_udf(
            shingle_batch, pa.list_(pa.int64()), "text"
        ).alias("shingles")
        shingle_sets = materialize(
            texts.dropDuplicates(["node"]).select("node", "component", shingle_lists),
            "shingles",
        )
        shingles = shingle_sets.select(
            "node", "component", F.explode("shingles").alias("shingle")
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("crosses")
        )
        overlaps = (
            lookup_join(
                shingles, shingle_flags.filter("crosses"), ["shingle"], "left_semi"
            )
            .groupBy("node")
            .count()
        )

        with_overlap = members.join(
            materialize(overlaps.withColumnRenamed("count", "overlap"), "overlaps"),
            "node",
        )
        min_exclusive = with_overlap.groupBy("bucket").agg(
            F.min(F.col("size") - F.col("overlap")).alias("least_own")
        )
        is_candidate = 100 * F.col("overlap") >= self.similarity.percent * (
            F.col("size") + F.col("least_own")
        )
        return (
            lookup_join(with_overlap, min_exclusive, ["bucket"])
            .filter(is_candidate)
            .select(*members.columns)
        )

    def _with_texts(self, candidates: DataFrame) -> DataFrame:
        return self.texts.join(
            broadcast_if_small(materialize(candidates, "candidates")), "node"
        )
