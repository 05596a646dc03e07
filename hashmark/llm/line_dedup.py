"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with leading and trailing ASCII whitespace stripped and A to Z lower-cased.
A key of at least ten code points that appears in two or more documents is *shared*. Its owner is the
document with the smallest ``doc_id``, and lines with that key are dropped from all other documents.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hashmark.llm import cuckoo
from hashmark.llm.arrays import to_object_array
from hashmark.llm.corpus import (
    apply_arrow_udf,
    configure_session,
    temp_column_name,
    row_key_columns,
    sanitized_text,
    expand_struct,
    left_join_lookup,
)
from hashmark.operators.keyed import lookup_join
from hashmark.storage import Location, materialize

MIN_CHARACTERS = 10
PROBES_PER_GROUP = 250_000

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long, change int",
    "shared": "key binary, n_docs long, owner long",
    "filters": "shard int, filter binary",
}
_DROPPED_LINES_TYPE = pa.list_(pa.struct({"position": pa.int64(), "line": pa.string()}))
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "n_lines": pa.int64(),
        "n_dropped": pa.int64(),
        "kept_text": pa.string(),
        "dropped": _DROPPED_LINES_TYPE,
    }
)


def dedup_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Insert ``docs`` into a new ``LineIndex`` and apply it to them, hashing their lines only once."""
    lines = _extract_line_keys(docs, min_characters)
    return _with_dedup_result(
        docs,
        LineIndex.empty(docs.sparkSession, min_characters)
        ._insert(lines)
        ._losses(lines),
    )


def drop_shared_lines(
    docs: DataFrame, min_characters: int = MIN_CHARACTERS
) -> DataFrame:
    """Replace ``text`` with the text kept by ``dedup_lines``. Other columns and null texts are unchanged."""
    row_col = temp_column_name("row")
    other_columns = F.struct("*").withField("text", F.lit("")).alias(row_col)
    deduplicated = dedup_lines(
        docs.select("doc_id", "text", other_columns), min_characters
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return deduplicated.select(
        F.col(row_col).withField("text", text).alias(row_col)
    ).select(f"{row_col}.*")


def restored_text() -> Column:
    """Reconstruct the original text from the output of ``LineIndex.apply``. A null text becomes an empty string."""

    def restore(kept_text: str, dropped: list[dict], n_lines: int) -> str:
        dropped_by_position = {line["position"]: line["line"] for line in dropped}
        kept_lines = iter(kept_text.split("\n"))
        return "\n".join(
            (
                dropped_by_position[position]
                if position in dropped_by_position
                else next(kept_lines)
            )
            for position in range(n_lines)
        )

    def restore_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(restore, *(column.to_pylist() for column in columns)), pa.string()
        )

    return apply_arrow_udf(
        restore_batch, pa.string(), "kept_text", "dropped", "n_lines"
    )


@dataclass(frozen=True)
class LineIndex:
    """An immutable index from line keys to documents. Updates return a new index and leave this one usable.

    - ``references`` is an append-only change log: a document contains a key while their ``change`` sum is positive.
    - ``shared`` stores the exact document count and the owner of every shared key.
    - ``filters`` stores the shared keys in one cuckoo filter per shard. Most lines are unique and are
      filtered out, so only a few keys have to be joined to ``shared``.

    Keys are 128-bit digests. The number of shards doubles as the filters reach capacity.
    """

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int
    min_characters: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_characters: int = MIN_CHARACTERS
    ) -> LineIndex:
        # limit(0) tells the optimizer that a table is empty, so it can eliminate joins against it.
        tables = (
            configure_session(spark).createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls(*tables, shards=1, min_characters=min_characters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        index_dir = Location(configure_session(spark), path)
        tables = (
            spark.read.schema(schema).parquet((index_dir / name).path)
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, **json.loads((index_dir / "settings.json").read_text()))

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write cannot be loaded."""
        index_dir = Location(self.shared.sparkSession, path)
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet((index_dir / name).path)
        settings = {"shards": self.shards, "min_characters": self.min_characters}
        (index_dir / "settings.json").write_text(json.dumps(settings))

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. Rows with the same id count as one document, so repeated inserts do not affect results."""
        return self._insert(_extract_line_keys(docs, self.min_characters))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``, as if they had never been inserted. Unknown ids are ignored.

        Keys they owned are reassigned to the next smallest ``doc_id`` or are no longer shared.
        """
        doc_references = self.references.join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
        retractions = doc_references.groupBy("key", "doc_id").agg(
            (-F.sum("change")).cast("int").alias("change")
        )
        return self._record(
            materialize(retractions.filter("change <> 0"), "line-deletions")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped``, ``kept_text`` and the ``dropped`` lines with their positions to ``docs``.

        Texts are split on line feeds, and a null or empty text counts as one empty line. The owner of a key
        keeps all of its lines with that key. Rows with a null id have no keys and keep all their lines.
        """
        return _with_dedup_result(
            docs, self._losses(_extract_line_keys(docs, self.min_characters))
        )

    def owners(self, keys: DataFrame) -> DataFrame:
        """Return ``key`` and ``owner`` for each shared key in ``keys``."""

        def probe_filter(group: pa.Table, filter_table: pa.Table) -> pa.Table:
            return group.select(["key"]).filter(
                _load_filter(filter_table).contains(group["hash"].to_numpy())
            )

        # Salt the keys and replicate each filter per salt value to keep the cogroups small.
        n_replicas = keys.count() // (self.shards * PROBES_PER_GROUP) + 1
        probes = _with_shard_and_hash(keys.select("key").distinct(), self.shards)
        probes = probes.withColumn("copy", F.pmod("hash", F.lit(n_replicas)))
        filters = self.filters.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1).cast("long")))
        )
        groups = probes.groupBy("shard", "copy").cogroup(
            filters.groupBy("shard", "copy")
        )
        candidate_keys = groups.applyInArrow(probe_filter, "key binary")
        return self.shared.join(candidate_keys, "key", "left_semi").select(
            "key", "owner"
        )

    def _insert(self, lines: DataFrame) -> LineIndex:
        return self._record(lines.select("key", "doc_id", F.lit(1).alias("change")))

    def _record(self, changes: DataFrame) -> LineIndex:
        """Append to the change log, recount the affected keys, and update the filters to match."""
        affected_keys = changes.select("key").distinct()
        updated_counts = (
            lookup_join(self.references, affected_keys, ["key"], "left_semi")
            .unionByName(changes)
            .groupBy("key", "doc_id")
            .agg(F.sum("change").alias("balance"))
            .filter("balance > 0")
            .groupBy("key")
            .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("owner"))
            .filter("n_docs > 1")
        )
        shared = materialize(
            self.shared.join(affected_keys, "key", "left_anti").unionByName(
                updated_counts
            ),
            "shared-lines",
        )
        required_shards = (
            1 << max(0, math.ceil(shared.count() / cuckoo.CAPACITY) - 1).bit_length()
        )
        base_index = (
            self
            if required_shards <= self.shards
            else replace(LineIndex.empty(shared.sparkSession), shards=required_shards)
        )
        filters = materialize(base_index._filters_for(shared), "line-filters")
        return LineIndex(
            self.references.unionByName(changes),
            shared,
            filters,
            base_index.shards,
            self.min_characters,
        )

    def _filters_for(self, shared: DataFrame) -> DataFrame:
        """Return the filters updated to match ``shared``, with stale keys removed and new keys inserted."""

        def update_filter(
            shard: tuple[pa.Scalar, ...], changes: pa.Table, filter_table: pa.Table
        ) -> pa.Table:
            cuckoo_filter = _load_filter(filter_table)
            hashes = changes["hash"].to_numpy()
            is_new = changes["is_new"].to_numpy()
            cuckoo_filter.remove(hashes[~is_new])
            cuckoo_filter.insert(hashes[is_new])
            return pa.table(
                {"shard": pa.array(shard), "filter": [cuckoo_filter.to_bytes()]}
            )

        added_keys = shared.join(self.shared, "key", "left_anti").select(
            "key", F.lit(True).alias("is_new")
        )
        removed_keys = self.shared.join(shared, "key", "left_anti").select(
            "key", F.lit(False).alias("is_new")
        )
        changes = _with_shard_and_hash(
            added_keys.unionByName(removed_keys), self.shards
        )
        return (
            changes.groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(update_filter, _TABLE_SCHEMAS["filters"])
        )

    def _losses(self, lines: DataFrame) -> DataFrame:
        return lookup_join(lines, self.owners(lines), ["key"]).filter("doc_id <> owner")


def _with_dedup_result(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    def dedup_batch(texts: pa.Array, lost_keys: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _drop_lines,
                to_object_array(texts.cast(pa.binary())),
                lost_keys.to_pylist(),
            ),
            _DEDUP_RESULT_TYPE,
        )

    row_keys = row_key_columns()
    keys_col = temp_column_name("lost")
    keys_to_drop = duplicate_lines.groupBy(*row_keys).agg(
        F.collect_set("key").alias(keys_col)
    )
    result = apply_arrow_udf(
        dedup_batch, _DEDUP_RESULT_TYPE, sanitized_text(), keys_col
    )
    return expand_struct(left_join_lookup(docs, keys_to_drop, row_keys), result).drop(
        keys_col
    )


def _with_shard_and_hash(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumns(
        {"shard": F.pmod(F.hash("key"), F.lit(shards)), "hash": F.xxhash64("key")}
    )


def _load_filter(filter_table: pa.Table) -> cuckoo.CuckooFilter:
    return cuckoo.CuckooFilter(
        filter_table["filter"][0].as_py() if len(filter_table) else None
    )


def _extract_line_keys(docs: DataFrame, min_characters: int) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and ``key`` for each row's distinct keys, skipping short lines and null ids."""

    def hash_lines(text: bytes) -> Iterator[bytes]:
        for key in {line.strip() for line in text.lower().split(b"\n")}:
            if len(key) >= 4 * min_characters or len(key.decode()) >= min_characters:
                yield xxh3_128_digest(key)

    def hash_batch(texts: pa.Array) -> pa.Array:
        digests_per_text = (
            list(hash_lines(text)) for text in to_object_array(texts.cast(pa.binary()))
        )
        return pa.array(digests_per_text, pa.list_(pa.binary()))

    configure_session(docs.sparkSession)
    row_keys = row_key_columns()
    keys = apply_arrow_udf(hash_batch, pa.list_(pa.binary()), sanitized_text()).alias(
        "keys"
    )
    hashed = (
        docs.filter("doc_id IS NOT NULL").withColumns(row_keys).select(*row_keys, keys)
    )
    return materialize(
        hashed.select(*row_keys, F.explode("keys").alias("key")), "line-keys"
    )


def _drop_lines(
    text: bytes, lost_keys: list[bytes] | None
) -> tuple[int, int, bytes, list[tuple[int, bytes]]]:
    if not lost_keys:
        return text.count(b"\n") + 1, 0, text, []
    keys_to_drop = set(lost_keys)
    kept_lines = []
    dropped_lines = []
    for position, line in enumerate(text.split(b"\n")):
        if xxh3_128_digest(line.strip().lower()) in keys_to_drop:
            dropped_lines.append((position, line))
        else:
            kept_lines.append(line)
    return (
        len(kept_lines) + len(dropped_lines),
        len(dropped_lines),
        b"\n".join(kept_lines),
        dropped_lines,
    )
