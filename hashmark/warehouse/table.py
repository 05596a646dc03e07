"""Keyed Parquet tables, updated with the write-audit-publish pattern."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.conform import (
    all_not_null,
    conform_to_schema,
    empty_frame,
    matches_any_prefix,
)
from hashmark.operators.keyed import hash_prefixed_key, merge_by_key, union_by_name
from hashmark.schemas import TableSpec, ddl
from hashmark.session import run_concurrently
from hashmark.storage import Location
from hashmark.warehouse.publishing import Publisher

# Values of the leading partition columns: (2017,) is a season, (2017, 3) a week, () the whole table.
Partition = tuple[int | None, ...]
WHOLE_TABLE: Sequence[Partition] = ((),)
# Deduplicates rows by key, preserving their columns.
RowSelector = Callable[[DataFrame], DataFrame]

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
ACCEPTED_DIR = "rows/has_key=true"
QUARANTINE_DIR = "rows/has_key=false"
INCOMPLETE_ROWS_DIR = "incomplete_rows"


class AuditError(ValueError):
    """Raised when a staged change fails validation and must not be published."""


class AuditResult(NamedTuple):
    written: int
    set_aside: int


def keep_all(rows: DataFrame) -> DataFrame:
    """No-op ``RowSelector`` for rows whose keys are already unique."""
    return rows


class KeyedTable:
    """The table defined by ``spec`` and stored at ``<root>/<spec.name>``.

    The ``stage_`` methods write their full result to a staging directory, leaving the table unchanged
    until the change is published. Partitions that a change doesn't target are neither read nor rewritten.
    """

    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self.location = root / spec.name
        self.publisher = Publisher(self.location)

    @classmethod
    def for_writing(cls, root: Location, spec: TableSpec) -> KeyedTable:
        """Open the table, completing any change that an interrupted run left partially published."""
        table = cls(root, spec)
        table.publisher.recover()
        return table

    def read(self, partitions: Sequence[Partition] = WHOLE_TABLE) -> DataFrame:
        return _read(self.location, self.spec, partitions)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the distinct partitions of ``rows``. There is at most one per calendar week."""
        if not self.spec.partition_by:
            return [()]
        return [
            tuple(row)
            for row in rows.select(*self.spec.partition_by).distinct().collect()
        ]

    def stage_append(self, rows: DataFrame) -> StagedChange:
        """Stage an append of rows whose keys are known to be new."""
        return self.stage_overwrite(rows, partitions=[])

    def stage_insert(
        self,
        rows: DataFrame,
        existing_filter: Column | None = None,
        partitions: Sequence[Partition] = WHOLE_TABLE,
        choose: RowSelector = keep_all,
    ) -> StagedChange:
        """Stage an insert of the rows whose key is not already in the table.

        ``existing_filter`` and ``partitions`` limit the existing rows checked for key conflicts.
        ``choose`` deduplicates the incoming rows, reusing the shuffle of the conflict check.
        """
        return self._stage_absent(
            rows, self.read(partitions), existing_filter, choose, replaces=[]
        )

    def stage_replace(
        self,
        rows: DataFrame,
        partitions: Sequence[Partition],
        existing_filter: Column | None = None,
        choose: RowSelector = keep_all,
    ) -> StagedChange:
        """Stage a replacement of ``partitions`` with ``rows``, truncating those with no incoming rows.

        Rows outside these partitions are skipped, as are rows whose key exists in another partition.
        See ``stage_insert`` for ``existing_filter`` and ``choose``.
        """
        in_partitions = matches_any_prefix(self.spec.partition_by, partitions)
        rows = rows.filter(in_partitions)
        if set(self.spec.partition_by) <= set(self.spec.key):
            return self.stage_overwrite(choose(rows), partitions)
        return self._stage_absent(
            rows,
            self.read().filter(~in_partitions),
            existing_filter,
            choose,
            partitions,
        )

    def stage_overwrite(
        self, rows: DataFrame, partitions: Sequence[Partition] = WHOLE_TABLE
    ) -> StagedChange:
        """Stage a change that truncates ``partitions`` and adds ``rows``, whose keys must not exist elsewhere."""
        # Rebalance for evenly sized files: skewed weeks are split and small ones are coalesced.
        return self._stage(
            conform_to_schema(rows, self.spec.columns).hint(
                "rebalance", *self.spec.partition_by
            ),
            partitions,
        )

    def stage_as_split(
        self, rows: DataFrame, partitions: Sequence[Partition] = WHOLE_TABLE
    ) -> StagedChange:
        """Like ``stage_overwrite``, but without the shuffle: each task writes a file per partition it has rows for."""
        return self._stage(conform_to_schema(rows, self.spec.columns), partitions)

    def in_key_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition ``rows`` by key, which both co-locates equal keys and limits the output file count.

        Game IDs begin with season and week, so a range covers few weeks, while a skewed game spans many ranges.
        """
        partition_key_cols = (
            name for name in self.spec.partition_by if name in self.spec.key
        )
        return rows.repartitionByRange(
            *dict.fromkeys((*partition_key_cols, *self.spec.required))
        )

    def stage_upsert(self, *batches: DataFrame) -> StagedChange:
        """Stage a full-row upsert into a dimension table. Later batches take precedence."""
        has_key = all_not_null(self.spec.required)
        merged_df = merge_by_key(
            self.spec.key, self.read(), *(batch.filter(has_key) for batch in batches)
        )
        return self.stage_overwrite(
            union_by_name(merged_df, *(batch.filter(~has_key) for batch in batches))
        )

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with clustered ``rows``, verifying by checksum that none is lost or duplicated.

        Each file covers its own range of the sort columns, so lookups can skip most files. The key
        comes last in the range partitioning to spread a skewed game evenly.
        ``table.rewrite(table.read())`` also compacts the small files left by repeated inserts.
        """
        spec = self.spec
        rows = conform_to_schema(rows, spec.columns)
        clustered_df = rows.repartitionByRange(
            *dict.fromkeys((*spec.partition_by, *spec.sort_by, *spec.key))
        )
        change, expected_checksum = run_concurrently(
            self.spark,
            lambda: self._stage(clustered_df, WHOLE_TABLE),
            lambda: _compute_checksum(rows),
        )
        if _compute_checksum(change.accepted()) != expected_checksum:
            raise AuditError(
                f"the rows staged in {change.folder.path} differ from those given"
            )
        change.publish()

    def _stage_absent(
        self,
        rows: DataFrame,
        existing_df: DataFrame,
        existing_filter: Column | None,
        choose: RowSelector,
        replaces: Sequence[Partition],
    ) -> StagedChange:
        """Stage rows with new keys. A union and window reuse the write shuffle, whereas an anti join would add one."""
        spec = self.spec
        if not self.location.has_data():
            return self.stage_overwrite(choose(rows), replaces)
        conflict_candidates_df = (
            existing_df
            if existing_filter is None
            else existing_df.filter(existing_filter)
        ).filter(all_not_null(spec.required))
        rows = conform_to_schema(rows, {**dict(rows.dtypes), **spec.columns})
        combined_df = union_by_name(
            rows,
            conflict_candidates_df.select(*spec.key, F.lit(True).alias("is_taken")),
        )
        key_exists = F.max("is_taken").over(
            Window.partitionBy(*hash_prefixed_key(spec.key))
        )
        new_rows_df = (
            self.in_key_ranges(combined_df)
            .withColumn("is_taken", key_exists)
            .filter("is_taken IS NULL")
        )
        return self.stage_as_split(choose(new_rows_df.drop("is_taken")), replaces)

    def _stage(self, rows: DataFrame, replaces: Sequence[Partition]) -> StagedChange:
        spec = self.spec
        staging_dir = self.publisher.new_change()
        partition_cols = ("has_key", *spec.partition_by)
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in spec.bloom_filters
        }
        (
            rows.withColumn("has_key", all_not_null(spec.required))
            .sortWithinPartitions(*partition_cols, *spec.sort_by)
            .write.partitionBy(*partition_cols)
            .options(**bloom_filter_options)
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .parquet((staging_dir / "rows").path)
        )
        return StagedChange(self, staging_dir, tuple(replaces))


@dataclass(frozen=True)
class StagedChange:
    """Staged files ready to publish to a table. Rows missing a key value stay quarantined in ``folder``."""

    table: KeyedTable
    folder: Location
    replaces: tuple[Partition, ...]

    def accepted(self) -> DataFrame:
        return _read(self.folder / ACCEPTED_DIR, self.table.spec)

    def set_aside(self) -> DataFrame:
        spec = self.table.spec
        return _read(self.folder / QUARANTINE_DIR, spec).union(
            _read(self.folder / INCOMPLETE_ROWS_DIR, spec)
        )

    def put_aside(self, rows: DataFrame) -> None:
        """Quarantine rows that were rejected upstream for missing a required value."""
        conform_to_schema(rows, self.table.spec.columns).write.parquet(
            (self.folder / INCOMPLETE_ROWS_DIR).path
        )

    def count(self) -> AuditResult:
        return AuditResult(self.accepted().count(), self._count_set_aside())

    def audit(self) -> AuditResult:
        """Count the staged rows, raising ``AuditError`` on duplicate keys."""
        spec = self.table.spec
        # Distinct hashes prove the keys are unique with far less shuffle. Compare full keys only on a collision.
        distinct_hash_count = F.count_distinct(F.xxhash64(*spec.key), F.hash(*spec.key))
        row_count, key_count = (
            self.accepted().agg(F.count("*"), distinct_hash_count).first()
        )
        if row_count != key_count:
            key_count = self.accepted().select(*spec.key).distinct().count()
        if row_count != key_count:
            raise AuditError(
                f"{row_count - key_count} rows staged in {self.folder.path} repeat a key of {spec.name}"
            )
        return AuditResult(row_count, self._count_set_aside())

    def publish(self, name: str | None = None) -> None:
        """Make the change visible to readers. Its ``name`` can later be looked up with ``has_published``."""
        partition_paths = [
            _partition_path(self.table.spec, partition) for partition in self.replaces
        ]
        self.table.publisher.publish(self.folder, ACCEPTED_DIR, partition_paths, name)

    def _count_set_aside(self) -> int:
        return (
            self.set_aside().count()
            if any(
                (self.folder / subdir).exists()
                for subdir in (QUARANTINE_DIR, INCOMPLETE_ROWS_DIR)
            )
            else 0
        )


def _partition_path(spec: TableSpec, partition: Partition) -> str:
    column_values = zip(spec.partition_by, partition)
    return "/".join(
        f"{column}={NULL_PARTITION_VALUE if value is None else value}"
        for column, value in column_values
    )


def _read(
    location: Location, spec: TableSpec, partitions: Sequence[Partition] = WHOLE_TABLE
) -> DataFrame:
    """Read ``partitions`` by path to avoid listing files in the rest of the table."""
    partition_dirs = (
        location / _partition_path(spec, partition) for partition in partitions
    )
    paths = [
        partition_dir.path for partition_dir in partition_dirs if partition_dir.exists()
    ]
    if not paths or not location.has_data():
        return empty_frame(location.spark, spec.columns)
    df = (
        location.spark.read.schema(ddl(spec.columns))
        .option("basePath", location.path)
        .parquet(*paths)
    )
    return df.selectExpr(*(f"`{name}`" for name in spec.columns))


def _compute_checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    return tuple(
        rows.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(28, 0)))").first()
    )
