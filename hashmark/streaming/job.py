"""Base classes and helpers for streaming jobs: file sources, checkpoints and exactly-once micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hashmark.operators.keyed import union_by_name
from hashmark.schemas import TableSpec
from hashmark.sources.parquet_layouts import LayoutWatch
from hashmark.storage import Location
from hashmark.warehouse.table import KeyedTable, Partition, StagedChange

# Spark skips files this much older than the newest one. The 7-day default would drop backfilled files.
MAX_FILE_AGE = "365000d"


def read_file_stream(source_dir: Location, schema: StructType | str) -> DataFrame:
    """Stream Parquet files recursively from ``source_dir``, regardless of file age.

    Each micro-batch reads all available files. A size limit would split a delivery by file
    modification time and process its rows out of order.
    """
    reader = source_dir.spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(source_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class StreamingJob(ABC):
    """Maintains the table defined by ``spec``, storing both the table and its checkpoint under ``root``.

    The checkpoint and tables must stay in sync: to reprocess from scratch, use a new root.
    """

    spec: TableSpec

    def __init__(self, root: Location):
        self.root = root
        self.table = KeyedTable(root, self.spec)

    @abstractmethod
    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark may replay the last batch after a restart."""

    def writer(
        self, *streams: DataFrame, watches: Sequence[LayoutWatch] = ()
    ) -> DataStreamWriter:
        """Build a writer for the union of ``streams``. The caller sets the trigger and calls ``start()``.

        If a monitor in ``watches`` detects schema drift, the stream fails before loading the batch. It
        can resume from that batch once the offending file has been rewritten in place.
        """

        def validate_and_load(batch_df: DataFrame, batch_id: int) -> None:
            for monitor in watches:
                monitor.check()
            self.load_batch(batch_df, batch_id)

        self.table.publisher.recover()
        checkpoint = self.root / "_checkpoints" / self.spec.name
        return (
            union_by_name(*streams)
            .writeStream.option("checkpointLocation", checkpoint.path)
            .foreachBatch(validate_and_load)
        )

    def catch_up(
        self, *streams: DataFrame, watches: Sequence[LayoutWatch] = ()
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.writer(*streams, watches=watches).trigger(
            availableNow=True
        ).start().awaitTermination()


class SummaryJob(StreamingJob):
    """A job that incrementally merges each batch's partial aggregates into its table."""

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch as partial aggregates in the table's columns. A key must never change partition."""

    @abstractmethod
    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge existing and incoming aggregates into one row per key."""

    def stage_combined(
        self, summaries_df: DataFrame, partitions: Sequence[Partition]
    ) -> StagedChange:
        """Merge existing and incoming aggregates and stage the result as an overwrite of ``partitions``."""
        return self.table.stage_overwrite(self.combine(summaries_df), partitions)

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def stage_change() -> StagedChange:
            with cached(self.summarise(batch_df)) as incoming_df:
                partitions = self.table.partitions_of(incoming_df)
                return self.stage_combined(
                    union_by_name(self.table.read(partitions), incoming_df), partitions
                )

        publish_once(self.table, batch_id, stage_change)


def publish_once(
    table: KeyedTable, batch_id: int, stage_change: Callable[[], StagedChange]
) -> None:
    """Stage and publish a micro-batch's change, skipping batches that were already published."""
    commit_name = f"batch-{batch_id}"
    table.publisher.recover()
    if not table.publisher.has_published(commit_name):
        stage_change().publish(commit_name)
