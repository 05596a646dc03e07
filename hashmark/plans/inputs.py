"""Shared inputs and default load settings for the named jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hashmark.reports.prop_lines import closing_props
from hashmark.reports.prop_results import settle_props
from hashmark.schemas import TableSpec
from hashmark.settings import LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.sources.snapshot import Snapshot
from hashmark.storage import Location, scratch_folder
from hashmark.transforms.batches import Batches
from hashmark.transforms.games import latest_games
from hashmark.warehouse.catalog import Warehouse, restore_table
from hashmark.warehouse.table import KeyedTable

DEFAULT_RUN = LoadSettings(
    seasons=(2015, 2016, 2017), run_time=datetime(2017, 12, 20, tzinfo=timezone.utc)
)


def batches(spark: SparkSession, data_dir: str, settings: LoadSettings) -> Batches:
    return Batches(Feeds(spark, data_dir), settings)


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scheduled game across all seasons."""
    return latest_games(Feeds(spark, data_dir).schedule)


def build_settled_props(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return settle_props(
        closing_props(snapshot.props, games(spark, data_dir)), snapshot.facts
    )


def resolve_output_folder(spark: SparkSession, folder: str | None) -> Location:
    """Return the job's output location: ``folder`` if given, otherwise a scratch folder."""
    return Location(spark, folder) if folder else scratch_folder(spark, "output")


def empty_table(spark: SparkSession, spec: TableSpec) -> KeyedTable:
    return KeyedTable(scratch_folder(spark, "tables"), spec)


def copy_table_to_scratch(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> KeyedTable:
    """Return a scratch copy of a stored table. Columns missing from the source are read as null."""
    root = scratch_folder(spark, "tables")
    restore_table(Snapshot(spark, data_dir), root, spec)
    return KeyedTable(root, spec)


@contextmanager
def copied_warehouse(snapshot: Snapshot) -> Iterator[Warehouse]:
    """Yield an unmigrated scratch copy of the warehouse. On exit, drop its catalog entries but keep its files."""
    spark = snapshot.spark
    root = scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, root.path, namespace=root.name.replace("-", "_"))
    try:
        warehouse.restore(snapshot)
        yield warehouse
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {warehouse.namespace} CASCADE")
