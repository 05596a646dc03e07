"""Read-only access to the current state of the stored tables."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from hashmark.operators.conform import conform_to_schema
from hashmark.schemas import FACTS, LINES, PLAYERS, PROPS, TableSpec, ddl
from hashmark.session import apply_session_defaults, scale_shuffle_partitions
from hashmark.storage import Location

WAREHOUSE_FOLDER = "warehouse"
FILE_NAMES = {
    FACTS.name: "stored_facts",
    LINES.name: "stored_lines",
    PROPS.name: "stored_props",
    PLAYERS.name: "stored_players",
}


class Snapshot:
    """The facts, lines, props and players tables written by previous loads.

    Tables are read from ``<root>/warehouse`` if it contains data, otherwise from standalone copies
    at ``<root>/stored_*.parquet``. The properties conform each table to the current schema, using
    null for NaN values and for columns missing from older files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_session_defaults(spark)
        self._root = Location(spark, root)
        self._has_warehouse = (self._root / WAREHOUSE_FOLDER).has_data()

    @property
    def facts(self) -> DataFrame:
        return self._current(FACTS)

    @property
    def lines(self) -> DataFrame:
        return self._current(LINES)

    @property
    def props(self) -> DataFrame:
        return self._current(PROPS)

    @property
    def players(self) -> DataFrame:
        return self._current(PLAYERS)

    def as_stored(self, spec: TableSpec) -> DataFrame:
        """Read a table with the merged schema of its files: known columns in spec order, then any extras."""
        if not Location(self.spark, self._path(spec)).has_data():
            return self._current(spec)
        df = self._read(self.spark.read.option("mergeSchema", True), spec)
        df = df.withColumns(
            {name: df[name].cast(spec.columns[name]) for name in spec.partition_by}
        )
        return df.select(
            *(
                f"`{name}`"
                for name in {**spec.columns, **dict(df.dtypes)}
                if name in df.columns
            )
        )

    def _current(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(
            self._read(self.spark.read.schema(ddl(spec.columns)), spec), spec.columns
        )

    def _read(self, reader: DataFrameReader, spec: TableSpec) -> DataFrame:
        df = reader.parquet(self._path(spec))
        scale_shuffle_partitions(
            self.spark, Location(self.spark, self._path(spec)).size()
        )
        return df

    def _path(self, spec: TableSpec) -> str:
        if self._has_warehouse:
            return (self._root / WAREHOUSE_FOLDER / spec.name).path
        return (self._root / f"{FILE_NAMES[spec.name]}.parquet").path
