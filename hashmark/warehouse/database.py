"""JDBC connections and schema migration for keyed tables in a relational database."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from hashmark.schemas import TableSpec
from hashmark.session import is_local
from hashmark.storage import scratch_folder

DATABASE_URL = "spark.hashmark.database.url"

# Maps Spark types to database types. The "key" entry is for string key columns.
POSTGRESQL_TYPES = {
    "key": "text",
    "string": "text",
    "smallint": "smallint",
    "int": "integer",
    "double": "double precision",
    "boolean": "boolean",
    "timestamp": "timestamptz",
    "timestamp_ntz": "timestamp",
}
# Spark binds null strings as CLOB on Derby, which varchar columns reject.
DERBY_TYPES = {
    **POSTGRESQL_TYPES,
    "key": "varchar(32672)",
    "string": "clob",
    "timestamp": "timestamp",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``schema`` defaults to the connecting user's default schema.

    ``connections`` is the maximum number of concurrent connections Spark opens per table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    schema: str | None = None

    def __post_init__(self) -> None:
        if self.schema is not None and not re.fullmatch(
            r"[A-Za-z][A-Za-z0-9_]*", self.schema
        ):
            raise ValueError(
                f"a schema name may hold only letters, digits and underscores, not {self.schema!r}"
            )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def column_types(self) -> Mapping[str, str]:
        return DERBY_TYPES if self.is_derby else POSTGRESQL_TYPES

    def name_of(self, spec: TableSpec) -> str:
        return f"{self.schema}.{spec.name}" if self.schema else spec.name

    def padded_keys(self, spec: TableSpec) -> list[str]:
        """Return the key columns that also need a length comparison, because Derby ignores trailing spaces."""
        return [
            column
            for column in spec.required
            if self.is_derby and spec.columns[column] == "string"
        ]


def configured_database(spark: SparkSession, schema: str | None = None) -> Database:
    """Return the database configured in ``spark.hashmark.database.url``.

    If unset, a local session falls back to a new embedded Derby database, visible only to this process.
    """
    url = spark.conf.get(DATABASE_URL, None)
    if url:
        return Database(url, schema=schema)
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_URL} to a database that all executors can reach"
        )
    folder = scratch_folder(spark, "database")
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        f"jdbc:derby:{(folder / 'derby').path.removeprefix('file:')};create=true",
        schema=schema,
    )


def migrate_table(spark: SparkSession, spec: TableSpec, database: Database) -> None:
    """Create the schema and keyed table if they don't exist, and add any missing columns to an existing table."""
    with _connect(spark, database) as connection:
        metadata = connection.getMetaData()
        normalize_case = (
            str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
        )
        schema = (
            normalize_case(database.schema)
            if database.schema
            else connection.getSchema()
        )
        table = normalize_case(spec.name)
        has_schema = not database.schema or (schema,) in _fetch_rows(
            metadata.getSchemas(), "TABLE_SCHEM"
        )
        column_metadata = _fetch_rows(
            metadata.getColumns(None, schema, table, None),
            "TABLE_SCHEM",
            "TABLE_NAME",
            "COLUMN_NAME",
        )
        existing_columns = {
            column
            for *table_identifier, column in column_metadata
            if table_identifier == [schema, table]
        }

    qualified_name = database.name_of(spec)
    statements = [] if has_schema else [f"CREATE SCHEMA {database.schema}"]
    if existing_columns:
        missing_columns = (
            column for column in spec.columns if column not in existing_columns
        )
        statements += (
            f"ALTER TABLE {qualified_name} ADD COLUMN {_column_definition(column, spec, database)}"
            for column in missing_columns
        )
    else:
        statements.append(
            f"CREATE TABLE {qualified_name} ({', '.join(_table_elements(spec, database))})"
        )
    execute_in_transaction(spark, database, *statements)


def execute_in_transaction(
    spark: SparkSession, database: Database, *statements: str
) -> list[int]:
    """Execute the statements atomically and return the number of rows affected by each."""
    with _connect(spark, database) as connection, closing(
        connection.createStatement()
    ) as jdbc_statement:
        connection.setAutoCommit(False)
        try:
            update_counts = [
                jdbc_statement.executeUpdate(statement) for statement in statements
            ]
        except Py4JJavaError:
            connection.rollback()
            raise
        connection.commit()
        return update_counts


def _column_definition(column: str, spec: TableSpec, database: Database) -> str:
    is_string_key = column in spec.required and spec.columns[column] == "string"
    return f'"{column}" {database.column_types["key" if is_string_key else spec.columns[column]]}'


def _table_elements(spec: TableSpec, database: Database) -> Iterator[str]:
    for column in spec.columns:
        yield _column_definition(column, spec, database) + (
            " NOT NULL" if column in spec.required else ""
        )
    padded_keys = database.padded_keys(spec)
    for column in padded_keys:
        yield f'"{column}_length" integer NOT NULL GENERATED ALWAYS AS (length("{column}"))'
    key = ", ".join(
        f'"{column}"'
        for column in (*spec.key, *(f"{column}_length" for column in padded_keys))
    )
    yield f"{'UNIQUE' if spec.nullable_key else 'PRIMARY KEY'} ({key})"


def _fetch_rows(result_set, *columns: str) -> set[tuple[str, ...]]:
    with closing(result_set):
        return {
            tuple(result_set.getString(column) for column in columns)
            for _ in iter(result_set.next, False)
        }


@contextmanager
def _connect(spark: SparkSession, database: Database) -> Iterator:
    """Open a raw JDBC connection, since Spark's writer cannot declare keys or update rows."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        yield connection
