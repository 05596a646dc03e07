"""Shared operator utilities for reading tables, running Arrow UDFs and joining results to documents."""

import uuid
from collections.abc import Callable, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hashmark.session import apply_session_defaults
from hashmark.storage import Location

# Spark's default 64 MB limit suits narrow rows. Text UDFs need many times the batch size in working memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
REPARTITION_BYTES_RANGE = range(512 << 10, 256 << 20)
BROADCAST_ROWS = 500_000


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and a small Arrow batch size without overriding user settings."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return apply_session_defaults(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a medium-sized table with few files across all cores, since Parquet row groups are not splittable."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        2 * len(files) <= cores
        and sum(Location(spark, unquote(file)).size() for file in files)
        in REPARTITION_BYTES_RANGE
    ):
        return df.repartition(cores)
    return df


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``BROADCAST_ROWS`` rows.

    Expects a materialized DataFrame with only a few numeric columns.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def text_key() -> Column:
    """Return a hash of ``text`` to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key_columns() -> dict[str, Column]:
    """Return the key expressions used to join results back to their source rows."""
    return {"doc_id": F.col("doc_id").cast("long"), "text_key": text_key()}


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF.

    The UDF is marked nondeterministic only to prevent Spark from re-evaluating it for a filter.
    """
    udf = F.arrow_udf(
        lambda *arrays: func(*arrays).cast(return_type), from_arrow_type(return_type)
    )
    return udf.asNondeterministic()(*columns)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into top-level columns, replacing existing columns with the same names."""
    configure_session(df.sparkSession)
    temp_name = temp_column_name("fields")
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def left_join_lookup(
    df: DataFrame, table: DataFrame, key: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``table`` onto ``df``, with nulls for unmatched rows.

    ``key`` maps lookup columns to expressions over ``df``. The join is null-safe and expects
    at most one row per key in ``table``.
    """
    temp_name = temp_column_name("match")
    lookup_struct = F.col(temp_name)
    join_conditions = [
        expression.eqNullSafe(lookup_struct[column])
        for column, expression in key.items()
    ]
    joined_df = df.join(
        table.select(F.struct(*table.columns).alias(temp_name)), join_conditions, "left"
    )
    return joined_df.withColumns(
        {column: lookup_struct[column] for column in table.columns if column not in key}
    ).drop(temp_name)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in the open interval (0, 1) that is stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)
