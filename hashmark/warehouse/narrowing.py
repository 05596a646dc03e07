"""Downcast measures to 32-bit floats when the precision loss is within tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.storage import materialize

TOLERANCE = 0.0005


def compute_downcast_errors(
    df: DataFrame, measures: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row of downcast error metrics per measure, computed in a single pass over ``df``."""

    def build_summary_expr(name: str) -> str:
        value = f"nanvl({name}, NULL)"
        error = f"IF({value} <> CAST({value} AS float), abs({value} - CAST({value} AS float)), NULL)"
        return (
            f"struct('{name}' AS measure, count({value}) AS value_count, "
            f"count({error}) AS changed_count, coalesce(max({error}), 0) AS max_error)"
        )

    summaries = df.selectExpr(
        f"array({', '.join(map(build_summary_expr, measures))}) AS summaries"
    )
    return summaries.select(F.inline("summaries")).withColumn(
        "narrowed", F.col("max_error") <= tolerance
    )


def write_downcast(
    df: DataFrame, measures: Sequence[str], path: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Write ``df`` to a new folder, downcasting the measures within ``tolerance``, and return the error metrics."""
    errors = materialize(
        compute_downcast_errors(df, measures, tolerance), "narrowing-errors"
    )
    safe_measures = [row.measure for row in errors.filter("narrowed").collect()]
    df.withColumns(
        {name: F.col(name).cast("float") for name in safe_measures}
    ).write.parquet(path)
    return errors
