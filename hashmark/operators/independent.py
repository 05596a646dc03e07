"""Parallel execution of many independent, mostly small subproblems."""

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.operators.keyed import lookup_join
from hashmark.storage import materialize

MAX_ROWS_PER_TASK = 1_000_000


def solve_by_component(
    df: DataFrame,
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
    max_task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Solve a problem whose rows interact only within their ``component``.

    An iterative method costs one shuffle per iteration when distributed, but only one in total if
    each component fits in a task. Components of up to ``max_task_rows`` rows are therefore hashed into
    buckets for ``local_solver``, and only larger ones use ``distributed_solver``. Both must solve the
    same equations to the same tolerance.

    ``local_solver`` receives and returns strings as dictionary-encoded integers, because pandas
    would treat strings that differ only after a NUL character as equal.
    """
    df = materialize(df, "components")
    component_sizes = df.groupBy("component").count()
    is_large = F.col("count") > max_task_rows
    total_rows, num_large_components = component_sizes.agg(
        F.sum("count"), F.count_if(is_large)
    ).first()
    num_buckets = max(
        df.sparkSession.sparkContext.defaultParallelism,
        (total_rows or 0) // max(max_task_rows, 1),
    )
    solve = _wrap_with_dictionary_encoding(
        local_solver, to_arrow_schema(StructType.fromDDL(schema))
    )

    def solve_in_buckets(small_df: DataFrame) -> DataFrame:
        return small_df.groupBy(
            F.pmod(F.xxhash64("component"), F.lit(num_buckets))
        ).applyInArrow(solve, schema)

    if not num_large_components:
        return solve_in_buckets(df)
    large_components = component_sizes.where(is_large)
    large_results = distributed_solver(
        materialize(
            lookup_join(df, large_components, ["component"], "left_semi"),
            "large-components",
        )
    )
    return solve_in_buckets(
        lookup_join(df, large_components, ["component"], "left_anti")
    ).unionByName(large_results)


def _wrap_with_dictionary_encoding(
    local_solver: Callable[[pd.DataFrame], pd.DataFrame], output_schema: pa.Schema
) -> Callable[[pa.Table], pa.Table]:
    def solve(table: pa.Table) -> pa.Table:
        columns = dict(zip(table.column_names, table.columns))
        string_columns = {
            name: column.combine_chunks()
            for name, column in columns.items()
            if pa.types.is_string(column.type)
        }
        dictionary = pa.concat_arrays(string_columns.values()).unique()
        encoded = {
            name: pc.index_in(column, dictionary)
            for name, column in string_columns.items()
        }
        result = local_solver(pa.table(columns | encoded).to_pandas())
        decoded = {
            name: dictionary.take(result[name].to_numpy())
            for name in string_columns
            if name in result
        }
        return (
            pa.table(dict(result) | decoded)
            .select(output_schema.names)
            .cast(output_schema)
        )

    return solve
