"""Schema enforcement and multi-column predicates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.schemas import Columns


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast ``columns`` in order. Missing columns, NaN and values that fail to cast become null."""
    source_types = dict(df.dtypes)

    def build_cast_expr(name: str, data_type: str) -> str:
        expr = f"`{name}`" if name in source_types else "NULL"
        if source_types.get(name) != data_type:
            expr = f"try_cast({expr} AS {data_type})"
        return f"nanvl({expr}, NULL)" if data_type == "double" else expr

    return df.selectExpr(
        *(
            f"{build_cast_expr(name, data_type)} AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return an empty DataFrame that lets the optimiser prune the joins and unions that use it."""
    return conform_to_schema(spark.sql("SELECT NULL AS nothing LIMIT 0"), columns)


def all_not_null(names: Iterable[str]) -> Column:
    """True where none of the named columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def matches_any_prefix(
    names: Sequence[str], prefixes: Iterable[Sequence[int | None]]
) -> Column:
    """True where the integer columns ``names`` begin with one of ``prefixes``, using null-safe equality."""

    def build_predicate(prefix: Sequence[int | None]) -> str:
        conditions = [
            f"{name} <=> {'NULL' if value is None else int(value)}"
            for name, value in zip(names, prefix)
        ]
        return " AND ".join(conditions) or "true"

    return F.expr(" OR ".join(map(build_predicate, prefixes)) or "false")
