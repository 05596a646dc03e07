"""Key-based deduplication, joins and merges.

Deduplication uses aggregation, so each task reduces its rows for a hot key to a single row
before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BUCKETS = 2**22


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    *order_by: Column | str,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each key. See ``hash_prefixed_key`` for ``together``."""
    return _select_one_per_key(df, key, order_by, F.min_by, together)


def last_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the largest ``order_by`` for each key."""
    return _select_one_per_key(df, key, order_by, F.max_by)


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
    together: Sequence[str] = (),
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in key))
    ordering = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    grouped = df.groupBy(*hash_prefixed_key(key, together))
    return grouped.agg(agg_func(values, ordering).alias("chosen")).select(
        *key, "chosen.*"
    )


def hash_prefixed_key(
    key: Sequence[str], together: Sequence[str] = ()
) -> list[Column | str]:
    """Prefix the key with its hash to speed up sorting without changing the grouping.

    Spark's sort compares an eight-byte prefix cheaply, but game and player IDs share common prefixes.
    If ``together`` is given, only those key columns are hashed. Rows that match on them stay adjacent,
    which improves compression in a later shuffle.
    """
    return [F.xxhash64(*(together or key)), *key]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Spark broadcasts a small lookup table automatically. Otherwise it splits hot keys across tasks,
    but only if both inputs come directly from a shuffle. A table just aggregated by the join key
    would reuse its partitioning instead, so the key is wrapped in a no-op expression to force a shuffle.
    """
    return df.join(
        lookup_df.withColumns(
            {name: F.expr(f"greatest({name}, {name})") for name in key}
        ),
        list(key),
        how,
    )


def anti_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], nullable: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality for the ``nullable`` columns."""
    other_keys = other.selectExpr(*(f"{name} AS taken_{name}" for name in key))
    join_condition = " AND ".join(
        f"{name} {'<=>' if name in nullable else '='} taken_{name}" for name in key
    )
    return df.join(other_keys, F.expr(join_condition), "left_anti")


def prefilter_by_key_hash(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``other``, plus possible false positives, without shuffling ``df``.

    Only the keys' hash buckets are broadcast, which caps the broadcast at ``FILTER_BUCKETS`` rows.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(FILTER_BUCKETS))
    other_buckets = other.select(bucket.alias("filled_bucket")).distinct()
    return df.join(
        F.broadcast(other_buckets), bucket == F.col("filled_bucket"), "left_semi"
    )


def merge_by_key(key: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Return one row per key, taking the entire row from the last DataFrame that contains the key."""
    combined = union_by_name(
        *(df.withColumn("layer", F.lit(priority)) for priority, df in enumerate(dfs))
    )
    return last_per_key(combined, key, "layer").drop("layer")


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
