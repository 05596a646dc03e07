"""Skew-aware previous-value lookups and as-of joins.

A window processes all rows of a key in one task, which works for a typical game but not for a hot
key such as a final. Hot keys are range-partitioned into slices on their ordering column. Each slice
gets a seed row with the last values from earlier slices, so slices can be scanned independently.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.keyed import hash_prefixed_key, union_by_name

HOT_KEY_ROW_THRESHOLD = 20_000
KEY_BUCKETS = 2**16
FEWEST_SLICES, MOST_SLICES = 64, 10_000


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """For each of ``values``, add its last non-null value from preceding rows with the same key.

    ``order`` columns must be non-null, and only rows without values may tie. The first must be
    numeric, as it is used to slice keys with more than about ``hot_key_threshold`` rows. ``df`` is
    evaluated eagerly to detect those keys, so it should be cheap to compute.
    """
    with_values = df.withColumns(dict(values))
    sliced = _slice_hot_keys(with_values, key, order[0], hot_key_threshold)
    if sliced is None:
        return _with_last_non_null(with_values, key, order, values)

    sort_key = F.struct(*order)
    slice_last_values = (
        sliced.where("is_hot")
        .groupBy(*key, "slice")
        .agg(
            *(
                F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
                for name in values
            )
        )
    )
    seed_rows = _with_last_non_null(slice_last_values, key, ["slice"], values)

    # Seed rows have null ordering columns, so they sort first in their slice.
    filled = _with_last_non_null(
        union_by_name(sliced, seed_rows), [*key, "slice"], order, values
    )
    return filled.where(F.isnotnull(order[0])).select(*df.columns, *values)


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time_col: str,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join each probe row to the latest history row at or before it, with nulls if there is none.

    Both inputs need ``key`` and the numeric ``time_col``, which together must be unique in ``history``.
    The inputs are unioned and scanned once, which avoids joining each probe to its key's full history.
    """
    payload_cols = [name for name in history.columns if name not in (*key, time_col)]
    combined = union_by_name(
        probes.withColumn("is_probe", F.lit(True)),
        history.select(
            *key,
            time_col,
            F.lit(False).alias("is_probe"),
            F.struct(*payload_cols).alias("entry"),
        ),
    )
    matched = with_previous(
        combined,
        key,
        [time_col, "is_probe"],
        {"match": F.col("entry")},
        hot_key_threshold,
    )
    return matched.where("is_probe").select(*probes.columns, "match.*")


def detect_hot_keys(
    df: DataFrame, key: Sequence[str], hot_key_threshold: int
) -> tuple[Column, int]:
    """Return a predicate for keys with more than about ``hot_key_threshold`` rows, and the matching row count.

    Counting by hash bucket instead of by key bounds the data shuffled and collected. A hash
    collision may flag a normal key as hot, but the predicate then matches all of its rows.
    """
    bucket_expr = (
        f"pmod(xxhash64({', '.join(f'`{name}`' for name in key)}), {KEY_BUCKETS})"
    )
    bucket_counts = (
        df.groupBy(F.expr(bucket_expr).alias("bucket")).count().toArrow().to_pandas()
    )
    hot_buckets = bucket_counts[
        bucket_counts["count"]
        > hot_key_threshold + 2 * bucket_counts["count"].sum() / KEY_BUCKETS
    ]
    if hot_buckets.empty:
        return F.lit(False), 0
    return F.expr(
        f"{bucket_expr} IN ({', '.join(map(str, hot_buckets['bucket']))})"
    ), int(hot_buckets["count"].sum())


def _slice_hot_keys(
    df: DataFrame, key: Sequence[str], order_col: str, hot_key_threshold: int
) -> DataFrame | None:
    """Add ``is_hot`` and, for hot keys, the ``slice``. Return None if no key is hot.

    Slice boundaries are quantiles, so a burst of quotes is split as evenly as a long history. The
    boundaries don't affect the result.
    """
    is_hot, hot_row_count = detect_hot_keys(df, key, hot_key_threshold)
    if not hot_row_count:
        return None

    flagged = df.withColumns(
        {"is_hot": is_hot, "hot_at": F.when(is_hot, F.col(order_col).cast("double"))}
    )
    num_slices = min(
        max(hot_row_count // max(hot_key_threshold, 1), FEWEST_SLICES), MOST_SLICES
    )
    quantiles = flagged.approxQuantile(
        "hot_at", [i / num_slices for i in range(1, num_slices)], 0.5 / num_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(splits=splits, inputCol="hot_at", outputCol="slice").transform(
        flagged
    )


def _with_last_non_null(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*hash_prefixed_key(key))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(preceding_window) for name in values}
    )
