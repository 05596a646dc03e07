"""Distributed ranking within large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.keyed import lookup_join


def with_rank(
    df: DataFrame, group_cols: Sequence[str], score: Column, bucket_width: float = 1.0
) -> DataFrame:
    """Add the rank as ``place``: 1 plus the number of rows in the group with a higher score.

    ``rank()`` would sort the whole group in one task. Instead, this counts rows per score, ranks
    scores within buckets of ``bucket_width``, and offsets each bucket by the row count of higher ones.
    """
    scored = df.withColumn("score", score)
    score_counts = (
        scored.groupBy(*group_cols, "score")
        .agg(F.count("*").alias("tied"))
        .withColumn("band", F.floor(F.col("score") / bucket_width))
    )
    bucket_counts = score_counts.groupBy(*group_cols, "band").agg(
        F.sum("tied").alias("members")
    )

    def sum_preceding(
        count_col: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        ) - F.col(count_col)

    ranks = (
        score_counts.withColumn(
            "ahead_in_band", sum_preceding("tied", [*group_cols, "band"], "score")
        )
        .join(
            bucket_counts.withColumn(
                "ahead_of_band", sum_preceding("members", group_cols, "band")
            ),
            [*group_cols, "band"],
        )
        .selectExpr(
            *group_cols,
            "score",
            "CAST(1 + ahead_in_band + ahead_of_band AS int) AS place"
        )
    )
    return lookup_join(scored, ranks, [*group_cols, "score"]).select(
        *df.columns, "place"
    )
