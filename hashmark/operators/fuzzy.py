"""An exact edit-distance join (the Pass-Join filter of Li, Deng, Wang and Feng, VLDB 2012)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.keyed import lookup_join, union_by_name

BRUTE_FORCE_MAX_TARGETS = 256


def edit_distance_pairs(
    texts: DataFrame,
    targets: DataFrame,
    blocking_key: Sequence[str],
    max_distance: int,
    small_block_limit: int = BRUTE_FORCE_MAX_TARGETS,
) -> DataFrame:
    """Return the ``text`` and ``target`` pairs in each block within ``max_distance`` edits, with their ``distance``.

    A block is the set of rows sharing a ``blocking_key``. Each target is split into
    ``max_distance + 1`` segments, so at least one appears unchanged, at a nearby offset, in any match.
    Joining on segments finds all matches without a cross join within the block, and the number of
    rows generated per text doesn't depend on its length.

    For blocks with up to ``small_block_limit`` targets, the segments are collected into one row so
    that texts are exploded after the shuffle. Larger blocks are joined on individual segments.
    """
    num_segments = max_distance + 1
    start_sql = f"CAST(piece * size DIV {num_segments} AS int)"
    length_sql = f"CAST((piece + 1) * size DIV {num_segments} AS int) - {start_sql}"

    def explode_segments(df: DataFrame) -> DataFrame:
        segments = df.selectExpr(
            "*",
            "length(target) AS size",
            f"explode(sequence(0, {max_distance})) AS piece",
        )
        return segments.withColumn(
            "mark",
            F.expr(
                f"xxhash64(size, piece, substring(target, {start_sql} + 1, {length_sql}))"
            ),
        )

    # At least one unchanged segment has at most `segment_idx` edits before it and the remaining edits after it.
    alignments_sql = ", ".join(
        f"named_struct('growth', {length_diff}, 'piece', {segment_idx}, 'shift', {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_idx in range(num_segments)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_distance - segment_idx
    )

    def explode_probes(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"inline(array({alignments_sql}))")
            .withColumn("size", F.expr("length(text) - growth"))
            .filter(f"size >= 0 AND {start_sql} + shift >= 0")
            .withColumn(
                "mark",
                F.expr(
                    f"xxhash64(size, piece, substring(text, {start_sql} + shift + 1, {length_sql}))"
                ),
            )
        )

    texts = texts.select(*blocking_key, "text").distinct()
    targets = targets.select(*blocking_key, "target").distinct()
    large_blocks = (
        targets.groupBy(*blocking_key)
        .count()
        .filter(F.col("count") > small_block_limit)
    )
    small_block_segments = (
        explode_segments(
            lookup_join(targets, large_blocks, blocking_key, "left_anti").repartition(
                *blocking_key
            )
        )
        .groupBy(*blocking_key)
        .agg(F.collect_list(F.struct("mark", "target")).alias("pieces"))
        .select(
            *blocking_key,
            F.col("pieces.mark").alias("marks"),
            F.col("pieces.target").alias("owners"),
        )
    )
    small_block_candidates = (
        explode_probes(texts.join(small_block_segments, list(blocking_key)))
        .filter("array_contains(marks, mark)")
        .selectExpr("*", "posexplode(marks) AS (place, offered_mark)")
        .filter("offered_mark = mark")
        .selectExpr(*blocking_key, "text", "owners[place] AS target")
    )
    large_block_candidates = explode_probes(
        lookup_join(texts, large_blocks, blocking_key, "left_semi")
    ).join(
        explode_segments(lookup_join(targets, large_blocks, blocking_key, "left_semi")),
        [*blocking_key, "mark"],
    )
    return (
        union_by_name(
            small_block_candidates,
            large_block_candidates.select(*blocking_key, "text", "target"),
        )
        .withColumn("distance", F.levenshtein("text", "target", max_distance))
        .filter("distance >= 0")
        .distinct()
    )
