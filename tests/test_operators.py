"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashmark.operators.components import connected_components
from hashmark.operators.fuzzy import edit_distance_pairs
from hashmark.operators.keyed import (
    first_per_key,
    last_per_key,
    merge_by_key,
    anti_join,
)
from hashmark.operators.neighbours import nearest_neighbours, salt_cells
from hashmark.operators.ranking import with_rank
from hashmark.operators.sequences import as_of_join, with_previous
from tests.builders import configured, make_df, values

# Thresholds at which no keys, only the largest key, and all keys are treated as hot.
HOT_KEY_THRESHOLDS = [10_000, 100, 0]


def random_histories(seed: int) -> list[tuple[str, int, int | None]]:
    rng = random.Random(seed)
    rows_per_key = {"final": 400, "usual": 20, "single": 1}
    return [
        (key, ts, ts if rng.random() < 0.2 else None)
        for key, row_count in rows_per_key.items()
        for ts in sorted(rng.sample(range(-500, 500), row_count))
    ]


@cache
def edits(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    return min(
        edits(left[1:], right) + 1,
        edits(left, right[1:]) + 1,
        edits(left[1:], right[1:]) + (left[0] != right[0]),
    )


def test_deduplication_preserves_whole_rows_with_nulls(spark):
    df = make_df(
        spark,
        [("a", 1, None), ("a", 2, "x"), (None, 3, "y")],
        "key string, seq int, value string",
    )
    assert values(first_per_key(df, ["key"], "seq")) == [(None, 3, "y"), ("a", 1, None)]
    assert values(last_per_key(df, ["key"], "seq")) == [(None, 3, "y"), ("a", 2, "x")]
    assert values(merge_by_key(["key"], df.where("seq > 1"), df.where("seq = 1"))) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]


def test_anti_join_is_null_safe_only_for_nullable_keys(spark):
    df = make_df(spark, [("a", None), ("a", 1.0)], "key string, line double")
    assert values(anti_join(df, df, ["key", "line"])) == [("a", None)]
    assert values(anti_join(df, df, ["key", "line"], nullable=["line"])) == []


@pytest.mark.parametrize("hot_key_rows", HOT_KEY_THRESHOLDS)
def test_with_previous_crosses_slice_boundaries_and_skips_nulls(spark, hot_key_rows):
    rows = random_histories(seed=1)
    expected, latest = [], {}
    for key, ts, value in rows:
        expected.append((key, ts, latest.get(key)))
        latest[key] = latest.get(key) if value is None else value

    input_df = make_df(spark, rows, "key string, at long, value long")
    result_df = with_previous(
        input_df, ["key"], ["at"], {"previous": F.col("value")}, hot_key_rows
    )
    assert values(result_df, "key", "at", "previous") == sorted(expected)


@pytest.mark.parametrize("hot_key_rows", HOT_KEY_THRESHOLDS)
def test_as_of_join_includes_equal_timestamps_and_keeps_nulls(spark, hot_key_rows):
    history = random_histories(seed=2)
    probes = [(key, ts) for key, ts, _ in random_histories(seed=3)] + [("unquoted", 0)]
    expected = []
    for key, ts in probes:
        candidates = [
            (quote_ts, value)
            for quote_key, quote_ts, value in history
            if quote_key == key and quote_ts <= ts
        ]
        expected.append((key, ts, *max(candidates, default=(None, None))))

    quotes_df = make_df(spark, history, "key string, at long, value long").withColumn(
        "quoted_at", F.col("at")
    )
    result_df = as_of_join(
        make_df(spark, probes, "key string, at long"),
        quotes_df,
        ["key"],
        "at",
        hot_key_rows,
    )
    assert values(result_df, "key", "at", "quoted_at", "value") == sorted(expected)


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "'final' AS key", "IF(id = 0, -1000000000000, id) AS at"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_previous(skewed_df, ["key"], ["at"], {"previous": F.col("at")})
        partition_counts = values(
            result_df.groupBy(F.spark_partition_id()).agg(
                F.count("previous").alias("rows")
            ),
            "rows",
        )
    assert sum(partition_counts) == 29_999
    assert max(partition_counts) < 10_000


def test_with_rank_matches_brute_force_rank(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.randint(-30, 30) / 4) for _ in range(200)]
    expected = [
        (
            group,
            score,
            1 + sum(other[0] == group and other[1] > score for other in rows),
        )
        for group, score in rows
    ]
    assert values(
        with_rank(
            make_df(spark, rows, "side string, yards double"), ["side"], F.col("yards")
        )
    ) == sorted(expected)


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = list(range(300))
    star = list(range(1000, 1100))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (5000, 5000),
        (1, 0),
    ]
    nodes_by_component = {}
    for node, component in values(
        connected_components(make_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [chain, star, [5000]]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_edit_distance_join_returns_exactly_the_pairs_within_max_distance(
    spark, max_distance
):
    rng = random.Random(max_distance)
    texts, targets = (
        {
            (rng.randrange(2), "".join(rng.choices("abé🏈", k=rng.randrange(9))))
            for _ in range(200)
        }
        for _ in range(2)
    )
    expected = [
        (scope, text, target, edits(text, target))
        for scope, text in texts
        for target_scope, target in targets
        if scope == target_scope and edits(text, target) <= max_distance
    ]
    left_df = make_df(spark, texts, "scope int, text string")
    right_df = make_df(spark, targets, "scope int, target string")
    assert values(
        edit_distance_pairs(left_df, right_df, ["scope"], max_distance)
    ) == sorted(expected)


@pytest.mark.parametrize("size", [1, 7, 3000])
def test_nearest_neighbours_are_exact_with_many_duplicate_points(spark, size):
    points = np.random.default_rng(size).normal(size=(size, 3)).round(2)
    points[: size // 3] = 0
    owners = np.arange(size) // 3
    rows = [(f"p{owners[i]}", i, *point) for i, point in enumerate(points.tolist())]
    input_df = make_df(
        spark, rows, "owner string, number int, x double, y double, z double"
    )
    result_pdf = nearest_neighbours(
        input_df, ["owner", "number"], ["x", "y", "z"], k=5, cell_points=200
    ).toPandas()

    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    distances[owners[:, None] == owners[None]] = np.inf
    nearest_distances = np.sort(distances, axis=1)[:, :5]
    result_pdf = result_pdf.sort_values(["number", "place"])
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        nearest_distances[np.isfinite(nearest_distances)]
    )
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        distances[result_pdf["number"], result_pdf["similar_number"]]
    )
    assert not result_pdf.duplicated(["number", "similar_number"]).any()


def test_hot_cell_is_salted_into_bounded_buckets(spark):
    queries_df = spark.range(5000).selectExpr("id", "bigint(id % 100 = 0) AS cell")
    salted_df, replicated_df = salt_cells(
        queries_df, spark.range(3).selectExpr("id", "id AS cell"), ["id"], 500
    )
    assert (
        salted_df.count() == 5000
        and max(values(salted_df.groupBy("cell", "party").count(), "count")) < 600
    )
    assert values(replicated_df, "cell", "party") == values(
        salted_df.select("cell", "party").distinct()
    )
