"""Tests for the edit-distance join on small and large blocking-key groups (scopes). The texts are synthetic."""

import random

import pytest

from hashmark.operators.fuzzy import edit_distance_pairs
from tests.builders import configured, make_df, values
from tests.shuffles import NO_BROADCAST_CONF


def words(spark, column: str, scope_sizes: dict[int | None, int]):
    rng = random.Random(column)
    scopes = (scope for scope, size in scope_sizes.items() for _ in range(size))
    rows = [
        (scope, "".join(rng.choices("abé", k=rng.randrange(8)))) for scope in scopes
    ]
    return make_df(spark, [*rows, (0, None)], f"scope int, {column} string")


@pytest.mark.parametrize("few_targets", [0, 30, 1000])
def test_pairs_are_independent_of_scope_size_threshold(spark, few_targets):
    texts_df, targets_df = (
        words(spark, column, {0: 20, 1: 120, None: 5}) for column in ("text", "target")
    )
    all_pairs_df = texts_df.join(targets_df, "scope").selectExpr(
        "*", "levenshtein(text, target) AS distance"
    )
    result_df = edit_distance_pairs(texts_df, targets_df, ["scope"], 2, few_targets)
    assert values(result_df) == values(all_pairs_df.filter("distance <= 2").distinct())


def test_small_scopes_do_not_shuffle_string_segments(spark):
    with configured(spark, NO_BROADCAST_CONF):
        pairs_df = edit_distance_pairs(
            words(spark, "text", {0: 20}), words(spark, "target", {0: 20}), ["scope"], 2
        )
        assert pairs_df.collect()
    final_plan = (
        pairs_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    shuffles = [line for line in final_plan.splitlines() if "Exchange" in line]
    assert shuffles and not any(
        "mark#" in line or "piece#" in line for line in shuffles
    )
