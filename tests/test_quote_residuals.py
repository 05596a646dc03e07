"""The regular and hot-key code paths must compute the same prop residuals against the market."""

import random

from hashmark.models.suspect_quotes import _compute_prop_residuals
from hashmark.schemas import PROPS
from tests.builders import configured, make_df, make_prop, values
from tests.shuffles import NO_BROADCAST_CONF, count_shuffles


def test_props_without_hot_keys_are_shuffled_once(spark):
    with configured(spark, NO_BROADCAST_CONF):
        assert (
            count_shuffles(
                _compute_prop_residuals(
                    make_df(spark, [make_prop(line_value=1.5)], PROPS.columns)
                )
            )
            == 1
        )


def test_hot_key_path_returns_same_residuals_with_duplicates_and_nulls(spark):
    rng = random.Random(1)
    rows = [
        make_prop(
            rng.randrange(6),
            book=rng.choice(["A", "B", None]),
            player_name=rng.choice(["Al", "Al", "Al", "Bo", None]),
            line_value=rng.choice([10.5, 11.5, 30.5, None]),
            over_odds=rng.choice([-110, -110, 140, 5, None]),
        )
        for _ in range(150)
    ]
    props_df = make_df(
        spark,
        [*rows, *rows[:20], make_prop(book="A", line_value=10.5, ts=None)],
        PROPS.columns,
    )
    none_hot, one_hot, all_hot = (
        values(_compute_prop_residuals(props_df, threshold))
        for threshold in (1000, 60, 0)
    )
    assert len(none_hot) == 171
    assert none_hot == one_hot == all_hot
