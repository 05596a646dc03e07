"""Time slots must be the build side of the join, so tasks that average stats do not also buffer them."""

import re

from pyspark.sql import DataFrame

from hashmark.plans import feeds, loads
from hashmark.schemas import FACTS
from hashmark.transforms.batches import Batches
from hashmark.transforms.facts import summarise_stats
from hashmark.warehouse import load
from tests.builders import (
    LOAD_SETTINGS,
    configured,
    make_fact,
    make_df,
    write_feeds,
    values,
)
from tests.shuffles import NO_BROADCAST_CONF


def get_slot_join_strategies(df: DataFrame) -> list[tuple[str, str]]:
    """Return the strategy and build side, if any, of each join on the team-week key."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(
        r"(\w+Join) \[season#\d+, week#.*?(Build\w+|$)", plan, re.MULTILINE
    )


def test_fact_load_uses_slots_as_build_side(spark, tmp_path):
    input_feeds = write_feeds(
        spark,
        tmp_path,
        weekly_stats=[dict(carries=1.0), dict(carries=2.0), dict(team=None)],
    )
    with configured(spark, NO_BROADCAST_CONF):
        summaries_df = summarise_stats(Batches(input_feeds, LOAD_SETTINGS).placed_stats)
        assert get_slot_join_strategies(summaries_df) == [
            ("ShuffledHashJoin", "BuildRight")
        ]
        assert values(summaries_df, "time_slot", "carries_avg") == [
            (None, None),
            ("Sunday Night", 1.5),
        ]


def test_season_replacement_uses_slots_as_build_side(spark, tmp_path, monkeypatch):
    write_feeds(spark, tmp_path, weekly_stats=[dict(carries=2.0)])
    existing_facts = [
        make_fact(season=season, carries_avg=1.0) for season in (2022, 2023, 2024)
    ]
    make_df(spark, existing_facts, FACTS.columns).write.parquet(
        str(tmp_path / "stored_facts.parquet")
    )
    join_strategies = []
    original_materialize = load.materialize

    def materialize_spy(df, label):
        join_strategies.extend(get_slot_join_strategies(df))
        return original_materialize(df, label)

    monkeypatch.setattr(load, "materialize", materialize_spy)
    result_df = loads.replace_fact_seasons(spark, str(tmp_path), LOAD_SETTINGS)
    assert join_strategies == [("ShuffledHashJoin", "BuildRight")]
    assert values(result_df, "season", "carries_avg") == [(2022, 1.0), (2024, 2.0)]


def test_game_averages_use_slots_as_build_side(spark, tmp_path):
    write_feeds(
        spark,
        tmp_path,
        weekly_stats=[dict(carries=1.0), dict(carries=2.0), dict(week=2)],
        schedules=[{}, {}],
    )
    with configured(spark, NO_BROADCAST_CONF):
        averages_df = feeds.player_game_averages(spark, str(tmp_path), LOAD_SETTINGS)
        assert get_slot_join_strategies(averages_df) == [
            ("ShuffledHashJoin", "BuildRight")
        ]
        assert values(averages_df, "week", "carries_avg") == [(1, 1.5)]
