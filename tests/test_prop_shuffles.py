"""Tests for the number of shuffles in closing lines and player histories."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from hashmark.reports.prop_lines import closing_props
from hashmark.reports.prop_results import weekly_market_values
from hashmark.schemas import FACTS, PROPS
from tests.builders import configured, make_fact, make_df, at_minute, make_prop, values
from tests.shuffles import NO_BROADCAST_CONF, count_shuffles


def test_closing_props_shuffles_quotes_once(spark):
    quotes = [
        make_prop(minute, line_value=minute + 0.5, book=book)
        for minute in (0, 1, 9)
        for book in ("A", None)
    ]
    games_df = make_df(
        spark, [("2024_01_KC_LV", at_minute(1))], "game_id string, kickoff timestamp"
    )
    with configured(spark, NO_BROADCAST_CONF):
        closing_df = closing_props(make_df(spark, quotes, PROPS.columns), games_df)
        assert count_shuffles(closing_df, "player_name") == 1
        assert values(closing_df, "book", "snapshots", "line_value") == [
            (None, 2, 1.5),
            ("A", 2, 1.5),
        ]


def test_player_history_is_not_shuffled_per_market(spark):
    facts = [
        make_fact(week=week, passing_yards_avg=10.0, receptions_avg=1.0)
        for week in (1, 2)
    ]
    running_total = F.sum("value").over(
        Window.partitionBy("player_id", "market").orderBy("week")
    )
    history_df = weekly_market_values(make_df(spark, facts, FACTS.columns)).withColumn(
        "total", running_total
    )
    assert count_shuffles(history_df, "market") == 0
    assert values(history_df, "total") == [1.0, 2.0, 10.0, 20.0]
