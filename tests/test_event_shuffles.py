"""Tests that event matching does not fan out schedule rows."""

from hashmark.sources.odds_documents import parse_polls
from hashmark.transforms.batches import Batches
from tests.builders import (
    LOAD_SETTINGS,
    configured,
    make_event,
    write_feeds,
    make_event_listing,
    values,
)
from tests.shuffles import NO_BROADCAST_CONF, count_shuffles


def test_games_are_not_shuffled_once_per_day_of_match_window(spark, tmp_path):
    kickoffs = {
        4: None,
        2: "2024-09-11 20:20",
        1: "2024-09-08 20:20",
        3: "2024-09-08 13:00",
    }
    start_times = {
        f"e{day:02d}": f"2024-09-{day:02d}T12:00Z" for day in (5, 6, 9, 13, 14)
    } | {"undated": None}
    feeds = write_feeds(
        spark,
        tmp_path,
        schedules=[
            dict(week=week, gameday=kickoff) for week, kickoff in kickoffs.items()
        ],
        team_desc=[
            dict(team_abbr="KC", team_name="Kansas City"),
            dict(team_abbr="LV", team_name="Las Vegas"),
        ],
        event_listings=[
            make_event_listing(
                *(
                    make_event(id=event_id, commence_time=start)
                    for event_id, start in start_times.items()
                )
            )
        ],
    )
    with configured(spark, NO_BROADCAST_CONF):
        matches_df = Batches(feeds, LOAD_SETTINGS).matches(parse_polls(feeds.polls))
        assert count_shuffles(matches_df, "day") == 1
        assert values(matches_df, "event_id", "week", "in_band") == [
            ("e05", 4, False),
            ("e06", 1, True),
            ("e09", 2, True),
            ("e13", 2, True),
            ("e14", 4, False),
            ("undated", 4, False),
        ]
