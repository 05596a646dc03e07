"""Tests for the transformations from feed rows to warehouse rows."""

from dataclasses import replace

import pytest

from hashmark.schemas import FACTS
from hashmark.sources.odds_documents import parse_polls
from hashmark.transforms import dimensions
from hashmark.transforms.batches import Batches
from hashmark.transforms.games import game_calendar
from hashmark.transforms.identity import repair_surrogates
from tests.builders import (
    BASE_TIME,
    LOAD_SETTINGS,
    make_event,
    make_fact,
    make_event_odds,
    make_df,
    write_feeds,
    make_event_listing,
    values,
)


@pytest.fixture
def batches(spark, tmp_path):
    return lambda settings=LOAD_SETTINGS, **feeds: Batches(
        write_feeds(spark, tmp_path, **feeds), settings
    )


def test_calendar_keeps_superseded_rows_and_drops_incomplete_rows(batches):
    schedule = [
        {"gameday": "TBD"},
        {"home_team": None},
        {},
        {"week": 2, "gameday": "2024-09-15T13:00+99:00"},
    ]
    calendar_df = game_calendar(batches(schedules=schedule).feeds.schedule)
    assert values(calendar_df, "sched_seq", "time_slot", "is_latest") == [
        (0, "Unknown", False),
        (2, "Sunday Night", True),
        (3, "Unknown", True),
    ]


def test_facts_average_duplicate_key_rows_in_double_precision(batches):
    stats = [
        {"passing_yards": 200, "passing_tds": 2, "interceptions": 1, "sacks": 0.1},
        {
            "passing_yards": 300,
            "passing_tds": 4,
            "interceptions": 0,
            "sacks": float("nan"),
        },
    ]
    facts_df = batches(
        replace(LOAD_SETTINGS, seasons=(2024,)), weekly_stats=stats
    ).facts
    avg_columns = [
        f"{name}_avg"
        for name in (
            "passing_yards",
            "passing_tds",
            "interceptions",
            "sacks",
            "total_touchdowns",
        )
    ]
    assert values(facts_df, *avg_columns, "def_interceptions_avg", "season_range") == [
        (250, 3, 0.5, 0.1, 0, None, "2024–2024")
    ]


def test_duplicate_schedule_rows_are_counted_without_join_fanout(batches):
    run = batches(
        weekly_stats=[{"carries": 1}, {"carries": 2}],
        schedules=[{}] * 50 + [{"gameday": "2024-09-09"}],
    )
    assert (
        values(run.slotted_stats, "time_slot", "listings")
        == [("Monday", 1)] * 2 + [("Sunday Night", 50)] * 2
    )
    assert values(run.facts, "time_slot", "carries_avg") == [
        ("Monday", 1.5),
        ("Sunday Night", 1.5),
    ]


def test_extreme_scores_do_not_fail_fact_load(batches):
    run = batches(
        weekly_stats=[{}], schedules=[{"home_score": 2**31 - 1, "away_score": -(2**31)}]
    )
    assert values(run.facts, "player_id") == ["p1"]


def test_facts_keep_only_averages_for_max_player_name(batches):
    stats = [{"player_name": "Al", "carries": 1}, {"player_name": "AL", "carries": 9}]
    assert values(batches(weekly_stats=stats).facts, "player_name", "carries_avg") == [
        ("Al", 1)
    ]


def test_null_position_row_is_included_in_players_but_not_facts(batches):
    run = batches(
        weekly_stats=[
            {"position": None, "player_name": None},
            {"player_id": "p2", "week": 2},
        ]
    )
    assert values(run.facts) == []
    assert values(dimensions.latest_players(run.slotted_stats)) == [
        ("p1", "Unknown", None, "KC")
    ]


def test_player_id_resolves_from_feed_then_roster_then_surrogate_key(batches):
    stats = [
        {"player_id": " own"},
        {"player_id": "nan", "player_name": " AL"},
        {"player_id": None, "player_name": "Nobody"},
    ]
    run = batches(
        weekly_stats=stats, rosters=[{"player_id": player_id} for player_id in "baba"]
    )
    assert values(run.identified_stats, "player_id", "id_source") == [
        (" own", "feed"),
        ("a", "roster"),
        ("legacy_bc02d10317faa4a3", "surrogate"),
    ]


def test_roster_filter_uses_configured_season_after_resolving_ids(batches):
    run = batches(
        replace(LOAD_SETTINGS, current_roster_only=True, current_season=2025),
        weekly_stats=[{"player_id": None}, {"player_id": "retired"}],
        rosters=[
            {},
            {"player_id": "retired", "player_name": "Bo"},
            {"season": 2025, "team": None},
            {"season": 2025},
        ],
    )
    assert values(run.facts, "player_id", "current_roster_only") == [("p1", True)]


@pytest.mark.parametrize(
    ("played", "expected"),
    [((1, 2, 9, 10), (7, 8, 9, 10)), ((9, 10), (9, 10)), ((), ())],
)
def test_recent_weeks_use_consecutive_week_numbers(batches, played, expected):
    weeks = [{"week": week} for week in played]
    run = batches(weekly_stats=[*weeks, {"week": 17}], schedules=weeks)
    assert run.recent_weeks() == [(2024, week) for week in expected]


def test_first_and_current_roster_rows_differ_after_trade(batches):
    rosters_df = batches(
        rosters=[{"team": None}, {"team": "KC"}, {"team": "LV"}]
    ).rosters
    assert values(dimensions.first_roster_players(rosters_df), "last_team") == ["KC"]
    assert values(dimensions.current_players(rosters_df, 2024), "last_team") == ["LV"]


def test_repair_prefers_real_id_then_lowest_surrogate_key(spark, batches):
    existing_facts = [
        make_fact(carries_avg=1),
        make_fact(player_id="legacy_a", carries_avg=2),
        make_fact(week=2, player_id="legacy_c", carries_avg=3),
        make_fact(week=2, player_id="legacy_b", player_name=" al", carries_avg=4),
        make_fact(week=3, player_id="legacy_d", player_name=None, carries_avg=5),
    ]
    repaired_df = repair_surrogates(
        make_df(spark, existing_facts, FACTS.columns), batches(rosters=[{}]).identities
    )
    assert values(repaired_df, "week", "player_id", "carries_avg") == [
        (1, "p1", 1),
        (2, "p1", 4),
        (3, "legacy_d", 5),
    ]


def test_team_feed_overrides_built_in_aliases(batches):
    alias_filter = "alias_name IN ('los angeles rams', 'oakland raiders', 'seattle')"
    assert values(batches().aliases.filter(alias_filter), "team_abbr") == [
        "LAR",
        "LV",
        "SEA",
    ]
    team_overrides = [
        {"team_abbr": abbr, "team_name": "Oakland Raiders"}
        for abbr in ("RAI", " oak", "RAI")
    ]
    assert values(
        batches(team_desc=team_overrides).aliases.filter(alias_filter), "team_abbr"
    ) == ["LAR", "OAK", "SEA"]


def test_deduplication_keeps_first_quote_per_timestamp_and_all_null_timestamps(batches):
    quotes = [
        {"spread_close": "PK"},
        {
            "spread_close": "2",
            "book": "draft kings",
            "line_timestamp": "2024-09-08T07:00:00-05:00",
        },
        {"spread_close": "3", "line_timestamp": "junk"},
        {"spread_close": "4", "line_timestamp": None},
        {"spread_close": "5", "home_team": "LV", "away_team": "KC"},
    ]
    assert values(
        batches(betting_lines=quotes).lines, "line_timestamp", "spread_close"
    ) == [
        (None, 3),
        (None, 4),
        (BASE_TIME, None),
    ]


@pytest.mark.parametrize(
    ("listed", "kept"),
    [
        (("dk", " Other"), ["DraftKings", "Other"]),
        ((), ["", "DraftKings", "FanDuel", "Other"]),
    ],
)
def test_book_allowlist_is_canonicalised_and_ignored_when_empty(batches, listed, kept):
    quotes = [{"book": book} for book in ("DraftKings", "FD", "Other", None)]
    assert (
        values(
            batches(
                replace(LOAD_SETTINGS, line_books=listed), betting_lines=quotes
            ).lines,
            "book",
        )
        == kept
    )


def test_events_match_first_game_within_time_tolerance_or_fall_back_to_first_overall(
    batches,
):
    schedule = [
        {"season": 2023, "gameday": "2023-09-10"},
        {"week": 2, "gameday": "2024-09-11T00:00"},
        {"week": 3, "gameday": "2024-09-10T23:59"},
        {"week": 4, "gameday": "2024-09-08"},
    ]
    events = [
        make_event(),
        make_event(commence_time="2024-12-25"),
        make_event(commence_time=None),
        make_event(home_team="Atlantis"),
        make_event(id=None),
    ]
    run = batches(schedules=schedule, event_listings=[make_event_listing(*events)])
    matches_df = run.matches(parse_polls(run.feeds.polls))
    assert values(matches_df, "event_pos", "season", "week", "in_band") == [
        (0, 2024, 3, True),
        (1, 2023, 1, False),
        (2, 2023, 1, False),
    ]


def test_over_and_under_are_paired_per_line_using_last_price(batches):
    outcomes = [
        ("Over", "Al", 249.5, -105),
        ("Under", "Al", 249.5, -110.5),
        ("Over", "Al", 249.5, None),
        ("Over", "Al", 274.5, 150),
        ("Yes", "Al", None, 120),
    ]
    fetches = [
        make_event_odds(*outcomes),
        make_event_odds(("Over", "Al", 274.5, 999)),
        make_event_odds(*outcomes, title="DK"),
        make_event_odds(*outcomes, market="player_sacks"),
        make_event_odds(*outcomes, title="Fanatics", poll_id=7),
    ]
    run = batches(
        event_listings=[make_event_listing(make_event(), make_event())],
        event_odds=fetches,
    )
    assert values(
        run.props, "line_value", "over_odds", "under_odds", "seasonweek", "ts"
    ) == [
        (None, None, None, 202401, BASE_TIME),
        (249.5, None, -111, 202401, BASE_TIME),
        (274.5, 150, None, 202401, BASE_TIME),
    ]
