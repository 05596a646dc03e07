"""Tests for reports against hand-calculated values. Each small scenario covers ties, nulls and boundary values."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from hashmark.cli import discover_jobs
from hashmark.schemas import FACTS, LINES, PLAYERS, PROPS
from hashmark.sources.snapshot import FILE_NAMES
from tests.builders import (
    LOAD_SETTINGS,
    make_arrow_table,
    make_event,
    make_fact,
    make_event_odds,
    write_feeds,
    make_line,
    at_minute,
    make_event_listing,
    make_prop,
    values,
)

G1 = "2024_01_KC_LV"
G2 = "2024_02_LV_KC"
G3 = "2024_03_KC_LV"
EARLY = "Sunday Early Window"
NIGHT = "Sunday Night"
MONDAY = "Monday"
PASS = "player_pass_yds"
RUSH = "player_rush_yds"
CATCH = "player_rec_yds"
KICKOFF_AT_MINUTE_60 = "2024-09-08 13:00"


def make_line_quote(
    minute, book, spread, total, home_odds, away_odds, **fields
) -> dict:
    prices = dict(
        spread_close=spread,
        total_close=total,
        home_moneyline=home_odds,
        away_moneyline=away_odds,
    )
    return make_line(minute, book=book, **prices, **fields)


def make_prop_quote(
    minute, line_value, over_odds=-110, under_odds=-110, **fields
) -> dict:
    return make_prop(
        minute,
        line_value=line_value,
        over_odds=over_odds,
        under_odds=under_odds,
        **fields,
    )


LINE_INPUTS = {
    "schedules": [
        dict(gameday=KICKOFF_AT_MINUTE_60, home_score=24, away_score=21),
        dict(
            week=2,
            home_team="LV",
            away_team="KC",
            gameday="2024-09-15 13:00",
            home_score=10,
            away_score=30,
        ),
    ],
    LINES.name: [
        make_line_quote(0, "A", -1, 40, -150, -150),
        make_line_quote(15, "A", None, None, None, None),
        make_line_quote(60, "A", -2, None, -300, 300),
        make_line_quote(61, "A", -9, 50, None, None),
        make_line_quote(30, "B", -4, 45, 100, -100),
        make_line_quote(30, "C", None, 45, -100, 99),
        make_line_quote(0, "A", 7, 38.5, 150, -150, game_id=G2),
    ],
    PROPS.name: [
        make_prop_quote(0, None, -150, -150, season=None),
        make_prop_quote(1, 5, 0, 100),
    ],
}
EXPECTED_LINE_REPORTS = {
    (
        "closing_lines",
        "game_id book line_timestamp spread_close total_close home_moneyline quotes",
    ): [
        (G1, "A", at_minute(60), -2, None, -300, 3),
        (G1, "B", at_minute(30), -4, 45, 100, 1),
        (G1, "C", at_minute(30), None, 45, -100, 1),
        (G2, "A", at_minute(0), 7, 38.5, 150, 1),
    ],
    (
        "book_line_comparison",
        "game_id book books consensus_spread spread_gap total_gap best_home best_away",
    ): [
        (G1, "A", 3, -3, 1, None, False, True),
        (G1, "B", 3, -3, -1, 0, True, False),
        (G1, "C", 3, -3, None, 0, True, False),
        (G2, "A", 1, 7, 0, 0, True, True),
    ],
    (
        "team_spread_records",
        "team_abbr games wins covers misses pushes mean_cover_margin",
    ): [
        ("KC", 2, 2, 1, 0, 1, 6.5),
        ("LV", 2, 0, 0, 1, 1, -6.5),
    ],
    (
        "timeslot_totals",
        "time_slot games overs unders pushes mean_points mean_total over_rate",
    ): [
        (EARLY, 2, 1, 0, 1, 42.5, 41.75, 1),
    ],
    (
        "moneyline_calibration",
        "book decile games mean_probability home_win_rate brier_score",
    ): [
        ("A", 4, 1, 0.4, 0, 0.16),
        ("A", 7, 1, 0.75, 1, 0.0625),
        ("B", 5, 1, 0.5, 1, 0.25),
    ],
    (
        "book_margins",
        "book market season quotes mean_overround min_overround max_overround",
    ): [
        ("A", "moneyline", 2024, 3, 3.2 / 3, 1.0, 1.2),
        ("B", "moneyline", 2024, 1, 1.0, 1.0, 1.0),
        ("FanDuel", PASS, None, 1, 1.2, 1.2, 1.2),
    ],
    (
        "line_movement",
        "game_id book quotes moves first_spread last_spread high_spread largest_move weighted_spread",
    ): [
        (G1, "A", 3, 2, -1, -9, -1, 7, -62 / 61),
        (G1, "B", 1, 0, -4, -4, -4, 0, -4),
        (G2, "A", 1, 0, 7, 7, 7, 0, 7),
    ],
    ("closing_line_value", "book side days_before bets games value_bets mean_value"): [
        ("A", "away", 0, 2, 1, 1, 1.0625),
        ("A", "away", 7, 1, 1, 0, 1.0),
        ("A", "home", 0, 2, 1, 1, 0.9375),
        ("A", "home", 7, 1, 1, 0, 1.0),
        ("B", "away", 0, 1, 1, 0, 0.75),
        ("B", "home", 0, 1, 1, 1, 1.25),
        ("C", "home", 0, 1, 1, 1, 1.25),
    ],
}

PROP_INPUTS = {
    "schedules": [dict(gameday=KICKOFF_AT_MINUTE_60)],
    FACTS.name: [
        make_fact(passing_yards_avg=250),
        make_fact(position="WR", passing_yards_avg=1),
        make_fact(player_id="p2", player_name="Bo", receiving_yards_avg=60),
        make_fact(player_id="legacy_1", player_name="bo"),
        make_fact(player_id="p3", player_name="Cy"),
        make_fact(player_id="p4", player_name="CY"),
        make_fact(player_id="p5", player_name="Di", rushing_yards_avg=40),
        *(
            make_fact(
                game_id="old",
                season=2023,
                week=week,
                passing_yards_avg=225 * (week > 13),
            )
            for week in range(13, 18)
        ),
    ],
    LINES.name: [
        make_line_quote(0, "FanDuel", -3, 44, None, None),
        make_line_quote(60, "FanDuel", None, 45, None, None),
        make_line_quote(1, "DraftKings", -3, 44, None, None),
    ],
    PROPS.name: [
        *[
            make_prop_quote(0, 190),
            make_prop_quote(30, None),
            make_prop_quote(60, 200, 100, -100),
            make_prop_quote(60, 210),
            make_prop_quote(60, 150, -300, 300),
        ],
        make_prop_quote(61, 999),
        make_prop_quote(0, 180, -200, 150, book="DraftKings", player_name=" al"),
        make_prop_quote(0, 250, book="Fanatics"),
        make_prop_quote(0, 70, -110, 120, player_name="Bo", market=CATCH),
        make_prop_quote(0, 4.5, player_name="Bo", market="player_receptions"),
        make_prop_quote(0, 10, player_name="Cy"),
        make_prop_quote(0, 30, 100, 100, player_name="Di", market=RUSH),
    ],
}
EXPECTED_PROP_REPORTS = {
    ("link_props_to_players", "player_name player_id candidates quotes"): [
        (" al", "p1", 1, 1),
        ("Al", "p1", 1, 7),
        ("Bo", "p2", 1, 2),
        ("Cy", None, 2, 1),
        ("Di", "p5", 1, 1),
    ],
    ("prop_closing_lines", "line_value snapshots opening_line over_odds ts"): [
        *[
            (4.5, 1, 4.5, -110, at_minute(0)),
            (10, 1, 10, -110, at_minute(0)),
            (30, 1, 30, 100, at_minute(0)),
        ],
        *[(70, 1, 70, -110, at_minute(0)), (180, 1, 180, -200, at_minute(0))],
        *[(200, 2, 190, 100, at_minute(60)), (250, 1, 250, -110, at_minute(0))],
    ],
    (
        "prop_line_shopping",
        "player_key books over_book over_line over_odds under_book under_line middle_width",
    ): [
        ("al", 3, "DraftKings", 180, -200, "Fanatics", 250, 70),
    ],
    ("props_with_game_lines", "line_value line_timestamp spread_close total_close"): [
        *((value, at_minute(0), -3, 44) for value in (None, 4.5, 10, 30, 70)),
        *[
            (150, at_minute(60), None, 45),
            (180, None, None, None),
            (190, at_minute(0), -3, 44),
        ],
        *[
            (200, at_minute(60), None, 45),
            (210, at_minute(60), None, 45),
            (250, None, None, None),
        ],
        (999, at_minute(60), None, 45),
    ],
    (
        "prop_results",
        "line_value player_id time_slot actual outcome over_profit under_profit",
    ): [
        (4.5, "p2", NIGHT, None, "void", 0, 0),
        (10, None, None, None, "void", 0, 0),
        (30, "p5", NIGHT, 40, "over", 1, -1),
        (70, "p2", NIGHT, 60, "under", -1, 1.2),
        (180, "p1", NIGHT, 250, "over", 0.5, -1),
        (200, "p1", NIGHT, 250, "over", 1, -1),
        (250, "p1", NIGHT, 250, "push", 0, 0),
    ],
    (
        "prop_hit_rates",
        "player_id time_slot games overs unders pushes over_rate mean_line mean_actual",
    ): [
        *(("p1", slot, 1, 2, 0, 1, 1, 210, 250) for slot in (None, NIGHT)),
        *(("p2", slot, 1, 0, 1, 0, 0, 70, 60) for slot in (None, NIGHT)),
        *(("p5", slot, 1, 1, 0, 0, 1, 30, 40) for slot in (None, NIGHT)),
    ],
    # A rolling average of 225 is exactly 12.5% above the line of 200; a bet requires a larger edge.
    (
        "prop_form_backtest",
        "book season week bets wins returned running_bets running_returned",
    ): [
        ("DraftKings", 2024, 1, 1, 1, 1.5, 1, 1.5),
    ],
    (
        "teammate_prop_correlation",
        "market_a market_b pairs a_overs b_overs both_overs lift",
    ): [
        *[(PASS, CATCH, 1, 1, 0, 0, None), (PASS, RUSH, 1, 1, 1, 1, 1)],
        *[(CATCH, PASS, 1, 0, 1, 0, None), (CATCH, RUSH, 1, 0, 1, 0, None)],
        *[(RUSH, PASS, 1, 1, 1, 1, 1), (RUSH, CATCH, 1, 1, 0, 0, None)],
    ],
}

PRIOR_SEASON_GAME = dict(
    game_id="2023_17_KC_LV", season=2023, week=17, time_slot=MONDAY
)
WEEK_2 = dict(game_id=G2, week=2, time_slot=MONDAY)
WEEK_3 = dict(game_id=G3, week=3)
PLAYER_INPUTS = {
    "schedules": [
        dict(season=2023, week=17, gameday=None),
        {},
        dict(week=2, home_team="LV", away_team="KC", gameday="2024-09-14 00:00"),
        dict(week=3, gameday="2024-09-19 23:59"),
    ],
    FACTS.name: [
        make_fact(**PRIOR_SEASON_GAME, passing_yards_avg=100, total_touchdowns_avg=1),
        make_fact(passing_yards_avg=200, total_touchdowns_avg=1),
        make_fact(position="RB", rushing_yards_avg=20),
        make_fact(**WEEK_2, team_abbr="LV", opponent_abbr="KC", total_touchdowns_avg=0),
        make_fact(**WEEK_3, passing_yards_avg=80, total_touchdowns_avg=2),
        make_fact(
            **WEEK_2,
            player_id="p2",
            position="RB",
            rushing_yards_avg=-5,
            total_touchdowns_avg=1,
        ),
        make_fact(
            **WEEK_3,
            player_id="p2",
            position="RB",
            rushing_yards_avg=20,
            total_touchdowns_avg=1,
        ),
    ],
}
EXPECTED_PLAYER_REPORTS = {
    (
        "player_timeslot_splits",
        "player_id time_slot games passing_yards total_touchdowns slot_yards slot_index",
    ): [
        ("p1", MONDAY, 2, 100, 0.5, 50, 0.625),
        ("p1", NIGHT, 2, 140, 1.5, 100, 1.25),
        ("p2", MONDAY, 1, None, 1, -5, -2 / 3),
        ("p2", NIGHT, 1, None, 1, 20, 8 / 3),
    ],
    (
        "player_rolling_form",
        "player_id season week yards prior_weeks prior_mean prior_best season_yards",
    ): [
        ("p1", 2023, 17, 100, 0, None, None, 100),
        ("p1", 2024, 1, 220, 1, 100, 100, 220),
        ("p1", 2024, 2, 0, 2, 160, 220, 220),
        ("p1", 2024, 3, 80, 3, 320 / 3, 220, 300),
        ("p2", 2024, 2, -5, 0, None, None, -5),
        ("p2", 2024, 3, 20, 1, -5, -5, 15),
    ],
    (
        "player_season_trends",
        "player_id season weeks mean_yards median_yards yards_stddev weekly_slope previous_mean",
    ): [
        ("p1", 2023, 1, 100, 100, None, None, None),
        ("p1", 2024, 3, 100, 80, math.sqrt(12_400), -70.0, 100),
        ("p2", 2024, 2, 7.5, 7.5, math.sqrt(312.5), 25.0, None),
    ],
    (
        "player_team_stints",
        "player_id stint_no team_abbr first_seasonweek last_seasonweek weeks next_team",
    ): [
        ("p1", 1, "KC", 202317, 202401, 2, "LV"),
        ("p1", 2, "LV", 202402, 202402, 1, "KC"),
        ("p1", 3, "KC", 202403, 202403, 1, None),
        ("p2", 1, "KC", 202402, 202403, 2, None),
    ],
    (
        "touchdown_streaks",
        "player_id first_seasonweek last_seasonweek appearances touchdowns active",
    ): [
        ("p1", 202317, 202401, 2, 2, False),
        ("p2", 202402, 202403, 2, 2, True),
    ],
    (
        "team_timeslot_rollup",
        "depth season team_abbr time_slot games players yards touchdowns",
    ): [
        (0, None, None, None, 4, 2, 415, 6),
        *[(1, 2023, None, None, 1, 1, 100, 1), (1, 2024, None, None, 3, 2, 315, 5)],
        *[
            (2, 2023, "KC", None, 1, 1, 100, 1),
            (2, 2024, "KC", None, 3, 2, 315, 5),
            (2, 2024, "LV", None, 1, 1, 0, 0),
        ],
        *[(3, 2023, "KC", MONDAY, 1, 1, 100, 1), (3, 2024, "KC", MONDAY, 1, 1, -5, 1)],
        *[(3, 2024, "KC", NIGHT, 2, 2, 320, 4), (3, 2024, "LV", MONDAY, 1, 1, 0, 0)],
    ],
    (
        "matchup_slot_history",
        "team_abbr time_slot games last_seasonweek yards_per_game top_player_id top_player_yards",
    ): [
        ("KC", MONDAY, 2, 202402, -2.5, "p1", 0),
        ("KC", NIGHT, 2, 202403, 20, "p1", 20),
        ("LV", MONDAY, 1, 202402, 0, "p1", 0),
    ],
    ("rest_and_venue_splits", "position rest is_home fact_rows mean_yards"): [
        *[
            ("QB", "normal", True, 1, 0),
            ("QB", "opener", True, 1, 200),
            ("QB", "short", True, 1, 80),
        ],
        *[
            ("RB", "normal", False, 1, -5),
            ("RB", "opener", True, 1, 20),
            ("RB", "short", True, 1, 20),
        ],
    ],
}

DEFENSE_INPUTS = {
    FACTS.name: [
        make_fact(opponent_abbr="A", rushing_yards_avg=30, total_touchdowns_avg=1),
        make_fact(opponent_abbr="A", game_id=G2, receiving_yards_avg=30),
        make_fact(opponent_abbr="B", passing_yards_avg=30.0000001),
        make_fact(opponent_abbr="C"),
        make_fact(opponent_abbr="C", position="DEF", rushing_yards_avg=99),
    ]
}
EXPECTED_DEFENSE_REPORTS = {
    (
        "defense_vs_position",
        "opponent_abbr games yards_per_game touchdowns_per_game position_mean place",
    ): [
        ("A", 2, 30, 0.5, 20.0, 1),
        ("B", 1, 30.0, 0, 20.0, 1),
        ("C", 1, 0, 0, 20.0, 3),
    ],
}

OVER = ("Over", "Al", 1.5, -110)
FEED_INPUTS = {
    "schedules": [{}, dict(week=2, gameday="2024-09-14 13:00"), dict(week=None)],
    "rosters": [{}, dict(player_id=None)],
    "team_desc": [
        dict(team_abbr="KC", team_name="Kansas City"),
        dict(team_name="No code"),
    ],
    "weekly_stats": [
        *[
            dict(carries=1),
            dict(player_name="AL", carries=9),
            dict(player_id=None, carries=3),
        ],
        *[
            dict(player_id="", player_name="Bo"),
            dict(week=2),
            dict(week=3),
            dict(position=None),
            dict(season=None),
        ],
        *[
            dict(season=2000, position=None),
            dict(player_id="p3", player_name="Cy", sacks=1),
        ],
    ],
    "betting_lines": [
        {},
        {},
        dict(book="Other"),
        dict(week=9),
        dict(line_timestamp=None),
        dict(season=None),
    ],
    "event_listings": [
        make_event_listing(
            make_event(),
            make_event(id="e2", home_team="Nowhere"),
            make_event(id="e3", commence_time="2024-09-11"),
        )
    ],
    "event_odds": [
        *[
            make_event_odds(OVER),
            dict(body='{"message": "quota"}'),
            make_event_odds(OVER, event_id="e2"),
            make_event_odds(OVER, event_id="e3"),
        ],
        *[
            make_event_odds(OVER, OVER, event_id="E1"),
            dict(body=None),
            make_event_odds(OVER, fetch_id=0),
        ],
    ],
    FACTS.name: [
        make_fact(
            carries_avg=2.0000005,
            sacks_avg=1,
            attempts_avg=math.nan,
            total_touchdowns_avg=1,
        ),
        make_fact(
            player_id="p3", player_name="Other", sacks_avg=1, total_touchdowns_avg=0
        ),
        make_fact(player_id="p9"),
        make_fact(game_id="g5", week=5),
    ],
    PLAYERS.name: [dict(player_id="p1", last_team="kc"), dict(player_id="p3")],
    LINES.name: [make_line(0), make_line(9, game_id="")],
    PROPS.name: [make_prop(5), make_prop(0, book="DraftKings")],
}
EXPECTED_FEED_REPORTS = {
    ("load_metrics", "metric amount"): [
        *[
            ("fact_groups", 4),
            ("fact_rows", 3),
            ("line_rows", 1),
            ("null_player_ids", 0),
            ("prop_rows", 1),
        ],
        *[
            ("roster_ids", 1),
            ("seasons", 1),
            ("slotted_rows", 6),
            ("stat_rows", 8),
            ("surrogate_ids", 1),
        ],
        *[("teams", 1), ("unslotted_rows", 2)],
    ],
    ("quarantine_feed_rows", "source row_seq reason"): [
        *[
            ("betting_lines", 1, "repeated_key"),
            ("betting_lines", 2, "unlisted_book"),
            ("betting_lines", 3, "no_game"),
        ],
        *[("betting_lines", 4, "no_timestamp"), ("betting_lines", 5, "null_key")],
        *[
            ("rosters", 1, "null_key"),
            ("schedules", 2, "null_key"),
            ("team_desc", 1, "null_key"),
        ],
        *[("weekly_stats", 4, "unknown_slot"), ("weekly_stats", 5, "no_game")],
        *[("weekly_stats", 6, "null_key"), ("weekly_stats", 7, "null_key")],
    ],
    ("odds_fetch_audit", "fetch_id status deliveries outcomes is_retry"): [
        *[
            (0, "ok", 2, 1, False),
            (1, "empty", 1, 0, True),
            (2, "unmatched", 1, 1, False),
        ],
        *[
            (3, "fallback", 1, 1, False),
            (4, "unlisted", 1, 2, False),
            (5, "broken", 1, 0, True),
        ],
    ],
    ("stat_corrections", "change week changed_measures"): [
        ("added", 1, None),
        ("changed", 1, "sacks_avg,total_touchdowns_avg"),
        ("removed", 1, None),
    ],
    ("star_schema_orphans", "checked_column missing_value row_count"): [
        *[("stored_facts.game_id", "g5", 1), ("stored_facts.opponent_abbr", "LV", 4)],
        *[
            ("stored_facts.player_id", "p9", 1),
            ("stored_lines.game_id", "", 1),
            ("stored_players.last_team", "kc", 1),
        ],
    ],
    (
        "game_coverage",
        "week time_slot fact_rows line_rows prop_rows fact_teams books last_quote_ts",
    ): [
        (1, NIGHT, 3, 1, 2, 1, 2, at_minute(5)),
        (2, "Unknown", 0, 0, 0, 0, 0, None),
    ],
}

SCENARIOS = [
    (LINE_INPUTS, EXPECTED_LINE_REPORTS),
    (PROP_INPUTS, EXPECTED_PROP_REPORTS),
    (PLAYER_INPUTS, EXPECTED_PLAYER_REPORTS),
    (DEFENSE_INPUTS, EXPECTED_DEFENSE_REPORTS),
    (FEED_INPUTS, EXPECTED_FEED_REPORTS),
]
EXAMPLES = {
    job_name: (inputs, columns.split(), expected_rows)
    for inputs, expected_reports in SCENARIOS
    for (job_name, columns), expected_rows in expected_reports.items()
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory, request):
    """Submit the selected report jobs to a thread pool and yield their futures, keyed by job name."""

    def run_report(job_name: str, data_dir) -> list[tuple]:
        inputs, columns, _ = EXAMPLES[job_name]
        write_feeds(
            spark,
            data_dir,
            **{feed: rows for feed, rows in inputs.items() if feed not in FILE_NAMES},
        )
        for spec in (FACTS, LINES, PROPS, PLAYERS):
            snapshot_table = make_arrow_table(inputs.get(spec.name, []), spec.columns)
            pq.write_table(
                snapshot_table, data_dir / f"{FILE_NAMES[spec.name]}.parquet"
            )
        job = discover_jobs()[job_name]
        job_kwargs = (
            {"settings": LOAD_SETTINGS}
            if "settings" in inspect.signature(job).parameters
            else {}
        )
        return values(job(spark, str(data_dir), **job_kwargs), *columns)

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "reports" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        job_name: pool.submit(run_report, job_name, tmp_path_factory.mktemp(job_name))
        for job_name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_report_matches_hand_calculated_values(reports, job):
    assert reports[job].result() == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[job][2]
    ]
