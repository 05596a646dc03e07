"""Tests for report edge cases and for approximate reports with no exact SQL equivalent."""

import numpy as np
import pytest

from hashmark.plans import performance, props
from hashmark.plans.sql import expand_sql
from hashmark.reports import movement, players, prop_lines, prop_players
from hashmark.schemas import FACTS, LINES, PROPS
from tests.builders import make_fact, make_df, make_line, at_minute, make_prop, values
from tests.compare import run_sql


def test_quote_is_valid_for_exactly_one_hour_or_until_replaced(spark):
    quotes = [
        make_line(0, book="A", home_moneyline=150, away_moneyline=-200),
        make_line(60, book="B", home_moneyline=-200, away_moneyline=150),
        make_line(60.001, book="C", home_moneyline=0),
        make_line(70, book="B", home_moneyline=-200),
        make_line(80, book="A", home_moneyline=150, away_moneyline=-200),
    ]
    result_df = movement.moneyline_arbitrage(make_df(spark, quotes, LINES.columns))
    assert values(result_df, "seen_at", "home_book", "away_book", "implied_sum") == [
        (at_minute(60), "A", "B", 0.8)
    ]


def test_steam_move_window_bounds_are_inclusive(spark):
    moves = {
        "A": (10, 1.0),
        "B": (40, 0.5),
        "C": (40, 2.0),
        "D": (41, -1.0),
        "E": (70.001, 1.0),
    }
    quotes = [make_line(0, book=book, spread_close=0.0) for book in moves]
    quotes += [
        make_line(minute, book=book, spread_close=spread)
        for book, (minute, spread) in moves.items()
    ]
    result_df = movement.steam_moves(make_df(spark, quotes, LINES.columns))
    assert values(result_df, "book", "leading_books", "first_book") == [
        ("B", 2, "A"),
        ("C", 2, "A"),
    ]


def test_ladder_comparison_skips_lines_without_valid_odds(spark):
    ladder = [(1.5, 100, -150), (2.5, 0, -100), (3.5, -100, 100), (4.5, -120, None)]
    quotes = [
        make_prop(line_value=line, over_odds=over, under_odds=under)
        for line, over, under in ladder
    ]
    result_df = prop_lines.mispriced_ladders(make_df(spark, quotes, PROPS.columns))
    assert values(result_df, "side", "lower_line", "higher_line") == [
        ("over", 3.5, 4.5),
        ("under", 1.5, 2.5),
    ]


def test_leaderboard_includes_ties_at_cutoff(spark):
    facts = [
        make_fact(player_id=f"p{i}", receptions_avg=total)
        for i, total in enumerate([9.0, 5.0, 5.0001, 4.0, 0.0])
    ]
    result_df = players.leaderboards(make_df(spark, facts, FACTS.columns), places=2)
    assert values(result_df, "player_id", "place") == [("p0", 1), ("p1", 2), ("p2", 2)]


def test_name_suggestions_rank_by_full_name_edit_distance_then_prefer_real_ids(spark):
    # The misspellings are synthetic test data.
    long_name = "x" * 1500
    names_by_id = {
        "legacy_1": "Anna Bell",
        "p9": "Anna Belt",
        "p1": "Anna Boltz",
        "p2": long_name + "abc",
        "p3": None,
    }
    facts = [
        make_fact(player_id=player_id, player_name=name)
        for player_id, name in names_by_id.items()
    ]
    facts.append(make_fact(game_id="other", player_id="p0", player_name="Zed"))
    quoted_names = [
        " ANNA BELL",
        "Anna Bel",
        "Ana Bell",
        "Zed",
        long_name + "ab",
        long_name + "def",
    ]
    quotes_df = make_df(
        spark, [make_prop(player_name=name) for name in quoted_names], PROPS.columns
    )
    result_df = prop_players.suggest_names(
        quotes_df, make_df(spark, facts, FACTS.columns)
    )
    assert values(result_df, "player_name", "player_id", "distance") == [
        ("Ana Bell", "legacy_1", 1),
        ("Anna Bel", "p9", 1),
        ("Zed", None, None),
        (long_name + "ab", "p2", 1),
        (long_name + "def", None, None),
    ]


def test_yardage_quantile_rank_error_is_within_one_percent(spark, medium_data):
    facts_pdf = run_sql(
        expand_sql("SELECT * FROM clean_facts"), medium_data
    ).to_pandas()
    yards_by_group = {
        (*group, measure): group_pdf[f"{measure}_avg"].dropna().to_numpy()
        for group, group_pdf in facts_pdf.groupby(["position", "time_slot"])
        for measure in players.YARDAGE_MEASURES
        if group_pdf[f"{measure}_avg"].notna().any()
    }
    estimates = values(performance.approx_yardage_quantiles(spark, medium_data))
    assert {row[:3]: row[3] for row in estimates} == {
        group: len(yards) for group, yards in yards_by_group.items()
    }
    for row in estimates:
        yards = yards_by_group[row[:3]]
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert np.sum(yards < estimate) <= (quantile + 0.01) * len(yards) + 1
            assert np.sum(yards <= estimate) >= (quantile - 0.01) * len(yards) - 1


def test_approx_distinct_prop_counts_are_within_five_percent(spark, scrambled_data):
    exact_counts_sql = """
        SELECT ['season_book', 'season', 'all'][1 + grouping(season) + grouping(book)] AS scope, season, book,
               count(*) AS quotes, count(DISTINCT (game_id, market, @folded(player_name))) AS props
        FROM stored_props GROUP BY ROLLUP (season, book)"""
    expected = [
        tuple(row.values())
        for row in run_sql(expand_sql(exact_counts_sql), scrambled_data).to_pylist()
    ]
    estimates = values(props.approx_distinct_props(spark, scrambled_data))
    assert {row[:4]: row[4] for row in estimates} == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in expected
    }
