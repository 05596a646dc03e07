"""Tests comparing ratings with reference solutions, using single-task, distributed and mixed execution."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from hashmark.models.adjusted_yards import adjusted_yards
from hashmark.models.season_finish import project_finish
from hashmark.models.team_ratings import elo_ratings, power_ratings
from hashmark.schemas import FACTS
from tests.builders import make_fact, make_df, values

GAME_COLUMNS = "season int, week int, home_team string, away_team string, home_score int, away_score int"
# With the second limit, the large league uses the distributed solver and the small one is solved in a single task.
TASK_LIMITS = [1_000_000, 12]


def make_game_results() -> list[tuple]:
    rng = random.Random(0)
    large_league_games = [
        (season, week, *rng.sample("ABCDEF", 2), rng.randrange(40), rng.randrange(40))
        for season in (2023, 2024)
        for week in (1, 2, 10)
        for _ in range(4)
    ]
    return [*large_league_games, (2024, 1, "x", "y", 7, 7), (2024, 2, "y", "x", 0, 50)]


@pytest.fixture(scope="module")
def games(spark):
    return make_df(
        spark,
        [*make_game_results(), (2024, 3, "A", "A", 1, 0), (2024, 3, "A", "x", None, 3)],
        GAME_COLUMNS,
    )


def iter_team_margins():
    for season, week, home, away, home_score, away_score in make_game_results():
        yield season, week, home, away, home_score - away_score
        yield season, week, away, home, away_score - home_score


def assert_close(actual: list[tuple], expected: list[tuple], tolerance: float) -> None:
    assert actual == [
        tuple(
            pytest.approx(value, rel=tolerance) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected)
    ]


@pytest.mark.parametrize("task_rows", TASK_LIMITS)
def test_power_ratings_match_linear_system_solution(games, task_rows):
    teams = sorted({(season, team) for season, _, team, _, _ in iter_team_margins()})
    matchup_counts = np.zeros((len(teams), len(teams)))
    margins = np.zeros(len(teams))
    for season, _, team, opponent, margin in iter_team_margins():
        matchup_counts[
            teams.index((season, team)), teams.index((season, opponent))
        ] += 1
        margins[teams.index((season, team))] += margin
    games_played = matchup_counts.sum(axis=1)
    ratings = np.linalg.solve(np.diag(games_played + 4) - matchup_counts, 400 + margins)
    expected = zip(
        teams,
        games_played,
        margins / games_played,
        ratings,
        matchup_counts @ ratings / games_played,
    )
    assert_close(
        values(power_ratings(games, task_rows)),
        [(*team, *metrics) for team, *metrics in expected],
        1e-7,
    )


@pytest.mark.parametrize("task_rows", TASK_LIMITS)
def test_elo_ratings_match_sequential_weekly_updates(games, task_rows):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for season_week in sorted({row[:2] for row in make_game_results()}):
        deltas_by_team = defaultdict(list)
        for season, week, team, opponent, margin in iter_team_margins():
            if (season, week) == season_week:
                result = 1 if margin > 0 else 0 if margin < 0 else 0.5
                deltas_by_team[team].append(
                    20
                    * (
                        result
                        - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                    )
                )
        for team, deltas in deltas_by_team.items():
            expected.append(
                (
                    team,
                    *season_week,
                    len(deltas),
                    ratings[team],
                    ratings[team] + sum(deltas),
                )
            )
            ratings[team] += sum(deltas)
    assert_close(values(elo_ratings(games, task_rows)), expected, 1e-12)


@pytest.mark.parametrize("task_rows", TASK_LIMITS)
def test_adjusted_yards_match_fixed_point_iteration(spark, task_rows):
    rng = random.Random(1)
    rows = [
        (f"p{rng.randrange(12)}", rng.choice("AAABCD"), rng.uniform(-20, 400))
        for _ in range(200)
    ]
    rows += [("blank", "A", 0.0), ("loner", "x", 50.0), ("loner", "y", 10.0)]
    by_player = defaultdict(list)
    by_defense = defaultdict(list)
    for player, defense, yards in rows:
        by_player[player].append((defense, max(yards, 0)))
        by_defense[defense].append((player, max(yards, 0)))

    def fit_effect(
        matchups: list[tuple[str, float]],
        opponent_effects: dict[str, float],
        prior: int,
    ) -> float:
        return (prior + sum(yards for _, yards in matchups)) / (
            prior + sum(opponent_effects[opponent] for opponent, _ in matchups)
        )

    defense_effects = dict.fromkeys(by_defense, 1.0)
    for _ in range(2000):
        player_effects = {
            player: fit_effect(matchups, defense_effects, 0)
            for player, matchups in by_player.items()
        }
        defense_effects = {
            defense: fit_effect(matchups, player_effects, 1000)
            for defense, matchups in by_defense.items()
        }

    facts = [
        make_fact(player_id=player, opponent_abbr=defense, receiving_yards_avg=yards)
        for player, defense, yards in rows
    ]
    edge_cases = [
        make_fact(player_id="inf", opponent_abbr="A", receiving_yards_avg=yards)
        for yards in (np.inf, 9)
    ]
    edge_cases.append(make_fact(player_id="passer"))
    result_df = adjusted_yards(
        make_df(spark, facts + edge_cases, FACTS.columns), task_rows
    )
    expected = [
        (
            2024,
            player,
            len(matchups),
            np.mean([yards for _, yards in matchups]),
            player_effects[player],
        )
        for player, matchups in by_player.items()
    ]
    assert_close(values(result_df), [*expected, (2024, "inf", 2, np.inf, np.inf)], 1e-5)


@pytest.mark.parametrize("task_rows", [1_000_000, 0])
def test_both_solvers_handle_nul_characters_in_keys_and_large_scores(spark, task_rows):
    games_df = make_df(
        spark,
        [(2024, 1, "A\0x", "A\0y", 6, 0), (2024, 1, "B", "C", 2_100_000_000, 0)],
        GAME_COLUMNS,
    )
    actual_elo = values(elo_ratings(games_df, task_rows), "team_abbr", "rating_after")
    assert actual_elo == [("A\0x", 1510), ("A\0y", 1490), ("B", 1510), ("C", 1490)]
    expected_power = [
        ("A\0x", 101.0),
        ("A\0y", 99.0),
        ("B", 350_000_100.0),
        ("C", -349_999_900.0),
    ]
    assert_close(
        values(power_ratings(games_df, task_rows), "team_abbr", "rating"),
        expected_power,
        1e-7,
    )

    facts_df = make_df(
        spark,
        [
            make_fact(player_id=f"p\0{yards}", receiving_yards_avg=yards)
            for yards in (1, 2)
        ],
        FACTS.columns,
    )
    actual_yards = values(
        adjusted_yards(facts_df, task_rows), "player_id", "adjusted_yards"
    )
    assert_close(actual_yards, [("p\x001", 1.0), ("p\x002", 2.0)], 1e-6)


def test_season_projections_match_enumeration_of_remaining_game_outcomes(spark):
    completed_games = [
        (2023, 1, "A", "B", 9, 0),
        (2024, 1, "B", "C", 3, 3),
        (2024, 2, "A", "D", 1, 0),
    ]
    completed_games += [(2024, 1, "y", "x", 2, 2), (2024, 9, "z", "z", 1, 0)]
    remaining_games = [("A", "B"), ("C", "A"), ("B", "C")]
    rows = [
        *completed_games,
        *(
            (2024, week, *teams, None, 7)
            for week, teams in enumerate(remaining_games, 3)
        ),
    ]
    games_df = make_df(
        spark,
        [(*row, seq) for seq, row in enumerate(rows)],
        f"{GAME_COLUMNS}, sched_seq long",
    )
    ratings = {
        team: rating_after for team, *_, rating_after in values(elo_ratings(games_df))
    }

    current_wins = {"A": 1, "B": 0.5, "C": 0.5, "D": 0}
    expected_wins = defaultdict(float)
    first_place_probs = defaultdict(float)
    for outcome in itertools.product(
        *((teams, teams[::-1]) for teams in remaining_games)
    ):
        probability = np.prod(
            [
                1 / (1 + 10 ** ((ratings[loser] - ratings[winner]) / 400))
                for winner, loser in outcome
            ]
        )
        wins = {
            team: count + sum(winner == team for winner, _ in outcome)
            for team, count in current_wins.items()
        }
        leaders = [team for team, count in wins.items() if count == max(wins.values())]
        for team, count in wins.items():
            expected_wins[team] += probability * count
            first_place_probs[team] += probability * (team in leaders) / len(leaders)

    actual = values(project_finish(games_df, 2024))
    assert actual[:3] == [
        (
            team,
            "A",
            current_wins[team],
            2,
            pytest.approx(expected_wins[team]),
            pytest.approx(first_place_probs[team], abs=0.02),
        )
        for team in "ABC"
    ]
    assert actual[3:] == [
        ("D", "A", 0, 0, 0, 0),
        ("x", "x", 0.5, 0, 0.5, 0.5),
        ("y", "x", 0.5, 0, 0.5, 0.5),
    ]
    assert sum(row[-1] for row in actual) == pytest.approx(2, abs=1e-9)
