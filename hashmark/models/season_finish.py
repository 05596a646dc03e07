"""Monte Carlo simulation of a season's remaining games."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.models.team_ratings import STARTING_ELO, elo_expected_score, elo_ratings
from hashmark.operators.components import connected_components
from hashmark.operators.keyed import last_per_key, lookup_join
from hashmark.session import run_concurrently
from hashmark.storage import materialize
from hashmark.transforms.games import explode_by_team

# Keeps the standard error of an estimated probability at or below 0.005.
TRIALS = 10_000
_DRAW_RESOLUTION = 2**52


def project_finish(
    games: DataFrame, season: int, num_trials: int = TRIALS
) -> DataFrame:
    """Return each team's current wins, expected final wins and probability of finishing first in its league.

    A league is a connected component of the season's schedule, identified by its smallest team code.
    A tie counts as half a win. Unplayed games use win probabilities from the latest Elo ratings, and
    teams tied for the most wins share first place. Random draws are hashed from the game and trial
    number, so results are reproducible.
    """
    season_games = games.filter(
        (F.col("season") == season) & (F.col("home_team") != F.col("away_team"))
    )
    leagues, ratings = run_concurrently(
        games.sparkSession,
        lambda: _infer_leagues(season_games),
        lambda: elo_ratings(games),
    )
    team_games = explode_by_team(
        _with_home_win_probability(season_games, ratings)
    ).withColumnRenamed("team", "team_abbr")
    team_games = materialize(
        team_games.select("team_abbr", "sched_seq", "is_home", "margin", "home_chance"),
        "season-games",
    )
    standings = team_games.groupBy("team_abbr").agg(
        F.expr("coalesce(sum((signum(margin) + 1) / 2), 0) AS wins"),
        F.expr("count_if(margin IS NULL) AS open_games"),
        F.expr(
            "sum(coalesce((signum(margin) + 1) / 2, IF(is_home, home_chance, 1 - home_chance))) AS expected_wins"
        ),
    )
    standings = materialize(leagues.join(standings, "team_abbr"), "standings")
    probabilities = _compute_first_place_probabilities(
        _simulate_final_half_wins(standings, team_games, num_trials)
    )
    return standings.join(probabilities, "team_abbr", "left").fillna(
        {"first_place_probability": 0.0}
    )


def _infer_leagues(games: DataFrame) -> DataFrame:
    teams = connected_components(games.selectExpr("home_team AS a", "away_team AS b"))
    league_ids = teams.groupBy("component").agg(F.min("node").alias("league_id"))
    return lookup_join(teams, league_ids, ["component"]).selectExpr(
        "node AS team_abbr", "league_id"
    )


def _with_home_win_probability(games: DataFrame, ratings: DataFrame) -> DataFrame:
    latest_ratings = materialize(
        last_per_key(ratings, ["team_abbr"], "season", "week"), "latest-ratings"
    )
    for side in ("home", "away"):
        side_ratings = latest_ratings.selectExpr(
            f"team_abbr AS {side}_team", f"rating_after AS {side}_rating"
        )
        games = lookup_join(games, side_ratings, [f"{side}_team"], "left").fillna(
            {f"{side}_rating": STARTING_ELO}
        )
    return games.withColumn(
        "home_chance", elo_expected_score(F.col("home_rating"), F.col("away_rating"))
    )


def _simulate_final_half_wins(
    standings: DataFrame, team_games: DataFrame, num_trials: int
) -> DataFrame:
    """Return an array of doubled final win totals, one per trial, for each team that can still finish first."""
    max_wins = standings.groupBy("league_id").agg(F.max("wins").alias("lead"))
    contenders = lookup_join(standings, max_wins, ["league_id"]).filter(
        "wins + open_games >= lead"
    )
    home_win_sql = f"pmod(xxhash64(sched_seq, trial), {_DRAW_RESOLUTION}) < home_chance * {_DRAW_RESOLUTION}"
    half_wins_sql = f"transform(sequence(1, {num_trials}), trial -> IF(({home_win_sql}) = is_home, 2D, 0D)) AS won"
    unplayed_games = lookup_join(
        team_games.filter("margin IS NULL"), contenders, ["team_abbr"]
    )
    simulated = unplayed_games.selectExpr("league_id", "team_abbr", half_wins_sql)
    actual = contenders.selectExpr(
        "league_id", "team_abbr", f"array_repeat(2 * wins, {num_trials}) AS won"
    )
    totals = (
        actual.union(simulated)
        .groupBy("league_id", "team_abbr")
        .agg(_aggregate_by_trial(Summarizer.sum, "won").alias("won"))
    )
    return materialize(totals, "final-wins")


def _compute_first_place_probabilities(totals: DataFrame) -> DataFrame:
    max_totals = totals.groupBy("league_id").agg(
        _aggregate_by_trial(Summarizer.max, "won").alias("most")
    )
    leader_flags = lookup_join(totals, max_totals, ["league_id"]).selectExpr(
        "league_id",
        "team_abbr",
        "zip_with(won, most, (own, best) -> double(own = best)) AS leads",
    )
    leader_counts = leader_flags.groupBy("league_id").agg(
        _aggregate_by_trial(Summarizer.sum, "leads").alias("leaders")
    )
    shares = F.zip_with(
        "leads", "leaders", lambda is_leader, num_leaders: is_leader / num_leaders
    )
    probability = F.aggregate(
        shares, F.lit(0.0), lambda total, share: total + share
    ) / F.size("leads")
    return lookup_join(leader_flags, leader_counts, ["league_id"]).select(
        "team_abbr", probability.alias("first_place_probability")
    )


def _aggregate_by_trial(agg_func, array_col: str) -> Column:
    """Aggregate integer-valued arrays element-wise, with partial aggregation before the shuffle."""
    return F.transform(
        vector_to_array(agg_func(array_to_vector(F.col(array_col)))),
        lambda value: F.rint(value),
    )
