"""Power and Elo ratings from game results. Each connected component of teams is rated independently."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.components import connected_components
from hashmark.operators.independent import MAX_ROWS_PER_TASK, solve_by_component
from hashmark.operators.keyed import lookup_join, union_by_name
from hashmark.storage import materialize, release
from hashmark.transforms.games import explode_by_team, filter_completed_games

AVERAGE_RATING = 100.0
# Regularisation: each team is credited with this many tied games against an average team.
PRIOR_GAMES = 4
# Maximum absolute error of a power rating.
RATING_TOLERANCE = 1e-6
# Fraction of the league's largest total margin. Corrupt scores in the billions hit this double-precision limit.
RELATIVE_TOLERANCE = 1e-13

STARTING_ELO = 1500.0
ELO_K_FACTOR = 20
ELO_SCALE = 400

POWER_SCHEMA = "season int, team_abbr string, games bigint, total_margin double, above_average double"
ELO_SCHEMA = "team_abbr string, season int, week int, games bigint, rating_before double, rating_after double"


def power_ratings(
    games: DataFrame, max_task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Rate each team per season by its opponent-adjusted scoring margin, where 100 is average.

    Each team's points above average, x, satisfy
    ``(games + 4) * x = total margin + the sum of its opponents' x``.
    """
    solution = solve_by_component(
        _results_by_league(games),
        _solve_power_ratings_local,
        _solve_power_ratings_distributed,
        POWER_SCHEMA,
        max_task_rows,
    )
    games_played = F.col("games")
    above_average = F.col("above_average")
    opponent_sum = (games_played + PRIOR_GAMES) * above_average - F.col("total_margin")
    return solution.select(
        "season",
        "team_abbr",
        "games",
        (F.col("total_margin") / games_played).alias("mean_margin"),
        (AVERAGE_RATING + above_average).alias("rating"),
        (AVERAGE_RATING + opponent_sum / games_played).alias("schedule_strength"),
    )


def elo_ratings(games: DataFrame, max_task_rows: int = MAX_ROWS_PER_TASK) -> DataFrame:
    """Return each team's Elo rating before and after every week in which it played."""
    return solve_by_component(
        _results_by_league(games),
        _compute_elo_local,
        _compute_elo_distributed,
        ELO_SCHEMA,
        max_task_rows,
    )


def _results_by_league(games: DataFrame) -> DataFrame:
    """Return one row per team per completed game, with the league as ``component``.

    Components are computed on hashed team codes; a collision would only put two leagues in one task.
    """
    results = explode_by_team(
        filter_completed_games(games).where("home_team <> away_team")
    )
    results = materialize(
        results.selectExpr("season", "week", "team AS team_abbr", "opponent", "margin"),
        "results",
    )
    leagues = connected_components(
        results.selectExpr("xxhash64(team_abbr) AS a", "xxhash64(opponent) AS b")
    )
    return lookup_join(
        results.withColumn("node", F.xxhash64("team_abbr")), leagues, ["node"]
    ).drop("node")


def _solve_power_ratings_local(results: pd.DataFrame) -> pd.DataFrame:
    by_team_season = results.groupby(["season", "team_abbr"])
    teams = by_team_season["margin"].agg(games="size", total_margin="sum")
    team_idx, opponent_idx = (
        teams.index.get_indexer(pd.MultiIndex.from_frame(results[["season", team_col]]))
        for team_col in ("team_abbr", "opponent")
    )
    weight = teams["games"].to_numpy() + PRIOR_GAMES
    margin = teams["total_margin"].to_numpy(float)
    rating, residual = np.zeros(len(teams)), margin
    max_margin = (
        teams["total_margin"]
        .abs()
        .groupby(by_team_season["component"].first())
        .transform("max")
    )
    tolerance = np.maximum(RATING_TOLERANCE, RELATIVE_TOLERANCE * max_margin.to_numpy())
    while (np.abs(residual) > tolerance).any():
        rating += residual / weight
        residual = (
            margin + np.bincount(team_idx, rating[opponent_idx]) - weight * rating
        )
    return teams.assign(total_margin=margin, above_average=rating).reset_index()


def _solve_power_ratings_distributed(results: DataFrame) -> DataFrame:
    """Solve by preconditioned conjugate gradients, with one opponent join and one global aggregation per iteration."""
    team_key = ["season", "team_abbr"]
    teams = results.groupBy("component", *team_key).agg(
        F.count("*").alias("games"),
        F.sum("margin").cast("double").alias("total_margin"),
    )
    tolerance = F.greatest(
        F.lit(RATING_TOLERANCE), RELATIVE_TOLERANCE * F.max(F.abs("total_margin"))
    )
    state = (
        lookup_join(
            teams,
            teams.groupBy("component").agg(tolerance.alias("tolerance")),
            ["component"],
        )
        .selectExpr(
            "*",
            f"games + {PRIOR_GAMES} AS weight",
            "0D AS above_average",
            "total_margin AS residual",
        )
        .withColumn("direction", F.expr("residual / weight"))
    )
    previous_state = state
    while True:
        opponent_sums = (
            lookup_join(
                results,
                state.selectExpr("season", "team_abbr AS opponent", "direction"),
                ["season", "opponent"],
            )
            .groupBy(*team_key)
            .agg(F.sum("direction").alias("opponents"))
        )
        updated_state = state.join(opponent_sums, team_key).withColumn(
            "effect", F.expr("weight * direction - opponents")
        )
        state = materialize(updated_state.drop("opponents"), "power-ratings")
        release(previous_state)
        previous_state = state
        totals = state.selectExpr(
            "bool_and(abs(residual) <= tolerance) AS is_solved",
            "sum(residual * residual / weight) AS error",
            "sum(direction * effect) AS curvature",
            "sum(effect * effect / weight) AS effect_size",
        ).first()
        if totals.is_solved:
            return state.select(*team_key, "games", "total_margin", "above_average")
        step_size = totals.error / totals.curvature
        momentum = max(
            step_size * step_size * totals.effect_size / totals.error - 1, 0.0
        )
        residual = F.col("residual") - step_size * F.col("effect")
        state = state.withColumns(
            {
                "above_average": F.col("above_average")
                + step_size * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("weight") + momentum * F.col("direction"),
            }
        )


def elo_expected_score(rating, opponent_rating):
    """Return the Elo win probability. Accepts NumPy arrays or Spark columns."""
    return 1 / (1 + 10 ** ((opponent_rating - rating) / ELO_SCALE))


def _elo_change(rating, opponent_rating, margin_sign):
    return ELO_K_FACTOR * (
        (margin_sign + 1) / 2 - elo_expected_score(rating, opponent_rating)
    )


def _compute_elo_local(results: pd.DataFrame) -> pd.DataFrame:
    team_idx, teams = pd.factorize(results["team_abbr"])
    opponent_idx = teams.get_indexer(results["opponent"])
    margin_sign = np.sign(results["margin"].to_numpy())
    rating = np.full(len(teams), STARTING_ELO)
    before = np.empty(len(results))
    after = np.empty(len(results))
    for _, row_idx in sorted(results.groupby(["season", "week"]).indices.items()):
        before[row_idx] = rating[team_idx[row_idx]]
        np.add.at(
            rating,
            team_idx[row_idx],
            _elo_change(
                before[row_idx], rating[opponent_idx[row_idx]], margin_sign[row_idx]
            ),
        )
        after[row_idx] = rating[team_idx[row_idx]]
    return (
        results.assign(before=before, after=after)
        .groupby(["team_abbr", "season", "week"], as_index=False)
        .agg(
            games=("margin", "size"),
            rating_before=("before", "first"),
            rating_after=("after", "first"),
        )
    )


def _compute_elo_distributed(results: DataFrame) -> DataFrame:
    """Compute Elo ratings week by week, updating all teams in parallel."""
    weeks = sorted(results.select("season", "week").distinct().collect())
    results = materialize(
        results.orderBy("season", "week", "team_abbr", "opponent"), "results-by-week"
    )
    ratings = (
        results.select("team_abbr")
        .distinct()
        .withColumn("rating_before", F.lit(STARTING_ELO))
    )
    change = _elo_change(
        F.col("rating_before"), F.col("opponent_rating"), F.signum("margin")
    )
    history = []
    for season, week in weeks:
        week_results = results.where(
            (F.col("season") == season) & (F.col("week") == week)
        )
        opponent_ratings = ratings.selectExpr(
            "team_abbr AS opponent", "rating_before AS opponent_rating"
        )
        changes = (
            lookup_join(
                lookup_join(week_results, opponent_ratings, ["opponent"]),
                ratings,
                ["team_abbr"],
            )
            .groupBy("team_abbr", "season", "week")
            .agg(F.count("*").alias("games"), F.sum(change).alias("change"))
        )
        updated_ratings = ratings.join(changes, "team_abbr", "left").selectExpr(
            "* EXCEPT (change)", "rating_before + coalesce(change, 0) AS rating_after"
        )
        history.append(materialize(updated_ratings, "elo-ratings"))
        ratings = history[-1].selectExpr("team_abbr", "rating_after AS rating_before")
    return union_by_name(*history).where("games IS NOT NULL")
