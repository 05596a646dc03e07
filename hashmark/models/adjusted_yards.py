"""Opponent-adjusted receiving yards per game, normalized to an average defense."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.components import connected_components
from hashmark.operators.independent import MAX_ROWS_PER_TASK, solve_by_component
from hashmark.operators.keyed import lookup_join
from hashmark.storage import materialize, release

# Shrinkage prior: added to each defense's actual and expected yards to pull its factor toward 1.
PRIOR_YARDS = 1000.0
# The fit has converged when no factor's relative change exceeds this tolerance.
FACTOR_TOLERANCE = 1e-7

PLAYER_KEY = ["season", "player_id"]
DEFENSE_KEY = ["season", "opponent_abbr"]
SCHEMA = "season int, player_id string, fact_rows bigint, mean_yards double, adjusted_yards double"


def adjusted_yards(
    facts: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Fit ``yards = player level * defense factor`` within each season and return the player levels.

    Levels and factors are updated alternately. At convergence each league's factors have a mean of exactly
    1; normalizing to that mean on every iteration removes the only direction of slow convergence.

    A player with infinite yards gets an infinite mean and level, and does not contribute to defense factors.
    """
    meetings = materialize(
        facts.where("receiving_yards_avg IS NOT NULL")
        .groupBy("season", "player_id", "opponent_abbr")
        .agg(
            F.count("*").alias("fact_rows"),
            F.expr("sum(greatest(receiving_yards_avg, 0)) AS yards"),
        )
        .withColumn("node", F.xxhash64(*DEFENSE_KEY)),
        "meetings",
    )
    players = meetings.groupBy(*PLAYER_KEY).agg(
        F.min("node").alias("b"), (F.sum("yards") < np.inf).alias("is_finite")
    )
    meetings = lookup_join(meetings, players, PLAYER_KEY).withColumn(
        "fitted_yards", F.expr("IF(is_finite, yards, 0)")
    )
    leagues = connected_components(meetings.selectExpr("node AS a", "b"))
    return solve_by_component(
        lookup_join(meetings, leagues, ["node"]),
        _fit_in_pandas,
        _fit_distributed,
        SCHEMA,
        max_rows_per_task,
    )


def _fit_in_pandas(meetings: pd.DataFrame) -> pd.DataFrame:
    by_player = meetings.groupby(PLAYER_KEY)
    by_defense = meetings.groupby(DEFENSE_KEY)
    player_idx = by_player.ngroup().to_numpy()
    defense_idx = by_defense.ngroup().to_numpy()
    league_idx, _ = pd.factorize(by_defense["component"].first())
    players = by_player[["fact_rows", "yards"]].sum()
    yards_gained, yards_allowed = (
        group["fitted_yards"].sum().to_numpy() for group in (by_player, by_defense)
    )
    total_yards = players.pop("yards").to_numpy()
    row_counts = meetings["fact_rows"].to_numpy()

    def compute_levels(
        factors: np.ndarray, yards: np.ndarray = yards_gained
    ) -> np.ndarray:
        return yards / np.bincount(player_idx, row_counts * factors[defense_idx])

    factors, max_change = np.ones(len(yards_allowed)), np.inf
    while max_change > FACTOR_TOLERANCE:
        new_factors = (PRIOR_YARDS + yards_allowed) / (
            PRIOR_YARDS
            + np.bincount(defense_idx, row_counts * compute_levels(factors)[player_idx])
        )
        new_factors /= (np.bincount(league_idx, new_factors) / np.bincount(league_idx))[
            league_idx
        ]
        factors, max_change = new_factors, np.abs(new_factors / factors - 1).max()
    return players.assign(
        mean_yards=total_yards / players["fact_rows"],
        adjusted_yards=compute_levels(factors, total_yards),
    ).reset_index()


def _fit_distributed(meetings: DataFrame) -> DataFrame:
    def compute_levels(factors: DataFrame) -> DataFrame:
        return (
            lookup_join(meetings, factors, DEFENSE_KEY)
            .groupBy(*PLAYER_KEY)
            .agg(
                F.sum("fact_rows").alias("fact_rows"),
                F.expr("sum(yards) / sum(fact_rows) AS mean_yards"),
                F.expr("sum(yards) / sum(fact_rows * factor) AS adjusted_yards"),
                F.expr("sum(fitted_yards) / sum(fact_rows * factor) AS level"),
            )
        )

    factors, max_change = (
        meetings.select(*DEFENSE_KEY).distinct().withColumn("factor", F.lit(1.0)),
        np.inf,
    )
    while max_change > FACTOR_TOLERANCE:
        raw_factors = (
            lookup_join(
                meetings,
                compute_levels(factors).select(*PLAYER_KEY, "level"),
                PLAYER_KEY,
            )
            .groupBy("component", *DEFENSE_KEY)
            .agg(
                F.expr(
                    f"({PRIOR_YARDS} + sum(fitted_yards)) / ({PRIOR_YARDS} + sum(fact_rows * level)) AS raw"
                )
            )
        )
        new_factors = materialize(
            lookup_join(
                raw_factors,
                raw_factors.groupBy("component").agg(F.avg("raw").alias("league_mean")),
                ["component"],
            )
            .join(factors, DEFENSE_KEY)
            .selectExpr(
                *DEFENSE_KEY,
                "abs(raw / league_mean / factor - 1) AS change",
                "raw / league_mean AS factor",
            ),
            "defense-factors",
        )
        release(factors)
        factors, max_change = new_factors, new_factors.agg(F.max("change")).first()[0]
    return compute_levels(factors).drop("level")
