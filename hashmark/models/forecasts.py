"""Forecasts for upcoming games, trained on earlier seasons and evaluated on later, held-out seasons.

To prevent leakage, historical features use strictly earlier weeks. Histories are first aggregated to
one row per week, so window partition sizes are bounded by the number of weeks.
"""

import logging

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hashmark.functions.games import TIME_SLOTS
from hashmark.functions.numbers import zero_if_null
from hashmark.functions.odds import implied_probability
from hashmark.functions.players import total_yards
from hashmark.models.learning import (
    fit_linear,
    fit_logistic,
    log_loss,
    root_mean_squared_error,
    infinities_to_null,
)
from hashmark.operators.keyed import lookup_join
from hashmark.reports.players import PLAYER_WEEK
from hashmark.reports.prop_results import filter_decided_props, weekly_market_values
from hashmark.schemas import OFFER_KEY
from hashmark.storage import materialize
from hashmark.transforms.games import explode_by_team

log = logging.getLogger(__name__)

DEFENSE_WEEK_KEY = ("opponent_abbr", "season", "week")
# Shrinkage prior: every defense starts a season with this many yards allowed at the average rate.
PRIOR_YARDS = 2000


def forecast_yards(facts: DataFrame, first_held_out_season: int) -> DataFrame:
    """Predict each player-week's yards from the player's history, the opponent and the time slot.

    The model fits the residual from ``baseline_yards``, the position's mean in the training set. Infinite
    yards are passed through to the output, but are excluded from training labels and features.
    """
    is_training = F.col("season") < first_held_out_season
    player_weeks = materialize(
        facts.groupBy(*PLAYER_WEEK).agg(
            F.sum(total_yards()).alias("yards"),
            *(
                F.min(name).alias(name)
                for name in ("position", "opponent_abbr", "time_slot")
            ),
        ),
        "player-weeks",
    )
    training = player_weeks.filter(is_training)
    finite_yards = F.when(F.abs("yards") < float("inf"), F.col("yards"))
    means = F.avg("yards").alias("baseline_yards"), F.avg(finite_yards).alias(
        "usual_yards"
    )
    overall_means = training.agg(*means).fillna(0.0).first().asDict()
    baselines = materialize(training.groupBy("position").agg(*means), "baselines")

    residual = finite_yards - F.col("usual_yards")
    player_level = F.col("usual_yards") + F.col("career_surplus")
    history_features = {
        "career_surplus": _shrunk_mean(
            residual, _prior_weeks_window("player_id"), prior_weeks=2
        ),
        "season_surplus": _shrunk_mean(
            residual, _prior_weeks_window("player_id", "season"), prior_weeks=2
        ),
        "recent_surplus": _shrunk_mean(
            residual, _prior_weeks_window("player_id", weeks=4), prior_weeks=1
        ),
    }
    context_features = {
        "opponent_effect": player_level * F.col("softness"),
        **{
            f"slot_{slot.key}": F.when(
                F.col("time_slot") == slot.name, player_level
            ).otherwise(0.0)
            for slot in TIME_SLOTS
        },
    }
    examples = lookup_join(player_weeks, baselines, ["position"], "left").fillna(
        overall_means
    )
    examples = lookup_join(
        examples.withColumns(history_features),
        excess_yards_allowed(facts),
        DEFENSE_WEEK_KEY,
    ).withColumns(context_features)
    examples = materialize(examples, "yard-examples")
    predicted_residual = fit_linear(
        examples.filter(is_training & residual.isNotNull()),
        [*history_features, *context_features],
        residual,
    )
    forecasts = examples.filter(~is_training).select(
        *PLAYER_WEEK,
        "position",
        "yards",
        "baseline_yards",
        (F.col("usual_yards") + predicted_residual).alias("predicted_yards"),
    )
    errors = forecasts.agg(
        *(
            root_mean_squared_error("yards", name)
            for name in ("predicted_yards", "baseline_yards")
        )
    )
    log.info(
        "held-out root mean squared error: %s yards; baseline: %s", *errors.first()
    )
    return forecasts


def predict_overs(
    results: DataFrame, facts: DataFrame, first_held_out_season: int
) -> DataFrame:
    """Predict the probability that a settled prop goes over, from its odds and the line's gap to past results."""
    facts = infinities_to_null(facts)
    is_training = F.col("season") < first_held_out_season
    windows = {
        "career": _prior_weeks_window("player_id", "market"),
        "season": _prior_weeks_window("player_id", "market", "season"),
    }
    history = weekly_market_values(facts).select(
        *PLAYER_WEEK,
        "market",
        *(
            zero_if_null(F.sum("value").over(window)).alias(f"{name}_total")
            for name, window in windows.items()
        ),
        *(
            F.count("value").over(window).alias(f"{name}_weeks")
            for name, window in windows.items()
        ),
    )

    def normalize_gap(gap_sql: str) -> Column:
        return F.expr(f"tanh(({gap_sql}) / (abs(line_value) + 1))")

    # Add six pseudo-observations at the line, so gaps from short histories shrink toward zero.
    features = {
        "career_gap": normalize_gap(
            "(career_total - career_weeks * line_value) / (career_weeks + 6)"
        ),
        "season_gap": normalize_gap(
            "(season_total - season_weeks * line_value) / (season_weeks + 6)"
        ),
        "line_move": normalize_gap("line_value - opening_line"),
        "priced_log_odds": F.log(
            implied_probability("over_odds") / implied_probability("under_odds")
        ),
        "softness": F.col("softness"),
        "counts_receptions": (F.col("market") == "player_receptions").cast("double"),
        **{
            f"slot_{slot.key}": (F.col("time_slot") == slot.name).cast("double")
            for slot in TIME_SLOTS
        },
    }
    with_history = lookup_join(
        filter_decided_props(results), history, [*PLAYER_WEEK, "market"], "left"
    )
    examples = materialize(
        lookup_join(with_history, excess_yards_allowed(facts), DEFENSE_WEEK_KEY)
        .withColumns(
            {name: zero_if_null(feature) for name, feature in features.items()}
        )
        .select(*OFFER_KEY, "line_value", "went_over", "season", *features),
        "prop-examples",
    )
    went_over = F.col("went_over")
    probability = fit_logistic(examples.filter(is_training), list(features), went_over)
    held_out = examples.filter(~is_training)
    log.info(
        "held-out log loss: %s",
        held_out.agg(log_loss(went_over, probability)).first()[0],
    )
    return held_out.select(
        *OFFER_KEY, "line_value", "went_over", probability.alias("over_probability")
    )


def predict_home_wins(games: DataFrame, first_held_out_season: int) -> DataFrame:
    """Predict each game's home win probability from both teams' earlier scoring margins, without betting odds."""
    is_training = F.col("season") < first_held_out_season
    form_features = {
        "season_form": _shrunk_mean(
            F.col("margin"), _prior_weeks_window("team", "season"), prior_weeks=4
        ),
        "long_form": _shrunk_mean(
            F.col("margin"), _prior_weeks_window("team", weeks=34), prior_weeks=4
        ),
    }
    team_weeks = (
        explode_by_team(games)
        .groupBy("team", "season", "week")
        .agg(F.avg("margin").alias("margin"))
        .withColumns(form_features)
    )
    for side in ("home", "away"):
        side_features = team_weeks.selectExpr(
            f"team AS {side}_team",
            "season",
            "week",
            *(f"{name} AS {side}_{name}" for name in form_features),
        )
        games = lookup_join(games, side_features, [f"{side}_team", "season", "week"])
    examples = materialize(
        games.selectExpr(
            "game_id",
            "season",
            "week",
            "IF(home_score <> away_score, home_score > away_score, NULL) AS home_won",
            *(f"home_{name} - away_{name} AS {name}" for name in form_features),
        ),
        "game-examples",
    )
    home_won = F.col("home_won")
    training = examples.filter(is_training & home_won.isNotNull())
    held_out = examples.filter(~is_training)
    probability = fit_logistic(training, list(form_features), home_won)
    home_win_rate = F.lit(training.agg(F.avg(home_won.cast("int"))).first()[0]).cast(
        "double"
    )
    losses = held_out.agg(
        log_loss(home_won, probability), log_loss(home_won, home_win_rate)
    )
    log.info("held-out log loss: %s; baseline: %s", *losses.first())
    return held_out.select(
        "game_id",
        "season",
        "week",
        "home_won",
        probability.alias("home_win_probability"),
    )


def excess_yards_allowed(facts: DataFrame) -> DataFrame:
    """Score each opponent-week by yards allowed relative to the average over that season's earlier weeks."""
    weekly = (
        infinities_to_null(facts)
        .groupBy(*DEFENSE_WEEK_KEY)
        .agg(F.sum(total_yards()).alias("allowed"), F.count("*").alias("fact_rows"))
    )
    average = weekly.groupBy("season", "week").agg(
        F.expr("sum(allowed) / sum(fact_rows) AS average")
    )
    expected = F.col("fact_rows") * F.col("average")
    window = _prior_weeks_window("opponent_abbr", "season")
    excess = F.sum(F.col("allowed") - expected).over(window) / (
        F.sum(F.abs(expected)).over(window) + PRIOR_YARDS
    )
    return lookup_join(weekly, average, ["season", "week"]).select(
        *DEFENSE_WEEK_KEY, F.tanh(zero_if_null(excess)).alias("softness")
    )


def _prior_weeks_window(*partition_cols: str, weeks: int | None = None) -> WindowSpec:
    start = Window.unboundedPreceding if weeks is None else -weeks
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("season", "week")
        .rowsBetween(start, -1)
    )


def _shrunk_mean(value: Column, window: WindowSpec, prior_weeks: int) -> Column:
    """Return the mean over ``window`` with ``prior_weeks`` extra zeros, shrinking short histories toward zero."""
    return zero_if_null(F.sum(value).over(window)) / (
        F.count(value).over(window) + prior_weeks
    )
