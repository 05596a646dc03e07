"""Closing game lines, and reports that compare books and teams against them.

``games`` always has one row per game. A game's quote history is aggregated to one row per book
before further processing.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.odds import (
    comparable_odds,
    fair_probability,
    implied_probability,
    is_valid_odds,
    winnings,
)
from hashmark.functions.times import to_micros
from hashmark.operators.keyed import lookup_join, union_by_name
from hashmark.transforms.games import explode_by_team, filter_completed_games

QUOTED_VALUES = ("spread_close", "total_close", "home_moneyline", "away_moneyline")
# A unit stake plus a tolerance, so floating-point error never classifies a fair bet as a value bet.
BREAK_EVEN = 1.000000001


def closing_lines(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Return each book's latest quote at or before kickoff, preserving any null values."""
    return (
        lookup_join(lines, games.select("game_id", "kickoff"), ["game_id"])
        .filter("line_timestamp <= kickoff")
        .groupBy("game_id", "book", "kickoff")
        .agg(
            F.max("line_timestamp").alias("line_timestamp"),
            *(F.max_by(name, "line_timestamp").alias(name) for name in QUOTED_VALUES),
            F.count("*").alias("quotes"),
        )
    )


def consensus(closing: DataFrame) -> DataFrame:
    """Compute each game's median closing spread and total, and the best valid odds on each side."""
    return closing.groupBy("game_id").agg(
        F.count("*").alias("books"),
        F.median("spread_close").alias("consensus_spread"),
        F.median("total_close").alias("consensus_total"),
        F.max(comparable_odds("home_moneyline")).alias("best_home_odds"),
        F.max(comparable_odds("away_moneyline")).alias("best_away_odds"),
    )


def book_comparison(closing: DataFrame) -> DataFrame:
    """Compute each closing line's difference from the consensus and flag the best odds."""

    def has_best_odds(side: str) -> Column:
        matches_best = comparable_odds(f"{side}_moneyline") == F.col(
            f"best_{side}_odds"
        )
        return F.coalesce(matches_best, F.lit(False)).alias(f"best_{side}")

    return closing.join(consensus(closing), "game_id").select(
        "game_id",
        "book",
        "books",
        "consensus_spread",
        "consensus_total",
        F.expr("spread_close - consensus_spread AS spread_gap"),
        F.expr("total_close - consensus_total AS total_gap"),
        has_best_odds("home"),
        has_best_odds("away"),
    )


def spread_records(closing: DataFrame, games: DataFrame) -> DataFrame:
    """Compute wins and the record against the consensus spread per team and season."""
    games_with_spread = (
        filter_completed_games(games)
        .join(consensus(closing), "game_id")
        .filter("consensus_spread IS NOT NULL")
    )
    return (
        explode_by_team(games_with_spread)
        .withColumn(
            "cover_margin",
            F.expr("margin + IF(is_home, consensus_spread, -consensus_spread)"),
        )
        .groupBy("season", F.col("team").alias("team_abbr"))
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(margin > 0) AS wins"),
            F.expr("count_if(cover_margin > 0) AS covers"),
            F.expr("count_if(cover_margin < 0) AS misses"),
            F.expr("count_if(cover_margin = 0) AS pushes"),
            F.avg("cover_margin").alias("mean_cover_margin"),
        )
    )


def timeslot_totals(closing: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate over/under results against the consensus total per season and time slot."""
    return (
        filter_completed_games(games)
        .join(consensus(closing), "game_id")
        .filter("consensus_total IS NOT NULL")
        .withColumn("points", F.expr("bigint(home_score) + away_score"))
        .groupBy("season", "time_slot")
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(points > consensus_total) AS overs"),
            F.expr("count_if(points < consensus_total) AS unders"),
            F.expr("count_if(points = consensus_total) AS pushes"),
            F.avg("points").alias("mean_points"),
            F.avg("consensus_total").alias("mean_total"),
        )
        .withColumn("over_rate", F.expr("try_divide(overs, overs + unders)"))
    )


def moneyline_calibration(closing: DataFrame, games: DataFrame) -> DataFrame:
    """Compare the no-vig home win probability with the observed win rate, per book and 10% bin."""
    game_results = games.filter("home_score <> away_score").selectExpr(
        "game_id", "CAST(home_score > away_score AS int) AS home_won"
    )
    return (
        closing.withColumn(
            "chance", fair_probability("home_moneyline", "away_moneyline")
        )
        .filter("chance IS NOT NULL")
        .join(game_results, "game_id")
        .groupBy(
            "book", F.expr("CAST(least(floor(10 * chance + 1e-9), 9) AS int) AS decile")
        )
        .agg(
            F.count("*").alias("games"),
            F.avg("chance").alias("mean_probability"),
            F.avg("home_won").alias("home_win_rate"),
            F.expr("avg(pow(chance - home_won, 2)) AS brier_score"),
        )
    )


def closing_line_value(lines: DataFrame, closing: DataFrame) -> DataFrame:
    """Compute moneyline closing line value (CLV) per book, side and whole days before kickoff.

    A game's consensus is the median no-vig closing home win probability across books. A bet's value
    is its expected return on a unit stake at that consensus. ``mean_value`` weights games equally.
    """
    home_probability = F.median(
        fair_probability("home_moneyline", "away_moneyline")
    ).alias("home_chance")
    game_consensus = (
        closing.groupBy("game_id", "kickoff")
        .agg(home_probability)
        .filter("home_chance IS NOT NULL")
    )
    bets = (
        lookup_join(lines, game_consensus, ["game_id"])
        .filter("line_timestamp <= kickoff")
        .selectExpr(
            "game_id",
            "book",
            f"int((unix_micros(kickoff) - unix_micros(line_timestamp)) DIV {to_micros(timedelta(days=1))}) AS days_before",
            "stack(2, 'home', home_moneyline, home_chance, 'away', away_moneyline, 1 - home_chance) "
            "AS (side, odds, chance)",
        )
    )
    expected_return = F.col("chance") * (1 + winnings("odds"))
    group_cols = ("book", "side", "days_before")
    return (
        bets.filter(is_valid_odds("odds"))
        .groupBy(*group_cols, "game_id")
        .agg(
            F.count("*").alias("bets"),
            F.count_if(expected_return > BREAK_EVEN).alias("good"),
            F.avg(expected_return).alias("value"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("bets").alias("bets"),
            F.count("*").alias("games"),
            F.sum("good").alias("value_bets"),
            F.avg("value").alias("mean_value"),
        )
    )


def book_margins(lines: DataFrame, props: DataFrame) -> DataFrame:
    """Aggregate the overround (sum of both sides' implied probabilities) per book, market and season."""

    def compute_overrounds(
        quotes: DataFrame, market: Column, odds_col: str, opposite_odds_col: str
    ) -> DataFrame:
        overround = implied_probability(odds_col) + implied_probability(
            opposite_odds_col
        )
        return quotes.select(
            "book", market.alias("market"), "season", overround.alias("overround")
        )

    return (
        union_by_name(
            compute_overrounds(
                lines, F.lit("moneyline"), "home_moneyline", "away_moneyline"
            ),
            compute_overrounds(props, F.col("market"), "over_odds", "under_odds"),
        )
        .filter("overround IS NOT NULL")
        .groupBy("book", "market", "season")
        .agg(
            F.count("*").alias("quotes"),
            F.avg("overround").alias("mean_overround"),
            F.min("overround").alias("min_overround"),
            F.max("overround").alias("max_overround"),
        )
    )
