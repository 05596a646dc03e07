"""Reporting jobs for spreads, totals and moneylines."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.inputs import games
from hashmark.reports import closing, movement
from hashmark.sources.snapshot import Snapshot


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sportsbook's last quote before kickoff for every game."""
    return closing.closing_lines(
        Snapshot(spark, data_dir).lines, games(spark, data_dir)
    )


def book_line_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sportsbook's closing line with the consensus and flag the best prices."""
    return closing.book_comparison(closing_lines(spark, data_dir))


def team_spread_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record against the closing spread."""
    return closing.spread_records(
        closing_lines(spark, data_dir), games(spark, data_dir)
    )


def timeslot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise over/under results against the closing total by time slot."""
    return closing.timeslot_totals(
        closing_lines(spark, data_dir), games(spark, data_dir)
    )


def moneyline_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual home win rates with the probabilities implied by closing moneylines."""
    return closing.moneyline_calibration(
        closing_lines(spark, data_dir), games(spark, data_dir)
    )


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure moneyline value against the closing consensus, by sportsbook and lead time."""
    return closing.closing_line_value(
        Snapshot(spark, data_dir).lines, closing_lines(spark, data_dir)
    )


def book_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sportsbook's margin on moneylines and player props."""
    snapshot = Snapshot(spark, data_dir)
    return closing.book_margins(snapshot.lines, snapshot.props)


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sportsbook's spread movement over a game's full quote history."""
    return movement.line_movement(Snapshot(spark, data_dir).lines)


def steam_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spread moves that follow the same move at other sportsbooks, and identify which moved first."""
    return movement.steam_moves(Snapshot(spark, data_dir).lines)


def moneyline_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the times when the active moneylines offered an arbitrage opportunity."""
    return movement.moneyline_arbitrage(Snapshot(spark, data_dir).lines)
