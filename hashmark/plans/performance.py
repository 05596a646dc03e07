"""Reporting jobs for player and team performance."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.inputs import games, resolve_output_folder
from hashmark.reports import closing, players, teams
from hashmark.sources.feeds import Feeds
from hashmark.sources.snapshot import Snapshot
from hashmark.transforms.dimensions import team_names
from hashmark.warehouse.table import KeyedTable


def player_game_dashboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the denormalised dashboard table: facts enriched with names, venue, result and closing line."""
    snapshot = Snapshot(spark, data_dir)
    calendar = games(spark, data_dir)
    consensus = closing.consensus(closing.closing_lines(snapshot.lines, calendar))
    names = team_names(Feeds(spark, data_dir).teams)
    table = KeyedTable.for_writing(
        resolve_output_folder(spark, folder), teams.DASHBOARD
    )
    table.stage_overwrite(
        teams.dashboard(snapshot.facts, snapshot.players, names, calendar, consensus)
    ).publish()
    return table.read()


def player_timeslot_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's averages by broadcast slot with their overall averages."""
    return players.timeslot_splits(Snapshot(spark, data_dir).facts)


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling form and season-to-date total by week."""
    return players.rolling_form(Snapshot(spark, data_dir).facts)


def player_season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's within-season trend and season-over-season change."""
    return players.season_trends(Snapshot(spark, data_dir).facts)


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by season, position and measure."""
    return players.leaderboards(Snapshot(spark, data_dir).facts)


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each player's team history, which is lost when the player dimension is overwritten."""
    return players.team_stints(Snapshot(spark, data_dir).facts)


def touchdown_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive appearances in which a player scored a touchdown."""
    return players.touchdown_streaks(Snapshot(spark, data_dir).facts)


def approx_yardage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper yardage quantiles by position and time slot."""
    return players.yardage_quantiles(Snapshot(spark, data_dir).facts)


def team_timeslot_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by season, team and time slot, with subtotals for drill-down."""
    return teams.timeslot_rollup(Snapshot(spark, data_dir).facts)


def defense_vs_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank defenses by yards allowed to each position."""
    return teams.defense_vs_position(Snapshot(spark, data_dir).facts)


def matchup_slot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each team's history by opponent and time slot, including its top player."""
    return teams.matchup_history(Snapshot(spark, data_dir).facts)


def rest_and_venue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean yards by time slot, venue and days of rest to separate their effects."""
    return teams.rest_and_venue_splits(
        Snapshot(spark, data_dir).facts, games(spark, data_dir)
    )
