"""Rating, estimation and prediction jobs. Trained models log their holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.models import forecasts, intervals, linkage, profiles, team_ratings
from hashmark.models.adjusted_yards import adjusted_yards
from hashmark.models.identity_clusters import identity_clusters
from hashmark.models.positions import infer_positions
from hashmark.models.season_finish import project_finish
from hashmark.models.suspect_quotes import suspect_quotes
from hashmark.plans.inputs import DEFAULT_RUN, games, build_settled_props
from hashmark.settings import LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.sources.snapshot import Snapshot


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by scoring margin, adjusted for strength of schedule."""
    return team_ratings.power_ratings(games(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Elo ratings for each team."""
    return team_ratings.elo_ratings(games(spark, data_dir))


def project_season_finish(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Project each team's wins in the current season and its probability of finishing first in its league."""
    return project_finish(games(spark, data_dir), settings.roster_season)


def opponent_adjusted_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's receiving yards per game against an average defense."""
    return adjusted_yards(Snapshot(spark, data_dir).facts)


def over_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals for over rates by market and time slot to separate slot effects from noise."""
    return intervals.over_rate_intervals(build_settled_props(spark, data_dir))


def similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player-season, find the five most similar seasons by other players."""
    return profiles.similar_seasons(
        profiles.season_profiles(Snapshot(spark, data_dir).facts)
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player-seasons into six usage archetypes."""
    return profiles.archetypes(
        profiles.season_profiles(Snapshot(spark, data_dir).facts)
    )


def forecast_player_yards(
    spark: SparkSession, data_dir: str, first_held_out_season: int = 2014
) -> DataFrame:
    """Forecast a player's yards in each game from their history, opponent and time slot."""
    return forecasts.forecast_yards(
        Snapshot(spark, data_dir).facts, first_held_out_season
    )


def predict_prop_overs(
    spark: SparkSession, data_dir: str, first_held_out_season: int = 2014
) -> DataFrame:
    """Predict the probability that a player goes over their closing prop line."""
    facts = Snapshot(spark, data_dir).facts
    return forecasts.predict_overs(
        build_settled_props(spark, data_dir), facts, first_held_out_season
    )


def predict_home_wins(
    spark: SparkSession, data_dir: str, first_held_out_season: int = 2016
) -> DataFrame:
    """Predict each game's home win probability using only past results."""
    return forecasts.predict_home_wins(games(spark, data_dir), first_held_out_season)


def infer_missing_positions(
    spark: SparkSession, data_dir: str, first_held_out_season: int = 2017
) -> DataFrame:
    """Infer positions from statistics for rows that the fact load drops because the position is missing."""
    return infer_positions(Feeds(spark, data_dir).stats, first_held_out_season)


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roster ids that may refer to the same person."""
    return identity_clusters(Feeds(spark, data_dir).rosters)


def player_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link player records across statistics, rosters, facts and props to one master id per person."""
    feeds = Feeds(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    records = linkage.player_records(
        feeds.stats, feeds.rosters, snapshot.facts, snapshot.props
    )
    return linkage.link_records(records, snapshot.facts)


def suspect_quote_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and prop quotes that are likely feed errors or stale, each with a reason."""
    snapshot = Snapshot(spark, data_dir)
    return suspect_quotes(snapshot.lines, snapshot.props)
