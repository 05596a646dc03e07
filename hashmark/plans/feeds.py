"""Jobs that transform raw feeds into rows ready for loading."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.inputs import DEFAULT_RUN, batches
from hashmark.settings import LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.sources.odds_documents import (
    explode_events,
    parse_fetches,
    parse_polls,
    explode_outcomes,
    quarantine_malformed,
)
from hashmark.transforms import dimensions, games
from hashmark.transforms.facts import join_schedule_listings, average_by_name_variant
from hashmark.transforms.lines import clean_quotes
from hashmark.transforms.props import pair_sides


def game_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule row with its game id, kickoff and broadcast slot."""
    return games.game_calendar(Feeds(spark, data_dir).schedule)


def schedule_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each schedule row into one row per team, with opponent and scoring margin."""
    return games.explode_by_team(games.listed_games(Feeds(spark, data_dir).schedule))


def slotted_player_stats(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Join weekly player statistics to their game and time slot."""
    load_batches = batches(spark, data_dir, settings)
    return join_schedule_listings(load_batches.stats, load_batches.games).select(
        *("stat_seq", "sched_seq", "is_home", "game_id", "season", "week"),
        *(
            "team",
            "opponent",
            "time_slot",
            "player_name",
            "position",
            "total_touchdowns",
        ),
    )


def roster_identity_map(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the most frequent roster id for each name, team and position."""
    return batches(spark, data_dir, settings).identities


def resolve_player_ids(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each statistics row's player id and its source: feed, roster or surrogate."""
    return batches(spark, data_dir, settings).identified_stats.select(
        "stat_seq", "player_id", "id_source"
    )


def player_game_averages(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Average statistics by game and name variant, including variants that the fact load discards."""
    return average_by_name_variant(batches(spark, data_dir, settings).slotted_stats)


def latest_player_snapshot(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each player as of their latest game. Unlike the player dimension, this has their latest team."""
    return dimensions.latest_players(batches(spark, data_dir, settings).appearances)


def first_roster_players(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each player's first roster record, which is what a load stores in the player dimension."""
    return dimensions.first_roster_players(batches(spark, data_dir, settings).rosters)


def clean_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise sportsbook names and parse numbers and timestamps in the line feed."""
    return clean_quotes(Feeds(spark, data_dir).lines)


def team_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each known team name to its team code."""
    feeds = Feeds(spark, data_dir)
    return dimensions.team_aliases(feeds.teams, feeds.fallback_aliases)


def scan_odds_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the odds API's event lists, skipping malformed and redelivered responses."""
    return explode_events(
        quarantine_malformed(parse_polls(Feeds(spark, data_dir).polls), "polls").sound
    )


def match_events_to_games(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Match each odds event to a scheduled game by team names and date."""
    load_batches = batches(spark, data_dir, settings)
    return load_batches.matches(parse_polls(load_batches.feeds.polls)).drop(
        "snapshot_ts"
    )


def flatten_event_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten odds documents to one row per outcome, skipping malformed and redelivered responses."""
    return explode_outcomes(
        quarantine_malformed(
            parse_fetches(Feeds(spark, data_dir).fetches), "fetches"
        ).sound
    )


def pair_over_under(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Pair over and under odds by player and line in each document, including those with no matching game."""
    return pair_sides(
        explode_outcomes(parse_fetches(Feeds(spark, data_dir).fetches)), settings
    )
