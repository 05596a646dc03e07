"""Data quality checks for the feeds and warehouse tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.keyed import union_by_name
from hashmark.plans.inputs import DEFAULT_RUN, batches, games, resolve_output_folder
from hashmark.reports import integrity, loads
from hashmark.schemas import FACTS
from hashmark.settings import LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.sources.snapshot import Snapshot
from hashmark.storage import write_and_reload
from hashmark.transforms.games import listed_games

log = logging.getLogger(__name__)


def load_metrics(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Count rows at each load stage to help diagnose an empty or unexpectedly small table."""
    return loads.load_metrics(batches(spark, data_dir, settings))


def quarantine_feed_rows(
    spark: SparkSession,
    data_dir: str,
    settings: LoadSettings = DEFAULT_RUN,
    folder: str | None = None,
) -> DataFrame:
    """Write rejected feed rows to quarantine and return each with its rejection reason."""
    rejected = write_and_reload(
        loads.rejected_rows(batches(spark, data_dir, settings)),
        resolve_output_folder(spark, folder) / "rejected",
    )
    for source, reason, count in sorted(
        rejected.groupBy("source", "reason").count().collect()
    ):
        log.info("%s: %d rows rejected for %s", source, count, reason)
    return rejected.drop("raw")


def odds_fetch_audit(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Report each odds request's outcome to identify malformed, unmatched and wasted fetches."""
    return loads.fetch_audit(batches(spark, data_dir, settings))


def stat_corrections(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Compare stored facts with a fresh load to find corrections that append mode would miss."""
    snapshot = Snapshot(spark, data_dir)
    measures = [
        name for name in snapshot.as_stored(FACTS).columns if name.endswith("_avg")
    ]
    return integrity.corrections(
        snapshot.facts, batches(spark, data_dir, settings).facts, measures
    )


def star_schema_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned player, team and game foreign keys in the stored tables."""
    snapshot = Snapshot(spark, data_dir)
    feeds = Feeds(spark, data_dir)
    facts, players = snapshot.facts, snapshot.players
    team_codes = feeds.teams.select("team_abbr")
    game_ids = listed_games(feeds.schedule).select("game_id")
    return union_by_name(
        integrity.orphans(
            facts, "stored_facts", "player_id", players.select("player_id")
        ),
        integrity.orphans(facts, "stored_facts", "team_abbr", team_codes),
        integrity.orphans(facts, "stored_facts", "opponent_abbr", team_codes),
        integrity.orphans(players, "stored_players", "last_team", team_codes),
        integrity.orphans(facts, "stored_facts", "game_id", game_ids),
        integrity.orphans(snapshot.lines, "stored_lines", "game_id", game_ids),
        integrity.orphans(snapshot.props, "stored_props", "game_id", game_ids),
    )


def game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data coverage for each scheduled game to find gaps that need a reload."""
    snapshot = Snapshot(spark, data_dir)
    return integrity.coverage(
        games(spark, data_dir), snapshot.facts, snapshot.lines, snapshot.props
    )
