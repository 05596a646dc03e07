"""Apply the transforms to the source feeds to build the DataFrames for a single load."""

from copy import copy
from functools import cached_property, partial
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.keyed import lookup_join
from hashmark.session import run_concurrently
from hashmark.settings import LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.sources.odds_documents import explode_events, parse_fetches, parse_polls
from hashmark.storage import materialize
from hashmark.transforms.dimensions import team_aliases
from hashmark.transforms.facts import (
    filter_to_known_slots,
    filter_to_roster,
    assign_time_slots_keep_unmatched,
    player_facts,
    recent_weeks,
    roster_ids,
    assign_time_slots,
)
from hashmark.transforms.games import filter_seasons, listed_games
from hashmark.transforms.identity import identity_map, resolve_ids
from hashmark.transforms.lines import game_lines, scheduled_quotes
from hashmark.transforms.props import (
    event_games,
    match_events,
    player_props,
    filter_books_and_markets,
)


class Batches:
    """Lazily built DataFrames for each stage of a load, filtered to the configured seasons."""

    def __init__(self, feeds: Feeds, settings: LoadSettings):
        self.feeds = feeds
        self.settings = settings

    @cached_property
    def games(self) -> DataFrame:
        return listed_games(filter_seasons(self.feeds.schedule, self.settings.seasons))

    @cached_property
    def rosters(self) -> DataFrame:
        return filter_seasons(self.feeds.rosters, self.settings.seasons)

    @cached_property
    def identities(self) -> DataFrame:
        return identity_map(self.rosters)

    @cached_property
    def stats(self) -> DataFrame:
        return filter_seasons(self.feeds.stats, self.settings.seasons)

    @cached_property
    def identified_stats(self) -> DataFrame:
        return resolve_ids(self.stats, self.identities)

    @cached_property
    def slotted_stats(self) -> DataFrame:
        return assign_time_slots(self.identified_stats, self.games)

    @cached_property
    def placed_stats(self) -> DataFrame:
        """Statistics for configured or null seasons, with player ID, time slot if matched, and ``is_wanted`` flag."""
        stats_df = self.feeds.stats.filter(
            F.col("season").isin(*self.settings.seasons) | F.isnull("season")
        )
        resolved_df = resolve_ids(stats_df, self.identities)
        if not self.settings.current_roster_only:
            return assign_time_slots_keep_unmatched(resolved_df, self.games).withColumn(
                "is_wanted", F.lit(True)
            )
        roster_ids_df = roster_ids(
            self.feeds.rosters, self.settings.roster_season
        ).withColumn("is_wanted", F.lit(True))
        # Join time slots last so the downstream aggregation can reuse that join's partitioning.
        return assign_time_slots_keep_unmatched(
            lookup_join(resolved_df, roster_ids_df, ["player_id"], "left").fillna(
                {"is_wanted": False}
            ),
            self.games,
        )

    @cached_property
    def appearances(self) -> DataFrame:
        """The rows of ``slotted_stats`` without the game columns, for steps that need only player data."""
        return filter_to_known_slots(self.identified_stats, self.games)

    def recent_weeks(self) -> list[tuple[int, int]]:
        return recent_weeks(
            filter_to_known_slots(self.stats, self.games), self.settings.recent_weeks
        )

    def wanted_players(self, df: DataFrame) -> DataFrame:
        """Filter to players on the current roster if ``current_roster_only`` is enabled."""
        if not self.settings.current_roster_only:
            return df
        return filter_to_roster(df, self.feeds.rosters, self.settings.roster_season)

    @cached_property
    def facts(self) -> DataFrame:
        return player_facts(self.wanted_players(self.slotted_stats), self.settings)

    @cached_property
    def quotes(self) -> DataFrame:
        return scheduled_quotes(self.feeds.lines, self.games, self.settings)

    @cached_property
    def lines(self) -> DataFrame:
        return game_lines(self.feeds.lines, self.games, self.settings)

    @cached_property
    def aliases(self) -> DataFrame:
        return team_aliases(self.feeds.teams, self.feeds.fallback_aliases)

    def matches(self, parsed_polls_df: DataFrame) -> DataFrame:
        return match_events(explode_events(parsed_polls_df), self.aliases, self.games)

    @cached_property
    def documents(self) -> DataFrame:
        """All fetched odds documents, parsed on read and filtered to the configured books and markets."""
        return filter_books_and_markets(
            parse_fetches(self.feeds.fetches, once=False), self.settings
        )

    @cached_property
    def props(self) -> DataFrame:
        event_games_df = event_games(
            self.matches(parse_polls(self.feeds.polls, once=False))
        )
        return player_props(self.documents, event_games_df, self.settings)

    def with_stored(self, *lookups: Literal["games", "identities", "aliases"]) -> Self:
        """Return a copy with the given lookups materialized, so repeated joins do not recompute them."""
        batches = copy(self)
        tasks = [partial(materialize, getattr(self, name), name) for name in lookups]
        for name, df in zip(lookups, run_concurrently(self.feeds.spark, *tasks)):
            setattr(batches, name, df)
        return batches
