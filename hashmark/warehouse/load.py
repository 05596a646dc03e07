"""Load the landed feeds into the six warehouse tables."""

import logging
from functools import partial, reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.games import is_game_of_season
from hashmark.functions.players import is_surrogate
from hashmark.operators.conform import all_not_null, matches_any_prefix
from hashmark.operators.keyed import union_by_name
from hashmark.reports.loads import summary_counts
from hashmark.schemas import (
    FACTS,
    LINES,
    PLAYERS,
    PROPS,
    STAR_SCHEMA,
    TEAMS,
    TIME_SLOTS,
    TableSpec,
)
from hashmark.session import run_concurrently
from hashmark.settings import LoadMode, LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.sources.odds_documents import (
    ParsedResponses,
    parse_polls,
    quarantine_malformed,
)
from hashmark.storage import Location, materialize, write_and_reload
from hashmark.transforms import dimensions
from hashmark.transforms.batches import Batches
from hashmark.transforms.facts import with_derived_fact_columns, summarise_stats
from hashmark.transforms.games import GAME_KEY
from hashmark.transforms.identity import (
    ROSTER_REQUIRED,
    id_changes,
    repairable_facts,
    apply_id_changes,
)
from hashmark.transforms.lines import first_quotes
from hashmark.transforms.props import (
    event_games,
    estimate_pairing_partitions,
    player_props,
)
from hashmark.warehouse.catalog import Warehouse
from hashmark.warehouse.table import RowSelector, KeyedTable, StagedChange, keep_all

log = logging.getLogger(__name__)


def run_load(
    feeds: Feeds, warehouse: Warehouse, settings: LoadSettings
) -> dict[str, int]:
    """Load all warehouse tables and return the row counts of every stage.

    All six changes are staged and audited before any is published, so a bad feed leaves the
    warehouse unchanged. The load is idempotent and can be rerun after an interruption at any point.
    """
    warehouse.migrate()
    load = WarehouseLoad(Batches(feeds, settings).with_stored("games", "identities"))
    steps = (
        (load.stage_time_slots, TIME_SLOTS),
        (load.stage_teams, TEAMS),
        (load.stage_players, PLAYERS),
        (load.stage_facts, FACTS),
        (load.stage_lines, LINES),
        (load.stage_props, PROPS),
    )
    for change in run_concurrently(
        feeds.spark, *(partial(stage, warehouse.table(spec)) for stage, spec in steps)
    ):
        change.publish()

    load.record(
        repaired_weeks=repair_surrogate_ids(
            warehouse.table(FACTS), load.batches.identities
        )
    )
    run_concurrently(
        feeds.spark, *(partial(warehouse.refresh, spec) for spec in STAR_SCHEMA)
    )
    return dict(sorted(load.counts.items()))


def repair_surrogate_ids(facts: KeyedTable, identities: DataFrame) -> int:
    """Replace stored surrogate ids that now resolve, and return the number of week partitions rewritten."""
    repairable = materialize(
        repairable_facts(facts.read(), identities), "repairable-facts"
    )
    affected_partitions = facts.partitions_of(repairable)
    if affected_partitions:
        existing_facts = facts.read(affected_partitions)
        repaired = apply_id_changes(
            existing_facts.filter(is_surrogate("player_id")),
            id_changes(existing_facts, repairable),
        )
        # Rows with a real id are already partitioned by week, so they are rewritten without a shuffle.
        updated_facts = union_by_name(
            existing_facts.filter(~is_surrogate("player_id")),
            repaired.hint("rebalance", *facts.spec.partition_by),
        )
        facts.stage_as_split(updated_facts, affected_partitions).publish()
    return len(affected_partitions)


class WarehouseLoad:
    """The steps of a single load. Each stages and audits one table's change and updates ``counts``."""

    def __init__(self, batches: Batches):
        self.batches = batches
        self.feeds = batches.feeds
        self.settings = batches.settings
        self.counts: dict[str, int] = {}
        # Computed up front from a few columns, so the full-width scans read only these weeks.
        self._weeks = (
            batches.recent_weeks() if self.settings.mode.recent_weeks_only else None
        )
        self._stored_summaries: DataFrame | None = None
        self._storing = Lock()

    def record(self, **counts: int) -> None:
        self.counts.update(counts)
        log.info(", ".join(f"{name}: {count:,}" for name, count in counts.items()))

    def stage_facts(self, table: KeyedTable) -> StagedChange:
        """Stage the facts. Feed rows missing a season or game key are quarantined alongside the table's changes."""
        summaries = self._summaries()
        selected_summaries = _filter_wanted_summaries(summaries)

        def stage_and_audit() -> StagedChange:
            facts = with_derived_fact_columns(
                selected_summaries.filter("is_complete AND is_kept"), self.settings
            )
            if self.settings.mode is LoadMode.DAILY:
                change = table.stage_replace(
                    self._stamped(facts, table.spec), self._weeks
                )
            else:
                change = self._stage_history(table, facts)
            return self._audited(change, selected_summaries.filter("NOT is_complete"))

        quarantine_folder = table.publisher.new_change()
        change, counts, *_ = run_concurrently(
            self.feeds.spark,
            stage_and_audit,
            summary_counts(summaries).first,
            lambda: self._keep(
                self.feeds.schedule.filter(~all_not_null(GAME_KEY)),
                quarantine_folder,
                "schedules",
            ),
            lambda: self._keep(
                summaries.filter("season IS NULL"), quarantine_folder, "weekly_stats"
            ),
        )
        self.record(
            **counts.asDict(), fact_rows=self.counts[f"{table.spec.name}.written"]
        )
        return change

    def stage_players(self, table: KeyedTable, with_facts: bool = True) -> StagedChange:
        """Stage a player upsert from the latest statistics or the current rosters, then from all rosters.

        The aggregated statistics are materialized only if ``with_facts`` is set, so other runs never
        read the measure columns.
        """
        incomplete = self._incomplete_rosters()
        if self.settings.current_roster_only:
            latest_players = self._current_players()
            # The current players already include the current season's roster rows with a null id.
            incomplete = incomplete.filter(
                f"player_id IS NOT NULL OR season <> {self.settings.roster_season}"
            )
        else:
            summaries = self._summaries() if with_facts else self._grouped_stats()
            latest_players = dimensions.latest_players(
                _filter_wanted_summaries(summaries).withColumnRenamed(
                    "team_abbr", "team"
                )
            )
        change = table.stage_upsert(
            latest_players, dimensions.first_roster_players(self.batches.rosters)
        )
        return self._audited(change, dimensions.as_players(incomplete))

    def stage_roster_players(self, table: KeyedTable) -> StagedChange:
        change = table.stage_upsert(
            dimensions.first_roster_players(self.batches.rosters)
        )
        return self._audited(change, dimensions.as_players(self._incomplete_rosters()))

    def stage_current_players(self, table: KeyedTable) -> StagedChange:
        return self._audited(table.stage_upsert(self._current_players()))

    def stage_teams(self, table: KeyedTable) -> StagedChange:
        return self._audited(
            table.stage_upsert(dimensions.team_names(self.feeds.teams))
        )

    def stage_time_slots(self, table: KeyedTable) -> StagedChange:
        return self._audited(
            table.stage_upsert(dimensions.time_slots(self.feeds.spark))
        )

    def stage_lines(self, table: KeyedTable) -> StagedChange:
        return self._audited(
            self._stage_history(table, self.batches.quotes, first_quotes)
        )

    def stage_props(self, table: KeyedTable) -> StagedChange:
        """Stage the props. Malformed responses are skipped and quarantined in the change's folder for inspection."""

        def match_polls() -> tuple[ParsedResponses, DataFrame]:
            polls = quarantine_malformed(
                parse_polls(self.feeds.polls, once=False), "polls"
            )
            return polls, materialize(
                event_games(self.batches.matches(polls.sound)), "event-games"
            )

        def validate_fetches() -> ParsedResponses:
            return quarantine_malformed(self.batches.documents, "fetches")

        (polls, games_by_event), fetches = run_concurrently(
            self.feeds.spark, match_polls, validate_fetches
        )
        self.record(
            broken_polls=polls.broken_count, broken_fetches=fetches.broken_count
        )
        props = player_props(
            fetches.sound,
            games_by_event,
            self.settings,
            estimate_pairing_partitions(fetches.sound),
        )
        change = self._stage_history(table, props)
        if polls.broken_count or fetches.broken_count:
            union_by_name(fetches.broken, polls.broken).write.parquet(
                (change.folder / "broken_answers").path
            )
        return self._audited(change)

    def _summaries(self) -> DataFrame:
        """Return aggregated stats with resolved ids and time slots, materialized once for facts, players and counts."""
        with self._storing:
            if self._stored_summaries is None:
                self._stored_summaries = materialize(
                    self._grouped_stats(), "statistics"
                )
            return self._stored_summaries

    def _grouped_stats(self) -> DataFrame:
        stats = self.batches.placed_stats
        if self._weeks is not None:
            stats = stats.filter(
                matches_any_prefix(("season", "week"), [*self._weeks, (None,)])
            )
        return summarise_stats(stats)

    def _incomplete_rosters(self) -> DataFrame:
        return self.batches.rosters.filter(~all_not_null(ROSTER_REQUIRED))

    def _current_players(self) -> DataFrame:
        return dimensions.current_players(
            self.feeds.rosters, self.settings.roster_season
        )

    def _stage_history(
        self, table: KeyedTable, df: DataFrame, choose: RowSelector = keep_all
    ) -> StagedChange:
        df = self._stamped(df, table.spec)
        conflict_filter = self._could_collide(table.spec)
        if self.settings.mode is LoadMode.REPLACE:
            return table.stage_replace(
                df,
                [(season,) for season in self.settings.seasons],
                conflict_filter,
                choose,
            )
        return table.stage_insert(df, conflict_filter, choose=choose)

    def _could_collide(self, spec: TableSpec) -> Column:
        """Return a predicate for existing rows whose keys could conflict with this load.

        It uses only key columns, since a stored quote's season may be null or wrong.
        """
        if "season" in spec.key:
            return F.col("season").isin(*self.settings.seasons)
        return reduce(
            or_,
            (
                is_game_of_season(F.col("game_id"), season)
                for season in self.settings.seasons
            ),
        )

    def _stamped(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        return df.withColumn(
            "load_ts",
            F.lit(self.settings.utc_run_time.isoformat()).cast(spec.columns["load_ts"]),
        )

    def _audited(
        self, change: StagedChange, incomplete: DataFrame | None = None
    ) -> StagedChange:
        if incomplete is not None:
            change.put_aside(incomplete)
        table_name = change.table.spec.name
        self.record(
            **{
                f"{table_name}.{metric}": count
                for metric, count in change.audit()._asdict().items()
            }
        )
        return change

    def _keep(self, invalid_rows: DataFrame, folder: Location, feed_name: str) -> None:
        self.record(
            **{
                f"{feed_name}.set_aside": write_and_reload(
                    invalid_rows, folder / f"unusable_{feed_name}"
                ).count()
            }
        )


def _filter_wanted_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.filter("is_wanted AND listings IS NOT NULL")
