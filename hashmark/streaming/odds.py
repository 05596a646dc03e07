"""Streaming ingestion of game lines and player props from the raw feeds."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.keyed import union_by_name, anti_join
from hashmark.schemas import LINES, PROPS, Columns, TableSpec, typed
from hashmark.session import run_concurrently
from hashmark.sources.layouts import bind_lines
from hashmark.sources.odds_documents import (
    EVENT_ODDS_SCHEMA,
    FETCH_SCHEMA,
    POLL_SCHEMA,
    parse_fetches,
    parse_polls,
)
from hashmark.storage import Location
from hashmark.streaming.job import StreamingJob, cached
from hashmark.transforms.batches import Batches
from hashmark.transforms.lines import game_lines
from hashmark.transforms.props import (
    EVENT_KEY,
    FETCHED_PROPS,
    event_games,
    player_props,
)
from hashmark.warehouse.table import KeyedTable

log = logging.getLogger(__name__)

# Partition by poll ID range, so a batch touches few partitions even if it includes some late polls.
POLLS_PER_RANGE = 1024
POLL_RANGES = 1024


def _poll_range_table_spec(
    name: str,
    columns: Columns,
    key: tuple[str, ...],
    nullable_key: tuple[str, ...] = (),
) -> TableSpec:
    columns = {"poll_id": "bigint", **columns, "poll_range": "int"}
    return TableSpec(
        name,
        columns,
        key,
        nullable_key,
        partition_by=("poll_range",),
        sort_by=("poll_id",),
    )


def _with_poll_range(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "poll_range", F.expr(f"int(pmod(poll_id DIV {POLLS_PER_RANGE}, {POLL_RANGES}))")
    )


# A row with null event_id and game_id marks the poll itself as received.
EVENT_GAMES = _poll_range_table_spec(
    "event_games",
    {
        **typed("string", "event_id", "game_id"),
        **typed("int", "season", "week"),
        "ts": "timestamp",
    },
    key=(*EVENT_KEY, "game_id"),
    nullable_key=("event_id", "game_id"),
)
PENDING_FETCHES = _poll_range_table_spec(
    "waiting_fetches",
    {"fetch_id": "bigint", "event_id": "string", "document": EVENT_ODDS_SCHEMA},
    key=("fetch_id",),
)
MALFORMED_RESPONSES = _poll_range_table_spec(
    "broken_answers",
    {"fetch_id": "bigint", "body": "string"},
    key=("poll_id", "fetch_id"),
    nullable_key=("fetch_id",),
)


class LiveLines(StreamingJob):
    """Inserts only quotes whose key is not already in the table, which makes batch retries idempotent.

    The key lookup scans only the week partitions present in the batch. ``root`` may be a warehouse,
    provided no other load writes to its lines table concurrently.
    """

    spec = LINES

    def __init__(self, root: Location, batches: Batches):
        super().__init__(root)
        self._settings = batches.settings
        self._games = batches.with_stored("games").games

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        feed_df = bind_lines(batch_df)
        existing_df = self.table.read(self.table.partitions_of(feed_df))
        new_lines_df = anti_join(
            game_lines(feed_df, self._games, self._settings), existing_df, LINES.key
        )
        change = self.table.stage_append(
            new_lines_df.withColumn("load_ts", F.current_timestamp())
        )
        log.info("batch %d: %d lines written, %d set aside", batch_id, *change.count())
        change.publish()


class LiveProps(StreamingJob):
    """Joins a stream of polls to a stream of fetches, regardless of arrival order or delay.

    Polls and their matched events are kept in a state table. A document that arrives before its poll
    is buffered in a pending table until its props are written. Each prop retains its ``fetch_id``, so
    a late row with a lower ID can still replace it. Every step is idempotent.
    """

    spec = replace(FETCHED_PROPS, name="live_props")

    def __init__(self, root: Location, batches: Batches):
        super().__init__(root)
        self._batches = batches.with_stored("games", "aliases")

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_table, pending_table, malformed_table = (
            KeyedTable.for_writing(self.root, spec)
            for spec in (EVENT_GAMES, PENDING_FETCHES, MALFORMED_RESPONSES)
        )
        poll_ranges = events_table.partitions_of(_with_poll_range(batch_df))
        with (
            cached(
                parse_polls(batch_df.filter("fetch_id IS NULL").select(*POLL_SCHEMA))
            ) as polls_df,
            cached(
                parse_fetches(
                    batch_df.filter("fetch_id IS NOT NULL").select(*FETCH_SCHEMA)
                )
            ) as fetches_df,
        ):
            events_df = union_by_name(
                event_games(self._batches.matches(polls_df)), polls_df.select("poll_id")
            )
            events_table.stage_insert(
                _with_poll_range(events_df), partitions=poll_ranges
            ).publish()
            received_polls_df = events_table.read(poll_ranges)
            games_df = received_polls_df.filter("game_id IS NOT NULL")

            documents_df = union_by_name(
                _with_poll_range(fetches_df.filter("NOT is_broken")),
                pending_table.read(poll_ranges),
            )
            pending_df = documents_df.join(
                received_polls_df, "poll_id", "left_anti"
            ).dropDuplicates(["fetch_id"])
            malformed_df = union_by_name(
                *(
                    df.filter("is_broken").drop("document")
                    for df in (polls_df, fetches_df)
                )
            )
            pending_change, *_ = run_concurrently(
                self.root.spark,
                lambda: pending_table.stage_overwrite(pending_df, poll_ranges),
                lambda: self._merge(
                    player_props(documents_df, games_df, self._batches.settings),
                    games_df,
                ),
                lambda: malformed_table.stage_insert(
                    _with_poll_range(malformed_df), partitions=poll_ranges
                ).publish(),
            )
            pending_change.publish()

    def _merge(self, props_df: DataFrame, games_df: DataFrame) -> None:
        """Upsert props, keeping the lowest ``fetch_id`` per key. Only partitions with updates are rewritten."""
        existing_df = self.table.read(self.table.partitions_of(games_df)).alias(
            "stored"
        )
        join_condition = F.expr(
            " AND ".join(f"fresh.{name} <=> stored.{name}" for name in PROPS.key)
        )
        upserts_df = (
            props_df.alias("fresh")
            .join(existing_df, join_condition, "left")
            .filter("stored.fetch_id IS NULL OR fresh.fetch_id < stored.fetch_id")
            .selectExpr("fresh.*", "stored.fetch_id IS NOT NULL AS displaces")
        )
        with cached(upserts_df):
            updates_df = upserts_df.filter("displaces")
            partitions = self.table.partitions_of(updates_df)
            unchanged_df = anti_join(
                self.table.read(partitions), updates_df, PROPS.key, PROPS.nullable_key
            )
            self.table.stage_overwrite(
                union_by_name(unchanged_df, upserts_df), partitions
            ).publish()
