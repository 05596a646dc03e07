"""The six tables of the star schema: their columns, keys and file layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

Columns = Mapping[str, str]


def typed(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the given Spark SQL type."""
    return dict.fromkeys(names, data_type)


def ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    Key columns must be non-null, except those in ``nullable_key``, where null is a valid key value.
    ``partition_by`` lists the integer partition columns. Within a file, rows are ordered by
    ``sort_by``, and the columns in ``bloom_filters`` get a Parquet bloom filter.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    nullable_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.key if name not in self.nullable_key]

    def with_columns(self, columns: Columns) -> TableSpec:
        return replace(self, columns={**self.columns, **columns})

    def without(self, *names: str) -> TableSpec:
        return replace(
            self,
            columns={
                name: data_type
                for name, data_type in self.columns.items()
                if name not in names
            },
        )


# Measure columns in the weekly statistics feed.
FEED_MEASURES = (
    "passing_yards",
    "passing_tds",
    "interceptions",
    "attempts",
    "completions",
    "rushing_yards",
    "rushing_tds",
    "carries",
    "receptions",
    "receiving_yards",
    "receiving_tds",
    "sacks",
    "fumbles_recovered",
)
AVERAGED_MEASURES = (*FEED_MEASURES, "total_touchdowns")

# The fact column used to settle each prop market.
MARKET_MEASURES = {
    "player_pass_yds": "passing_yards_avg",
    "player_rush_yds": "rushing_yards_avg",
    "player_rec_yds": "receiving_yards_avg",
    "player_receptions": "receptions_avg",
}

# Identifies a book's market for one player and game, across all snapshots and alternate lines.
OFFER_KEY = ("game_id", "book", "player_name", "market")

TEAMS = TableSpec(
    "dim_team", typed("string", "team_abbr", "team_name"), key=("team_abbr",)
)

TIME_SLOTS = TableSpec(
    "dim_timeslot",
    {"timeslot_key": "smallint", "time_slot": "string"},
    key=("timeslot_key",),
)

PLAYERS = TableSpec(
    "dim_player",
    typed("string", "player_id", "player_name", "primary_position", "last_team"),
    key=("player_id",),
    sort_by=("player_id",),
)

FACTS = TableSpec(
    "fact_player_timeslot",
    {
        "game_id": "string",
        **typed("int", "season", "week"),
        **typed(
            "string",
            "team_abbr",
            "opponent_abbr",
            "time_slot",
            "player_id",
            "player_name",
            "position",
        ),
        **typed(
            "double",
            *(f"{name}_avg" for name in FEED_MEASURES if name != "fumbles_recovered"),
        ),
        **typed(
            "double",
            "def_interceptions_avg",
            "fumbles_recovered_avg",
            "total_touchdowns_avg",
        ),
        "games_played": "int",
        "season_range": "string",
        "current_roster_only": "boolean",
        "load_ts": "timestamp_ntz",
    },
    key=(
        "game_id",
        "season",
        "week",
        "team_abbr",
        "opponent_abbr",
        "time_slot",
        "player_id",
        "position",
    ),
    partition_by=("season", "week"),
    sort_by=("team_abbr", "opponent_abbr", "time_slot"),
    bloom_filters=("player_id", "game_id"),
)

LINES = TableSpec(
    "dim_vegas_lines",
    {
        "game_id": "string",
        **typed("int", "season", "week"),
        **typed("string", "book", "home_team", "away_team", "favorite_team"),
        **typed("double", "spread_open", "spread_close", "total_open", "total_close"),
        **typed("int", "home_moneyline", "away_moneyline"),
        "line_source": "string",
        **typed("timestamp", "line_timestamp", "load_ts"),
    },
    key=("game_id", "book", "line_timestamp"),
    partition_by=("season", "week"),
    sort_by=("game_id", "book", "line_timestamp"),
)

PROPS = TableSpec(
    "fact_player_prop_lines",
    {
        "game_id": "string",
        **typed("int", "season", "week", "seasonweek"),
        **typed("string", "book", "player_id", "player_name", "market"),
        "line_value": "double",
        **typed("int", "over_odds", "under_odds"),
        **typed("timestamp", "ts", "load_ts"),
    },
    key=(*OFFER_KEY, "line_value", "ts"),
    nullable_key=("line_value",),
    partition_by=("season", "week"),
    sort_by=("game_id", "book"),
)

STAR_SCHEMA = (TEAMS, TIME_SLOTS, PLAYERS, FACTS, LINES, PROPS)
