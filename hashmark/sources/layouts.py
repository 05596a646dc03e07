"""Map the providers' varying column names to one canonical schema per feed.

Each target column resolves to its first alias present in a file. Aliases are resolved per file,
not per row: a null in the selected column never falls back to another alias.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numbers import parse_number
from hashmark.functions.players import total_touchdowns
from hashmark.operators.conform import conform_to_schema
from hashmark.schemas import FEED_MEASURES, typed

# Accepted source column names, in priority order.
STATS_COLUMN_ALIASES = {
    "team": ("team", "recent_team", "player_team"),
    "opponent": ("opponent", "opponent_team"),
    "player_name": ("player_name", "player_display_name", "player"),
}
SCHEDULE_COLUMN_ALIASES = {"gameday": ("gameday", "game_date")}
LINE_COLUMN_ALIASES = {
    "season": ("season",),
    "week": ("week", "week_number"),
    "home_team": ("home_team", "team_home", "home"),
    "away_team": ("away_team", "team_away", "away"),
    "book": ("provider", "book", "sportsbook"),
    "spread_open": ("spread_open", "spreadline_open", "spread_opening"),
    "spread_close": ("spread_close", "spreadline_close", "spread_closing", "spread"),
    "total_open": ("total_open", "total_opening"),
    "total_close": ("total_close", "total_closing", "total"),
    "favorite_team": ("favorite", "favorite_team"),
    "home_moneyline": ("home_moneyline", "ml_home"),
    "away_moneyline": ("away_moneyline", "ml_away"),
    "line_timestamp": ("timestamp", "line_timestamp", "updated_at"),
}

STATS_SCHEMA = {
    "stat_seq": "bigint",
    **typed("string", "player_id", "player_name", "position", "team", "opponent"),
    **typed("int", "season", "week"),
    **typed("double", *FEED_MEASURES),
}
SCHEDULE_SCHEMA = {
    "sched_seq": "bigint",
    **typed("int", "season", "week"),
    **typed("string", "home_team", "away_team", "gameday"),
    **typed("int", "home_score", "away_score"),
}
LINE_SCHEMA = {
    "line_seq": "bigint",
    **typed("string", *LINE_COLUMN_ALIASES),
    **typed("int", "season", "week"),
}
ROSTER_SCHEMA = {
    "roster_seq": "bigint",
    "season": "int",
    **typed("string", "player_id", "player_name", "team", "position"),
}
TEAM_SCHEMA = {"team_seq": "bigint", **typed("string", "team_abbr", "team_name")}


class MissingColumnError(ValueError):
    """Raised when a feed has none of the accepted names for a required column."""

    def __init__(self, feed: str, column: str, accepted_names: Sequence[str]):
        super().__init__(
            f"the {feed} feed has no {column} column; accepted names: {', '.join(accepted_names)}"
        )
        self.column = column


def bind_stats(feed: DataFrame) -> DataFrame:
    """Conform weekly statistics to ``STATS_SCHEMA`` and add ``total_touchdowns``. Missing measures are null."""
    resolved_df = _resolve_column_aliases(feed, STATS_COLUMN_ALIASES)
    _require_columns(
        resolved_df,
        "statistics",
        ["stat_seq", "season", "week", *STATS_COLUMN_ALIASES],
        STATS_COLUMN_ALIASES,
    )
    string_measures = [
        name
        for name, data_type in resolved_df.dtypes
        if name in FEED_MEASURES and data_type == "string"
    ]
    resolved_df = resolved_df.withColumns(
        {name: parse_number(name) for name in string_measures}
    )
    return conform_to_schema(resolved_df, STATS_SCHEMA).withColumn(
        "total_touchdowns", total_touchdowns()
    )


def bind_schedule(feed: DataFrame) -> DataFrame:
    """Conform games to ``SCHEDULE_SCHEMA``. Kickoffs are null if the feed has no date column."""
    _require_columns(
        feed, "schedule", ["sched_seq", "season", "week", "home_team", "away_team"]
    )
    return conform_to_schema(
        _resolve_column_aliases(feed, SCHEDULE_COLUMN_ALIASES), SCHEDULE_SCHEMA
    )


def bind_lines(feed: DataFrame) -> DataFrame:
    """Conform quotes to ``LINE_SCHEMA`` as unparsed strings. Aliased columns are optional and case-insensitive."""
    _require_columns(feed, "line", ["line_seq"])
    resolved_df = _resolve_column_aliases(feed, LINE_COLUMN_ALIASES, ignore_case=True)
    if dict(resolved_df.dtypes).get("line_timestamp") == "timestamp":
        timestamp_with_offset = F.date_format(
            "line_timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
        )
        resolved_df = resolved_df.withColumn("line_timestamp", timestamp_with_offset)
    return conform_to_schema(resolved_df, LINE_SCHEMA)


def bind_rosters(feed: DataFrame) -> DataFrame:
    _require_columns(
        feed, "roster", ["roster_seq", "season", "player_id", "player_name", "team"]
    )
    return conform_to_schema(feed, ROSTER_SCHEMA)


def bind_teams(feed: DataFrame) -> DataFrame:
    _require_columns(feed, "team", ["team_seq"])
    return conform_to_schema(feed, TEAM_SCHEMA)


def _resolve_column_aliases(
    feed: DataFrame, aliases: Mapping[str, Sequence[str]], ignore_case: bool = False
) -> DataFrame:
    source_cols = {
        column.lower() if ignore_case else column: column for column in feed.columns
    }
    resolved_cols = {}
    for target, accepted_names in aliases.items():
        matches = [source_cols[name] for name in accepted_names if name in source_cols]
        if matches:
            resolved_cols[target] = F.col(matches[0])
    return feed.withColumns(resolved_cols)


def _require_columns(
    feed: DataFrame,
    feed_name: str,
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> None:
    for column in columns:
        if column not in feed.columns:
            raise MissingColumnError(
                feed_name, column, (aliases or {}).get(column, [column])
            )
