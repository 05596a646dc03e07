"""Rows for the player, team and slot dimensions, and the lookup of team names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.games import TIME_SLOTS
from hashmark.functions.text import folded, trimmed
from hashmark.operators.conform import all_not_null
from hashmark.operators.keyed import first_per_key, last_per_key, union_by_name
from hashmark.schemas import PLAYERS
from hashmark.transforms.games import filter_seasons
from hashmark.transforms.identity import ROSTER_REQUIRED

RECENCY_ORDER = ("season", "week", "stat_seq")


def player_records_from_stats(slotted: DataFrame) -> DataFrame:
    """What each statistics row says about its player, with the ``RECENCY`` of that row."""
    return as_players(slotted, *RECENCY_ORDER).fillna({"player_name": "Unknown"})


def latest_players(slotted: DataFrame) -> DataFrame:
    """Each player as their latest statistics row describes them."""
    return last_per_key(
        player_records_from_stats(slotted), PLAYERS.key, *RECENCY_ORDER
    ).drop(*RECENCY_ORDER)


def first_roster_players(rosters: DataFrame) -> DataFrame:
    """Each player as their first complete roster row describes them, so maybe on an old team."""
    complete = as_players(rosters.filter(all_not_null(ROSTER_REQUIRED)), "roster_seq")
    return first_per_key(complete, PLAYERS.key, "roster_seq").drop("roster_seq")


def current_players(rosters: DataFrame, season: int) -> DataFrame:
    """Each player's last roster row of ``season``. Rows without an id all stay, to be set aside."""
    listed = as_players(filter_seasons(rosters, [season]), "roster_seq")
    known = last_per_key(
        listed.filter("player_id IS NOT NULL"), PLAYERS.key, "roster_seq"
    )
    return union_by_name(known, listed.filter("player_id IS NULL")).drop("roster_seq")


def team_names(teams: DataFrame) -> DataFrame:
    """Each code with its newest name. Rows without a code all stay, to be set aside."""
    named = last_per_key(
        _deduplicate_team_names(teams.filter("team_abbr IS NOT NULL")),
        ["team_abbr"],
        "team_seq",
    )
    return union_by_name(named, teams.filter("team_abbr IS NULL")).drop("team_seq")


def team_aliases(teams: DataFrame, fallback_aliases: DataFrame) -> DataFrame:
    """The code of every known team name. The feed outranks the hand-kept aliases."""
    from_feed = _deduplicate_team_names(
        teams.filter(all_not_null(["team_abbr", "team_name"]))
    ).select(
        folded("team_name").alias("alias_name"),
        F.upper(trimmed("team_abbr")).alias("team_abbr"),
        F.lit("feed").alias("origin"),
        "team_seq",
    )
    candidates = union_by_name(
        from_feed, fallback_aliases.withColumn("origin", F.lit("fallback"))
    )
    return last_per_key(
        candidates, ["alias_name"], F.col("origin") == "feed", "team_seq"
    ).drop("team_seq")


def time_slots(spark: SparkSession) -> DataFrame:
    rows = ", ".join(f"({slot.key}S, '{slot.name}')" for slot in TIME_SLOTS)
    return spark.sql(f"VALUES {rows} AS slots (timeslot_key, time_slot)")


def as_players(rows: DataFrame, *order: str) -> DataFrame:
    """Statistics or roster rows under the player dimension's column names."""
    return rows.selectExpr(
        "player_id",
        "player_name",
        "position AS primary_position",
        "team AS last_team",
        *order,
    )


def _deduplicate_team_names(teams: DataFrame) -> DataFrame:
    """Repeating an old pair of code and name doesn't make it new again."""
    return teams.groupBy("team_abbr", "team_name").agg(
        F.min("team_seq").alias("team_seq")
    )
