"""Build the game calendar from the schedule feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.games import game_id, time_slot
from hashmark.functions.times import parse_instant, parse_wall_clock
from hashmark.operators.conform import all_not_null
from hashmark.operators.keyed import last_per_key

GAME_KEY = ("season", "week", "home_team", "away_team")


def filter_seasons(df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    return df.filter(F.col("season").isin(*seasons))


def listed_games(schedule: DataFrame) -> DataFrame:
    """Return every valid schedule row, including superseded ones, with its game id, kickoff and time slot."""
    return _with_kickoff(_with_game_id(schedule))


def latest_games(schedule: DataFrame) -> DataFrame:
    """Return the latest listing of each game, so a rescheduled game has its final kickoff."""
    return _with_kickoff(
        last_per_key(_with_game_id(schedule), ["game_id"], "sched_seq")
    )


def game_calendar(schedule: DataFrame) -> DataFrame:
    """Return ``listed_games`` with each game's latest listing flagged ``is_latest``."""
    games = listed_games(schedule)
    latest = games.groupBy("game_id").agg(F.max("sched_seq").alias("sched_seq"))
    flags = latest.select("sched_seq", F.lit(True).alias("is_latest"))
    return games.join(flags, "sched_seq", "left").fillna({"is_latest": False})


def explode_by_team(games: DataFrame) -> DataFrame:
    """Explode each game into one row per ``team``, with ``is_home``, ``opponent`` and ``margin``."""
    return games.withColumn(
        "home_margin", F.expr("bigint(home_score) - away_score")
    ).selectExpr(
        "* EXCEPT (home_team, away_team, home_score, away_score, home_margin)",
        """inline(array(
            struct(true AS is_home, home_team AS team, away_team AS opponent, home_margin AS margin),
            struct(false AS is_home, away_team AS team, home_team AS opponent, -home_margin AS margin)
        ))""",
    )


def filter_completed_games(games: DataFrame) -> DataFrame:
    return games.filter(all_not_null(["home_score", "away_score"]))


def _with_game_id(schedule: DataFrame) -> DataFrame:
    return schedule.filter(all_not_null(GAME_KEY)).withColumn(
        "game_id", game_id(*GAME_KEY)
    )


def _with_kickoff(games: DataFrame) -> DataFrame:
    return games.select(
        "sched_seq",
        "game_id",
        *GAME_KEY,
        parse_instant("gameday").alias("kickoff"),
        time_slot(parse_wall_clock("gameday")).alias("time_slot"),
        "home_score",
        "away_score",
    )
