"""Game identifiers and broadcast slots."""

import calendar
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class TimeSlot(NamedTuple):
    key: int
    name: str
    weekday: int
    hours: range


# Broadcast slots by local kickoff weekday and hour.
TIME_SLOTS = (
    TimeSlot(1, "Thursday", calendar.THURSDAY, range(0, 24)),
    TimeSlot(2, "Monday", calendar.MONDAY, range(0, 24)),
    TimeSlot(3, "Sunday Morning", calendar.SUNDAY, range(0, 12)),
    TimeSlot(4, "Sunday Early Window", calendar.SUNDAY, range(13, 14)),
    TimeSlot(5, "Sunday Late Window", calendar.SUNDAY, range(15, 17)),
    TimeSlot(6, "Sunday Night", calendar.SUNDAY, range(19, 24)),
)
UNKNOWN_SLOT = "Unknown"


def game_id(
    season: Column | str,
    week: Column | str,
    home_team: Column | str,
    away_team: Column | str,
) -> Column:
    """The warehouse's id of a game, such as ``2024_01_KC_LV``. The home team comes first."""
    return F.format_string("%04d_%02d_%s_%s", season, week, home_team, away_team)


def is_game_of_season(game: Column, season: int) -> Column:
    """Match the season by game ID prefix, so the predicate can use Parquet min/max statistics."""
    return game.startswith(f"{season:04d}_")


def seasonweek() -> Column:
    """Combine ``season`` and ``week`` into a sortable integer, e.g. 202401."""
    return F.expr("try_cast(season * 100L + week AS int)")


def seasonweek_of_game(game: Column | str) -> Column:
    """Extract the season-week integer from a game ID, or return null if the ID has another format."""
    return F.replace(F.regexp_substr(game, F.lit(r"^\d{4}_\d{2}_")), F.lit("_")).cast(
        "int"
    )


def time_slot(local_kickoff: Column | str) -> Column:
    """Map a local kickoff time to its broadcast slot, defaulting to ``Unknown``."""
    slots_by_hour_of_week = [UNKNOWN_SLOT] * (7 * 24)
    for slot in TIME_SLOTS:
        for hour in slot.hours:
            slots_by_hour_of_week[slot.weekday * 24 + hour] = slot.name
    lookup = F.split(F.lit(",".join(slots_by_hour_of_week)), ",")
    return F.coalesce(
        F.get(lookup, F.weekday(local_kickoff) * 24 + F.hour(local_kickoff)),
        F.lit(UNKNOWN_SLOT),
    )
