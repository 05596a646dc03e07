"""Settings that control the scope and write mode of a load."""

from dataclasses import dataclass
from datetime import datetime, timezone
from enum import Enum

# Sportsbooks and prop markets to load by default.
DEFAULT_BOOKS = ("DraftKings", "FanDuel", "Fanatics")
DEFAULT_MARKETS = (
    "player_pass_yds",
    "player_rush_yds",
    "player_rec_yds",
    "player_receptions",
)


class LoadMode(Enum):
    """How incoming rows are merged with existing rows.

    REPLACE rebuilds the configured seasons of facts, lines and props. APPEND only inserts new
    keys. DAILY overwrites the recent weeks of facts and appends lines and props. DAILY_APPEND reads
    the same weeks but leaves their existing facts unchanged.
    """

    REPLACE = "replace"
    APPEND = "append"
    DAILY = "daily"
    DAILY_APPEND = "daily-append"

    @property
    def recent_weeks_only(self) -> bool:
        return self in (LoadMode.DAILY, LoadMode.DAILY_APPEND)


@dataclass(frozen=True)
class LoadSettings:
    """Parameters for a single load.

    ``run_time`` is the load timestamp of inserted rows, so a restarted run should reuse the same
    value; a naive datetime is treated as UTC. ``current_season`` selects the roster that
    ``current_roster_only`` checks against, and defaults to the year of ``run_time``. An empty
    list of books or markets disables that filter.
    """

    seasons: tuple[int, ...]
    run_time: datetime
    mode: LoadMode = LoadMode.APPEND
    recent_weeks: int = 4
    current_roster_only: bool = False
    current_season: int | None = None
    line_books: tuple[str, ...] = DEFAULT_BOOKS
    prop_books: tuple[str, ...] = DEFAULT_BOOKS
    prop_markets: tuple[str, ...] = DEFAULT_MARKETS

    def __post_init__(self) -> None:
        if not self.seasons:
            raise ValueError("a load needs at least one season")
        if self.recent_weeks < 1:
            raise ValueError("recent_weeks must be at least 1")

    @property
    def utc_run_time(self) -> datetime:
        if self.run_time.tzinfo is None:
            return self.run_time.replace(tzinfo=timezone.utc)
        return self.run_time.astimezone(timezone.utc)

    @property
    def roster_season(self) -> int:
        return (
            self.utc_run_time.year
            if self.current_season is None
            else self.current_season
        )

    @property
    def season_range(self) -> str:
        return f"{min(self.seasons)}–{max(self.seasons)}"
