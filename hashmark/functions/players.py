"""Player identifiers and metrics derived from player statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.numbers import zero_if_null
from hashmark.functions.text import folded, empty_if_null, trimmed

# Placeholder values that feeds use for a missing ID.
MISSING_IDS = ("", "None", "nan")
SURROGATE_PREFIX = "legacy_"


def is_missing_id(player_id: Column | str) -> Column:
    return trimmed(empty_if_null(player_id)).isin(*MISSING_IDS)


def is_surrogate(player_id: Column | str) -> Column:
    return F.startswith(player_id, F.lit(SURROGATE_PREFIX))


def identity_key(
    name: Column | str, team: Column | str, position: Column | str
) -> Column:
    """Build the ``name|team|position`` join key for roster ID lookups. It is null if the name or team is null."""
    separator = F.lit("|")
    return F.concat(folded(name), separator, team, separator, empty_if_null(position))


def surrogate_id(name: str, season: str, week: str, team: str, opponent: str) -> Column:
    """Hash the given columns into a deterministic, per-game surrogate ID for an unknown player."""
    key_parts = [
        F.coalesce(F.col(column).cast("string"), F.lit("None"))
        for column in (name, season, week, team, opponent)
    ]
    return F.concat(
        F.lit(SURROGATE_PREFIX),
        F.substring(F.sha1(F.concat_ws("|", *key_parts)), 1, 16),
    )


def total_touchdowns() -> Column:
    """Sum a statistics row's rushing and receiving touchdowns. Passing touchdowns count for the receiver."""
    return zero_if_null("rushing_tds") + zero_if_null("receiving_tds")


def total_yards() -> Column:
    """Sum a fact row's passing, rushing and receiving yards."""
    return (
        zero_if_null("passing_yards_avg")
        + zero_if_null("rushing_yards_avg")
        + zero_if_null("receiving_yards_avg")
    )


def scrimmage_yards() -> Column:
    """Sum a fact row's rushing and receiving yards. Passing is excluded so team totals don't double-count plays."""
    return zero_if_null("rushing_yards_avg") + zero_if_null("receiving_yards_avg")
