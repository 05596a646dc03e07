"""Aggregate weekly statistics into facts by player, game and broadcast time slot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.games import UNKNOWN_SLOT
from hashmark.operators.conform import all_not_null
from hashmark.operators.keyed import lookup_join
from hashmark.schemas import AVERAGED_MEASURES, FACTS
from hashmark.settings import LoadSettings
from hashmark.transforms.games import explode_by_team, filter_seasons

TEAM_WEEK = ("season", "week", "team")
# Statistics are averaged per fact key and player name variant.
NAME_VARIANT_KEY = (*FACTS.key, "player_name")
# Game ids share a prefix, so the fact key sorts faster with its hash as the first column.
HASHED_KEY = ("fact_hash", *FACTS.key)
FACT_REQUIRED = ("opponent_abbr", "player_name", "position")


def join_schedule_listings(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Join each stats row to every schedule listing of its team's game that has a known time slot."""
    return stats.join(_team_games_with_slot(games), list(TEAM_WEEK))


def assign_time_slots(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Return each stats row once per game and known time slot of its team, with a ``listings`` count.

    Duplicate listings would repeat all rows of a fact equally and leave its averages unchanged, so
    they are counted before the join. This avoids join fan-out for heavily duplicated games.
    """
    return _join_slots(stats, _count_listings_by_slot(games), "inner")


def assign_time_slots_keep_unmatched(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Like ``assign_time_slots``, but keep rows without a time slot so that every row can be counted.

    If a team had several games or slots in a week, all but one copy of a row are flagged ``is_copy``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*TEAM_WEEK).orderBy("game_id", "time_slot")
    )
    return _join_slots(
        stats,
        _count_listings_by_slot(games).withColumn("is_copy", row_number > 1),
        "left",
    ).fillna({"is_copy": False})


def filter_to_known_slots(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Keep the stats rows whose team had a game in a known time slot that week."""
    return lookup_join(
        stats,
        _team_games_with_slot(games).select(*TEAM_WEEK).distinct(),
        TEAM_WEEK,
        "left_semi",
    )


def recent_weeks(slotted_stats: DataFrame, num_weeks: int) -> list[tuple[int, int]]:
    """Return (season, week) for the latest season's last ``num_weeks`` week numbers, played or not."""
    latest_season = (
        slotted_stats.groupBy("season")
        .agg(F.min("week"), F.max("week"))
        .orderBy(F.desc("season"))
        .first()
    )
    if latest_season is None:
        return []
    season, first_week, last_week = latest_season
    return [
        (season, week)
        for week in range(max(first_week, last_week - num_weeks + 1), last_week + 1)
    ]


def roster_ids(rosters: DataFrame, season: int) -> DataFrame:
    """Return the distinct ids of players on any roster in ``season``."""
    return filter_seasons(rosters, [season]).select("player_id").distinct()


def filter_to_roster(df: DataFrame, rosters: DataFrame, season: int) -> DataFrame:
    """Keep the rows for players on any roster in ``season``."""
    return lookup_join(df, roster_ids(rosters, season), ["player_id"], "left_semi")


def rename_to_fact_columns(slotted_stats: DataFrame) -> DataFrame:
    return slotted_stats.withColumnsRenamed(
        {"team": "team_abbr", "opponent": "opponent_abbr"}
    )


def fact_inputs(slotted_stats: DataFrame) -> DataFrame:
    """Apply the fact table's column names and drop rows with a null in a required column."""
    return rename_to_fact_columns(slotted_stats).filter(all_not_null(FACT_REQUIRED))


def average_by_name_variant(slotted_stats: DataFrame) -> DataFrame:
    """Average every measure per ``NAME_VARIANT_KEY``."""
    return (
        fact_inputs(slotted_stats).groupBy(*NAME_VARIANT_KEY).agg(*_measure_averages())
    )


def summarise_stats(stats: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_time_slots_keep_unmatched`` once for a load's facts, players and counts.

    Each group has its averages, latest ``stat_seq``, ``stat_rows`` count and total ``listings``,
    which is null without a time slot. A row missing a required value forms its own group.
    For each complete fact, the name variant that sorts last is flagged ``is_kept``.

    Nearly every row is its own group, so hash aggregation would not reduce the data and would buffer it
    twice before the sort by name. Instead, one sort serves both the averages and name variant selection.
    """
    df = rename_to_fact_columns(stats).withColumn(
        "is_complete", all_not_null(["season", *FACT_REQUIRED])
    )
    df = _with_fact_hash(
        df.withColumn("own_seq", F.expr("IF(is_complete, NULL, stat_seq)"))
    )
    agg_exprs = (
        "max(stat_seq) AS stat_seq",
        "count_if(NOT is_copy) AS stat_rows",
        "sum(listings) AS listings",
    )
    # The grouping key determines both flags. Wrapping them in a struct forces a sort-based aggregation.
    flags = F.first(F.struct("is_wanted", "is_complete")).alias("flags")
    aggregated = df.groupBy(*HASHED_KEY, "own_seq", "player_name").agg(
        flags, *_measure_averages(), *map(F.expr, agg_exprs)
    )
    return (
        _flag_max_name_variant(aggregated, "own_seq")
        .select("*", "flags.*")
        .drop("own_seq", "flags")
    )


def build_facts_from_averages(averages: DataFrame, settings: LoadSettings) -> DataFrame:
    """Keep the name variant that sorts last per fact key, with its own averages, and add the derived columns."""
    return with_derived_fact_columns(
        _flag_max_name_variant(_with_fact_hash(averages))
        .filter("is_kept")
        .drop("is_kept"),
        settings,
    )


def with_derived_fact_columns(averages: DataFrame, settings: LoadSettings) -> DataFrame:
    """Add the fact table's derived columns to the deduplicated averages."""
    return averages.withColumns(
        {
            "def_interceptions_avg": F.expr(
                "IF(position = 'DEF', interceptions_avg, NULL)"
            ),
            "games_played": F.lit(1),
            "season_range": F.lit(settings.season_range),
            "current_roster_only": F.lit(settings.current_roster_only),
        }
    )


def player_facts(slotted_stats: DataFrame, settings: LoadSettings) -> DataFrame:
    """Build fact rows from statistics with assigned time slots and resolved player ids."""
    return build_facts_from_averages(
        average_by_name_variant(slotted_stats), settings
    ).select(*FACTS.without("load_ts").columns)


def _with_fact_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("fact_hash", F.xxhash64(*FACTS.key))


def _flag_max_name_variant(
    name_variants: DataFrame, *extra_partition_columns: str
) -> DataFrame:
    """Add ``is_kept``. Rows are still partitioned by team and week after the slot join, so this adds no shuffle."""
    window = Window.partitionBy(*HASHED_KEY, *extra_partition_columns).orderBy(
        "player_name"
    )
    return name_variants.withColumn(
        "is_kept", F.isnull(F.lead("fact_hash").over(window))
    ).drop("fact_hash")


def _measure_averages() -> list[Column]:
    return [F.expr(f"avg({name}) AS {name}_avg") for name in AVERAGED_MEASURES]


def _join_slots(stats: DataFrame, slots: DataFrame, how: str) -> DataFrame:
    """Use a shuffle hash join, so each task holds only its partition of slots and the wide stats avoid a sort."""
    return lookup_join(stats, slots.hint("shuffle_hash"), TEAM_WEEK, how)


def _count_listings_by_slot(games: DataFrame) -> DataFrame:
    return (
        _team_games_with_slot(games)
        .groupBy(*TEAM_WEEK, "game_id", "time_slot")
        .agg(F.count("*").alias("listings"))
    )


def _team_games_with_slot(games: DataFrame) -> DataFrame:
    team_games = explode_by_team(games.filter(F.col("time_slot") != UNKNOWN_SLOT))
    return team_games.select(*TEAM_WEEK, "sched_seq", "is_home", "game_id", "time_slot")
