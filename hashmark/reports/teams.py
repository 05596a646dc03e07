"""Team, defense and matchup reports, and the denormalized dashboard table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.games import seasonweek
from hashmark.functions.numbers import zero_if_null
from hashmark.functions.players import scrimmage_yards, total_yards
from hashmark.functions.times import utc_day
from hashmark.operators.keyed import lookup_join, union_by_name
from hashmark.operators.ranking import with_rank
from hashmark.operators.sequences import with_previous
from hashmark.schemas import FACTS, TableSpec, typed
from hashmark.storage import materialize
from hashmark.transforms.games import explode_by_team

MATCHUP = ("team_abbr", "opponent_abbr", "time_slot")

DASHBOARD = TableSpec(
    "player_game_dashboard",
    {
        **{name: FACTS.columns[name] for name in FACTS.key},
        **typed(
            "string", "player_name", "primary_position", "team_name", "opponent_name"
        ),
        "is_home": "boolean",
        "team_margin": "int",
        **typed("double", "yards", "team_spread", "closing_total"),
    },
    key=FACTS.key,
    partition_by=("season",),
    sort_by=("week", "team_abbr"),
)


def timeslot_rollup(facts: DataFrame) -> DataFrame:
    """Roll up totals by season, team and time slot; ``depth`` is the number of grouping columns in use.

    Games and players are deduplicated before their rollups. A single rollup with two distinct
    counts would expand every fact row twelvefold.
    """
    levels = ("season", "team_abbr", "time_slot")
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    game_rollup = (
        facts.groupBy(*levels, "game_id")
        .agg(
            F.sum(total_yards()).alias("yards"),
            F.sum(zero_if_null("total_touchdowns_avg")).alias("touchdowns"),
        )
        .rollup(*levels)
        .agg(
            depth,
            F.count_distinct("game_id").alias("games"),
            *_sums("yards", "touchdowns"),
        )
    )
    player_rollup = (
        facts.select(*levels, "player_id")
        .distinct()
        .rollup(*levels)
        .agg(depth, F.count_distinct("player_id").alias("players"))
    )
    return (
        union_by_name(game_rollup, player_rollup)
        .groupBy("depth", *levels)
        .agg(*_sums("games", "players", "yards", "touchdowns"))
    )


def defense_vs_position(facts: DataFrame) -> DataFrame:
    """Compute per-game yards and touchdowns allowed by defense and position. ``place`` 1 allows the most yards."""
    partition_cols = ["season", "position"]
    game_count = F.count_distinct("game_id")
    defense_stats = (
        facts.filter("position <> 'DEF'")
        .groupBy("season", "opponent_abbr", "position")
        .agg(
            game_count.alias("games"),
            (F.sum(total_yards()) / game_count).alias("yards_per_game"),
            (F.sum(zero_if_null("total_touchdowns_avg")) / game_count).alias(
                "touchdowns_per_game"
            ),
        )
    )
    # Materialize first: the ranking joins on these floating-point averages, which vary with summation order.
    defense_stats = materialize(defense_stats, "yards-allowed")
    position_means = defense_stats.groupBy(*partition_cols).agg(
        F.avg("yards_per_game").alias("position_mean")
    )
    ranked = with_rank(defense_stats, partition_cols, F.round("yards_per_game", 6))
    return lookup_join(ranked, position_means, partition_cols).select(
        *defense_stats.columns, "position_mean", "place"
    )


def matchup_history(facts: DataFrame) -> DataFrame:
    """Summarize scrimmage yards by team, opponent and time slot, including the top player by yards."""
    matchup_games = facts.groupBy(*MATCHUP).agg(
        F.count_distinct("game_id").alias("games"),
        F.max(seasonweek()).alias("last_seasonweek"),
    )
    top_player = F.min_by(
        F.struct("player_id", "yards"), F.struct(-F.round("yards", 3), "player_id")
    )
    matchup_yards = (
        facts.groupBy(*MATCHUP, "player_id")
        .agg(F.sum(scrimmage_yards()).alias("yards"))
        .groupBy(*MATCHUP)
        .agg(F.sum("yards").alias("yards"), top_player.alias("leader"))
    )
    return matchup_games.join(matchup_yards, list(MATCHUP)).selectExpr(
        *matchup_games.columns,
        "yards / games AS yards_per_game",
        "leader.player_id AS top_player_id",
        "leader.yards AS top_player_yards",
    )


def rest_and_venue_splits(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Compute mean yards by position, time slot, venue and days of rest. ``games`` must have one row per game."""
    team_games = explode_by_team(
        games.filter("kickoff IS NOT NULL AND home_team <> away_team")
    ).select(
        "game_id",
        "season",
        F.col("team").alias("team_abbr"),
        "is_home",
        "kickoff",
        utc_day("kickoff").alias("day"),
    )
    rest_category_sql = """CASE
        WHEN previous_day IS NULL THEN 'opener'
        WHEN day - previous_day < 6 THEN 'short'
        WHEN day - previous_day <= 8 THEN 'normal'
        ELSE 'long'
    END AS rest"""
    rest_lookup = with_previous(
        materialize(team_games, "appearances"),
        key=["team_abbr", "season"],
        order=["day", "kickoff", "game_id"],
        values={"previous_day": F.col("day")},
    ).selectExpr("game_id", "team_abbr", "is_home", rest_category_sql)
    return (
        lookup_join(facts, rest_lookup, ["game_id", "team_abbr"])
        .groupBy("position", "time_slot", "is_home", "rest")
        .agg(F.count("*").alias("fact_rows"), F.avg(total_yards()).alias("mean_yards"))
    )


def dashboard(
    facts: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    games: DataFrame,
    consensus: DataFrame,
) -> DataFrame:
    """Enrich each fact row with names, venue, result and the closing line from its team's perspective.

    Everything except the player details is constant per team and game. Those attributes are
    pre-joined at that grain, so the fact table needs two joins instead of five.
    """
    team_game_key = ["game_id", "team_abbr", "opponent_abbr"]
    lookups = (
        ("game_id", games.join(consensus, "game_id", "left")),
        ("team_abbr", teams),
        (
            "opponent_abbr",
            teams.selectExpr(
                "team_abbr AS opponent_abbr", "team_name AS opponent_name"
            ),
        ),
    )
    team_games = facts.select(*team_game_key).distinct()
    for join_key, lookup_df in lookups:
        team_games = lookup_join(team_games, lookup_df, [join_key], "left")
    home_away_sign = F.expr(
        "CASE team_abbr WHEN home_team THEN 1 WHEN away_team THEN -1 END"
    )
    team_games = team_games.withColumn("side", home_away_sign).selectExpr(
        *team_game_key,
        "team_name",
        "opponent_name",
        "side = 1 AS is_home",
        "try_cast(side * (bigint(home_score) - away_score) AS int) AS team_margin",
        "CASE side WHEN 1 THEN consensus_spread WHEN -1 THEN 0 - consensus_spread END AS team_spread",
        "consensus_total AS closing_total",
    )
    player_facts = lookup_join(
        facts.select(*FACTS.key, total_yards().alias("yards")),
        players,
        ["player_id"],
        "left",
    )
    return lookup_join(player_facts, team_games, team_game_key, "left").select(
        *DASHBOARD.columns
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
