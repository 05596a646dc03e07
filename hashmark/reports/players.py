"""Player performance over time and by broadcast slot.

Facts are aggregated to one row per player and week before windowing, so window partition size is
bounded by the number of weeks, even for a placeholder id shared by many players.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hashmark.functions.games import seasonweek
from hashmark.functions.numbers import zero_if_negligible
from hashmark.functions.players import total_yards

PLAYER_WEEK = ("player_id", "season", "week")
YARDAGE_MEASURES = ("passing_yards", "rushing_yards", "receiving_yards")
LEADERBOARD_MEASURES = (*YARDAGE_MEASURES, "receptions", "total_touchdowns")


def career_window() -> WindowSpec:
    """Return a window partitioned by player and ordered by season and week."""
    return Window.partitionBy("player_id").orderBy("season", "week")


def weekly_yards(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*PLAYER_WEEK).agg(F.sum(total_yards()).alias("yards"))


def timeslot_splits(facts: DataFrame) -> DataFrame:
    """Compute means per player and time slot. ``slot_index`` exceeds 1 where yardage beats the player's mean."""
    measures = (*YARDAGE_MEASURES, "total_touchdowns")
    slot_stats = facts.groupBy("player_id", "time_slot").agg(
        F.count_distinct("game_id").alias("games"),
        *(F.avg(f"{name}_avg").alias(name) for name in measures),
        F.sum(total_yards()).alias("yards"),
        F.count("*").alias("fact_rows"),
    )
    player_window = Window.partitionBy("player_id")
    return slot_stats.select(
        "player_id",
        "time_slot",
        "games",
        *measures,
        (F.col("yards") / F.col("fact_rows")).alias("slot_yards"),
        (
            F.sum("yards").over(player_window) / F.sum("fact_rows").over(player_window)
        ).alias("overall_yards"),
    ).withColumn(
        "slot_index", F.expr("IF(overall_yards > 0, slot_yards / overall_yards, NULL)")
    )


def rolling_form(facts: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Return weekly yards with rolling stats for the prior ``lookback_weeks`` played and a season-to-date total."""
    trailing_window = career_window().rowsBetween(-lookback_weeks, -1)
    season_to_date_window = Window.partitionBy("player_id", "season").orderBy("week")
    return weekly_yards(facts).withColumns(
        {
            "prior_weeks": F.count("*").over(trailing_window).cast("int"),
            "prior_mean": F.avg("yards").over(trailing_window),
            "prior_best": F.max("yards").over(trailing_window),
            "season_yards": F.sum("yards").over(season_to_date_window),
        }
    )


def season_trends(facts: DataFrame) -> DataFrame:
    """Compute weekly yardage statistics and slope per player and season, with the previous season's mean."""
    season_stats = (
        weekly_yards(facts)
        .groupBy("player_id", "season")
        .agg(
            F.count("*").alias("weeks"),
            F.avg("yards").alias("mean_yards"),
            F.median("yards").alias("median_yards"),
            zero_if_negligible(F.stddev_samp("yards")).alias("yards_stddev"),
            zero_if_negligible(F.regr_slope("yards", "week")).alias("weekly_slope"),
        )
    )
    previous_season_window = (
        Window.partitionBy("player_id")
        .orderBy(F.col("season").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return season_stats.withColumn(
        "previous_mean", F.max("mean_yards").over(previous_season_window)
    )


def leaderboards(facts: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` players per season, position and measure, including ties.

    Spark applies the rank filter before the shuffle, so only each partition's top rows are shuffled.
    """
    totals = facts.groupBy("season", "position", "player_id").agg(
        F.count_distinct("game_id").alias("games"),
        *(
            F.round(F.sum(f"{name}_avg"), 3).alias(name)
            for name in LEADERBOARD_MEASURES
        ),
    )
    rank_window = Window.partitionBy("season", "position", "measure").orderBy(
        F.desc("total")
    )
    return (
        totals.unpivot(
            ["season", "position", "player_id", "games"], None, "measure", "total"
        )
        .filter("total > 0")
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= places)
        .select("season", "position", "measure", "player_id", "total", "games", "place")
    )


def team_stints(facts: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for the same team into stints."""
    player_weeks = facts.groupBy(*PLAYER_WEEK).agg(
        F.min("team_abbr").alias("team_abbr")
    )
    team_changed = (
        ~F.lag("team_abbr").over(career_window()).eqNullSafe(F.col("team_abbr"))
    )
    stints = (
        player_weeks.withColumn("has_moved", team_changed)
        .withColumn(
            "stint_no", F.count_if("has_moved").over(career_window()).cast("int")
        )
        .groupBy("player_id", "stint_no", "team_abbr")
        .agg(*_first_and_last_week(), F.count("*").alias("weeks"))
    )
    return stints.withColumn(
        "next_team",
        F.lead("team_abbr").over(Window.partitionBy("player_id").orderBy("stint_no")),
    )


def touchdown_streaks(facts: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of appearances with a touchdown, grouping by the running count of appearances without one."""
    appearances = facts.groupBy(*PLAYER_WEEK).agg(
        F.expr("count_if(total_touchdowns_avg > 0) = 0 AS is_blank"),
        F.sum("total_touchdowns_avg").alias("touchdowns"),
    )
    return (
        appearances.withColumns(
            {
                "blanks": F.count_if("is_blank").over(career_window()),
                "is_last": F.lead("is_blank").over(career_window()).isNull(),
            }
        )
        .filter("NOT is_blank")
        .groupBy("player_id", "blanks")
        .agg(
            *_first_and_last_week(),
            F.count("*").alias("appearances"),
            F.sum("touchdowns").alias("touchdowns"),
            F.bool_or("is_last").alias("active"),
        )
        .filter(F.col("appearances") >= min_length)
        .drop("blanks")
    )


def yardage_quantiles(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 yardage by position and time slot, with relative rank error 1/``accuracy``."""
    yardage = facts.selectExpr(
        "position", "time_slot", *(f"{name}_avg AS {name}" for name in YARDAGE_MEASURES)
    )
    return (
        yardage.unpivot(["position", "time_slot"], None, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("position", "time_slot", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )


def _first_and_last_week() -> list[Column]:
    sort_key = F.struct("season", "week")
    return [
        F.min_by(seasonweek(), sort_key).alias("first_seasonweek"),
        F.max_by(seasonweek(), sort_key).alias("last_seasonweek"),
    ]
