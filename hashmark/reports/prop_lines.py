"""Player props as prices: main lines, closing lines, the best book and mispriced ladders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.odds import comparable_odds, implied_probability, is_valid_odds
from hashmark.functions.text import folded
from hashmark.operators.keyed import lookup_join
from hashmark.operators.sequences import as_of_join, with_previous
from hashmark.reports.movement import GAME_BOOK
from hashmark.schemas import OFFER_KEY, PROPS
from hashmark.storage import materialize

# The time leads because sorts compare the first eight bytes cheaply, and those of game ids are alike.
SNAPSHOT_KEY = ("ts", *OFFER_KEY)
# 2^14 registers give a standard error of 0.8% in 8 KB.
SKETCH_BITS = 14
BUCKETS_PER_GAME = 16


def can_be_main_line() -> Column:
    return (
        F.isnotnull("line_value")
        & is_valid_odds("over_odds")
        & is_valid_odds("under_odds")
    )


def price_imbalance() -> Column:
    """How far apart the chances that a quote's two prices imply are, in billionths."""
    return F.floor(
        F.abs(implied_probability("over_odds") - implied_probability("under_odds"))
        * 1e9
        + 0.5
    )


def main_lines(props: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Of each offer's alternate lines at each time, the most evenly priced, then the lowest."""
    return (
        props.filter(can_be_main_line())
        .groupBy(*SNAPSHOT_KEY, *also_by)
        .agg(
            F.min(
                F.struct(price_imbalance(), "line_value", "over_odds", "under_odds")
            ).alias("main")
        )
        .select(
            *SNAPSHOT_KEY,
            *also_by,
            "main.line_value",
            "main.over_odds",
            "main.under_odds",
        )
    )


def closing_props(props: DataFrame, games: DataFrame) -> DataFrame:
    """Each offer's first and last main line at or before kickoff. ``games`` has one row per game.

    A game's offers are hashed into lots, each of which meets the kickoff by itself. That spreads a hot
    game and keeps each offer in one task, so the quotes need no further shuffle for either grouping.
    """
    game_lot = ["lot", "game_id"]
    share = F.pmod(F.xxhash64(*OFFER_KEY), F.lit(BUCKETS_PER_GAME))
    quotes = props.withColumn("lot", F.xxhash64("game_id", share))
    kickoffs = lookup_join(
        quotes.select(*game_lot).distinct(),
        games.select("game_id", "kickoff"),
        ["game_id"],
    )
    return (
        main_lines(
            lookup_join(quotes, kickoffs, game_lot).filter("ts <= kickoff"),
            also_by=["lot"],
        )
        .groupBy("lot", *OFFER_KEY)
        .agg(
            F.count("*").alias("snapshots"),
            F.min_by("line_value", "ts").alias("opening_line"),
            *(
                F.max_by(name, "ts").alias(name)
                for name in ("line_value", "over_odds", "under_odds")
            ),
            F.max("ts").alias("ts"),
        )
        .drop("lot")
    )


def line_shopping(closing: DataFrame) -> DataFrame:
    """The best over and the best under of each prop that at least two books offer."""

    def best(side: str, easiest_first: Column) -> Column:
        odds = F.col(f"{side}_odds")
        ranking = F.struct(easiest_first, -odds.cast("bigint"), "book")
        return F.min_by(F.struct("book", "line_value", odds), ranking).alias(
            f"best_{side}"
        )

    return (
        closing.groupBy("game_id", "market", folded("player_name").alias("player_key"))
        .agg(
            F.count_distinct("book").alias("books"),
            best("over", F.col("line_value")),
            best("under", -F.col("line_value")),
        )
        .filter("books >= 2")
        .selectExpr(
            "* EXCEPT (best_over, best_under)",
            "best_over.book AS over_book",
            "best_over.line_value AS over_line",
            "best_over.over_odds",
            "best_under.book AS under_book",
            "best_under.line_value AS under_line",
            "best_under.under_odds",
            "best_under.line_value - best_over.line_value AS middle_width",
        )
    )


def with_game_lines(props: DataFrame, lines: DataFrame) -> DataFrame:
    """Every prop with the spread and total that its book showed at that moment.

    All props of one capture share the answer, so it is looked up once per capture.
    """
    capture = [*GAME_BOOK, "ts"]
    captures = materialize(props.select(*capture).distinct(), "captures").withColumn(
        "at", F.unix_micros("ts")
    )
    history = lines.selectExpr(
        *GAME_BOOK,
        "unix_micros(line_timestamp) AS at",
        "line_timestamp",
        "spread_close",
        "total_close",
    )
    standing = as_of_join(captures, history, GAME_BOOK, "at")
    return lookup_join(props, standing, capture, "left").select(
        *PROPS.key, "line_timestamp", "spread_close", "total_close"
    )


def mispriced_ladders(props: DataFrame) -> DataFrame:
    """Neighbouring alternate lines of which the easier bet pays more than the harder one."""

    def rung(side: str) -> Column:
        odds = f"{side}_odds"
        return F.when(
            is_valid_odds(odds),
            F.struct(F.col("line_value").alias("line"), F.col(odds).alias("odds")),
        )

    rungs = with_previous(
        props.filter("line_value IS NOT NULL").select(
            *SNAPSHOT_KEY, "line_value", "over_odds", "under_odds"
        ),
        key=SNAPSHOT_KEY,
        order=["line_value"],
        values={"lower_over": rung("over"), "lower_under": rung("under")},
    )
    neighbours = rungs.selectExpr(
        *OFFER_KEY,
        "ts",
        """stack(2,
            'over', lower_over.line, line_value, lower_over.odds, over_odds,
            'under', lower_under.line, line_value, lower_under.odds, under_odds
        ) AS (side, lower_line, higher_line, lower_odds, higher_odds)""",
    )
    lower = comparable_odds("lower_odds")
    higher = comparable_odds("higher_odds")
    return neighbours.filter(
        F.when(F.col("side") == "over", lower > higher).otherwise(higher > lower)
    )


def weekly_prop_sketches(props: DataFrame) -> DataFrame:
    """Per season, week and book: the number of quotes and a mergeable sketch of the different props."""
    prop = F.xxhash64("game_id", "market", folded("player_name"))
    return props.groupBy("season", "week", "book").agg(
        F.count("*").alias("quotes"),
        F.hll_sketch_agg(prop, SKETCH_BITS).alias("sketch"),
    )


def distinct_props(sketches: DataFrame) -> DataFrame:
    """Estimates per season and book, per season and overall, from the weekly sketches alone."""
    return (
        sketches.rollup("season", "book")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'season_book' WHEN 1 THEN 'season' ELSE 'all' END AS scope"
            ),
            F.sum("quotes").alias("quotes"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_props"),
        )
        .select("scope", "season", "book", "quotes", "distinct_props")
    )
