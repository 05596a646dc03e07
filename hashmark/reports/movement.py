"""Reports on game line movement over time.

These reports process each book's quotes for a game in time order. They use the sequence operators,
which handle skew by splitting a heavily quoted game into ranges that are scanned in parallel.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numbers import zero_if_negligible
from hashmark.functions.odds import implied_probability
from hashmark.functions.times import to_micros
from hashmark.operators.keyed import lookup_join
from hashmark.operators.sequences import as_of_join, with_previous
from hashmark.storage import materialize

GAME_BOOK = ("game_id", "book")
ARBITRAGE_THRESHOLD = 0.999999


def spreads_with_previous(lines: DataFrame) -> DataFrame:
    """Return each quoted ``spread``, its time ``at`` in epoch microseconds and the book's ``previous`` one."""
    spreads = lines.filter("spread_close IS NOT NULL").selectExpr(
        *GAME_BOOK, "unix_micros(line_timestamp) AS at", "spread_close AS spread"
    )
    return with_previous(
        spreads, GAME_BOOK, ["at"], {"previous": F.struct("at", "spread")}
    )


def line_movement(lines: DataFrame) -> DataFrame:
    """Compute the spread's range, move statistics and time-weighted mean per game and book."""
    time_weighted_mean = F.expr(
        "sum(previous.spread * (at - previous.at)) / sum(at - previous.at)"
    )
    return (
        spreads_with_previous(lines)
        .groupBy(*GAME_BOOK)
        .agg(
            F.count("*").alias("quotes"),
            F.expr("count_if(spread <> previous.spread) AS moves"),
            F.min_by("spread", "at").alias("first_spread"),
            F.max_by("spread", "at").alias("last_spread"),
            F.min("spread").alias("low_spread"),
            F.max("spread").alias("high_spread"),
            F.expr("coalesce(max(abs(spread - previous.spread)), 0) AS largest_move"),
            zero_if_negligible(F.coalesce(time_weighted_mean, F.min("spread"))).alias(
                "weighted_spread"
            ),
        )
    )


def steam_moves(
    lines: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find spread moves that follow a same-direction move at other books, and the book that moved first.

    For each move, an as-of join finds every other book's earliest such move in the lookback window.
    """
    lookback_micros = to_micros(lookback)
    moves = materialize(
        spreads_with_previous(lines)
        .filter("spread <> previous.spread")
        .selectExpr(
            *GAME_BOOK,
            "at",
            "spread - previous.spread AS spread_change",
            "spread > previous.spread AS is_up",
        ),
        "spread-moves",
    )
    active_books = (
        _explode_to_adjacent_buckets(moves, lookback_micros)
        .select("game_id", "is_up", "period", "book")
        .distinct()
    )
    follower_moves = moves.withColumn(
        "period", _time_bucket(lookback_micros)
    ).withColumnsRenamed({"book": "follower", "at": "moved_at"})
    # Negate the timestamps so the backward as-of join finds the first move at or after the window start.
    lookup_keys = (
        lookup_join(follower_moves, active_books, ["game_id", "is_up", "period"])
        .filter("book <> follower")
        .withColumn("reversed_at", lookback_micros - F.col("moved_at"))
    )
    leader_moves = moves.selectExpr(
        *GAME_BOOK, "is_up", "-at AS reversed_at", "at AS led_at"
    )
    return (
        as_of_join(
            materialize(lookup_keys, "steam-questions"),
            leader_moves,
            [*GAME_BOOK, "is_up"],
            "reversed_at",
        )
        .filter("led_at <= moved_at")
        .groupBy("game_id", "follower", "moved_at", "spread_change")
        .agg(
            F.count("*").alias("leading_books"),
            F.min(F.struct("led_at", "book")).alias("leader"),
        )
        .selectExpr(
            "game_id",
            "follower AS book",
            "timestamp_micros(moved_at) AS line_timestamp",
            "spread_change",
            "leading_books",
            "leader.book AS first_book",
            "timestamp_micros(leader.led_at) AS first_move_ts",
        )
    )


def moneyline_arbitrage(
    lines: DataFrame, max_age: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Find the quote times at which the best available odds on both sides guaranteed a profit.

    A time bucket is a candidate only if the best odds across it and the previous bucket allow arbitrage,
    which prunes most buckets. Each remaining quote time is as-of joined to each active book's latest
    quote, so the cost is proportional to quotes times the small number of books, not quadratic in quotes.
    """
    max_age_micros = to_micros(max_age)
    quotes = lines.selectExpr(
        *GAME_BOOK,
        "unix_micros(line_timestamp) AS at",
        "home_moneyline",
        "away_moneyline",
    )
    min_implied_sum = F.min(implied_probability("home_moneyline")) + F.min(
        implied_probability("away_moneyline")
    )
    candidate_buckets = (
        _explode_to_adjacent_buckets(quotes, max_age_micros)
        .groupBy("game_id", "period")
        .agg(min_implied_sum.alias("lowest_sum"), F.collect_set("book").alias("books"))
        .filter(F.col("lowest_sum") < ARBITRAGE_THRESHOLD)
    )
    lookup_keys = (
        lookup_join(
            quotes.withColumn("period", _time_bucket(max_age_micros)),
            candidate_buckets,
            ["game_id", "period"],
        )
        .select("game_id", "at", F.explode("books").alias("book"))
        .distinct()
    )
    active_quotes = as_of_join(
        materialize(lookup_keys, "arbitrage-questions"),
        quotes.withColumn("quoted_at", F.col("at")),
        GAME_BOOK,
        "at",
    ).filter(F.col("at") - F.col("quoted_at") <= max_age_micros)

    def get_best_offer(side: str) -> Column:
        odds_col = f"{side}_moneyline"
        probability = implied_probability(odds_col)
        offer = F.struct(
            probability.alias("chance"), "book", F.col(odds_col).alias("odds")
        )
        return F.min(F.when(probability.isNotNull(), offer)).alias(side)

    return (
        active_quotes.groupBy("game_id", "at")
        .agg(get_best_offer("home"), get_best_offer("away"))
        .selectExpr(
            "game_id",
            "timestamp_micros(at) AS seen_at",
            "home.book AS home_book",
            "away.book AS away_book",
            "home.odds AS home_moneyline",
            "away.odds AS away_moneyline",
            "home.chance + away.chance AS implied_sum",
        )
        .filter(F.col("implied_sum") < ARBITRAGE_THRESHOLD)
    )


def _time_bucket(bucket_micros: int) -> Column:
    return F.floor(F.col("at") / bucket_micros)


def _explode_to_adjacent_buckets(df: DataFrame, bucket_micros: int) -> DataFrame:
    """Emit each row in its own ``period`` bucket and the next, to cover a lookback of ``bucket_micros``."""
    return df.withColumn(
        "period",
        F.explode(
            F.array(_time_bucket(bucket_micros), _time_bucket(bucket_micros) + 1)
        ),
    )
