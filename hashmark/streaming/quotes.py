"""Streaming aggregations over game lines. Quotes may arrive out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.games import seasonweek_of_game
from hashmark.functions.times import to_micros, period_number
from hashmark.reports.closing import QUOTED_VALUES
from hashmark.reports.movement import GAME_BOOK
from hashmark.schemas import LINES, Columns, TableSpec, typed
from hashmark.streaming.job import SummaryJob

HOUR = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)


def game_week_table_spec(
    name: str, columns: Columns, key: tuple[str, ...]
) -> TableSpec:
    """Build a table spec partitioned by the week in the game ID, so a key never changes partition."""
    return TableSpec(
        name,
        {**columns, "game_week": "int"},
        key,
        partition_by=("game_week",),
        sort_by=key[:1],
    )


def game_week() -> Column:
    return seasonweek_of_game("game_id").alias("game_week")


class LineBoard(SummaryJob):
    """Tracks the latest spread, total and moneylines per game and book, each with its quote timestamp."""

    spec = game_week_table_spec(
        "line_board",
        {
            **typed("string", *GAME_BOOK),
            "quotes": "bigint",
            "last_quote_ts": "timestamp",
            **{name: LINES.columns[name] for name in QUOTED_VALUES},
            **typed("timestamp", *(f"{name}_ts" for name in QUOTED_VALUES)),
        },
        key=GAME_BOOK,
    )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            game_week(),
            *GAME_BOOK,
            F.lit(1).alias("quotes"),
            F.col("line_timestamp").alias("last_quote_ts"),
            *QUOTED_VALUES,
            *(
                F.expr(f"IF({name} IS NULL, NULL, line_timestamp) AS {name}_ts")
                for name in QUOTED_VALUES
            ),
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("game_week", *GAME_BOOK).agg(
            F.sum("quotes").alias("quotes"),
            F.max("last_quote_ts").alias("last_quote_ts"),
            *(F.expr(f"max_by({name}, {name}_ts) AS {name}") for name in QUOTED_VALUES),
            *(F.expr(f"max({name}_ts) AS {name}_ts") for name in QUOTED_VALUES),
        )


class HourlyBars(SummaryJob):
    """Maintains open, high, low and close (OHLC) spreads per game, book and UTC hour."""

    spec = game_week_table_spec(
        "hourly_line_bars",
        {
            **typed("string", *GAME_BOOK),
            "hour_start": "timestamp",
            "quotes": "bigint",
            **typed(
                "double", "first_spread", "high_spread", "low_spread", "last_spread"
            ),
            **typed("timestamp", "first_ts", "last_ts"),
        },
        key=(*GAME_BOOK, "hour_start"),
    )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("spread_close IS NOT NULL").select(
            game_week(),
            *GAME_BOOK,
            F.timestamp_micros(
                period_number("line_timestamp", HOUR) * to_micros(HOUR)
            ).alias("hour_start"),
            F.lit(1).alias("quotes"),
            *(
                F.col("spread_close").alias(f"{prefix}_spread")
                for prefix in ("first", "high", "low", "last")
            ),
            *(
                F.col("line_timestamp").alias(f"{prefix}_ts")
                for prefix in ("first", "last")
            ),
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("game_week", *self.spec.key).agg(
            F.sum("quotes").alias("quotes"),
            F.min_by("first_spread", "first_ts").alias("first_spread"),
            F.max("high_spread").alias("high_spread"),
            F.min("low_spread").alias("low_spread"),
            F.max_by("last_spread", "last_ts").alias("last_spread"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )


class QuoteSessions(SummaryJob):
    """Sessionizes quotes per game, starting a new session after more than 30 minutes of inactivity.

    Quotes in the same 30-minute bucket always share a session, so they are pre-aggregated. This limits
    the per-game window sort to two rows per bucket, regardless of quote volume.
    """

    spec = game_week_table_spec(
        "quote_sessions",
        {
            "game_id": "string",
            **typed("timestamp", "first_ts", "last_ts"),
            **typed("bigint", "quotes", "books"),
            "book_names": "array<string>",
        },
        key=("game_id", "first_ts"),
    )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("game_id", period_number("line_timestamp", SESSION_GAP))
            .agg(
                F.min("line_timestamp").alias("first_ts"),
                F.max("line_timestamp").alias("last_ts"),
                F.count("*").alias("quotes"),
                F.collect_set("book").alias("book_names"),
            )
            .select(
                game_week(), "game_id", "first_ts", "last_ts", "quotes", "book_names"
            )
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        game_window = Window.partitionBy("game_id").orderBy("first_ts")
        previous_end_ts = F.max("last_ts").over(
            game_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = F.unix_micros("first_ts") - F.unix_micros(
            previous_end_ts
        ) > to_micros(SESSION_GAP)
        return (
            summaries_df.withColumn("follows_gap", exceeds_gap)
            .withColumn("session", F.count_if("follows_gap").over(game_window))
            .groupBy("game_week", "game_id", "session")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("quotes").alias("quotes"),
                F.array_distinct(F.flatten(F.collect_set("book_names"))).alias(
                    "book_names"
                ),
            )
            .withColumn("books", F.size("book_names"))
        )
