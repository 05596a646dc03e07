"""Transform a provider's raw quotes into game lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numbers import nearest_int, parse_number
from hashmark.functions.odds import canonical_book
from hashmark.functions.times import parse_instant
from hashmark.operators.conform import conform_to_schema
from hashmark.operators.keyed import first_per_key, lookup_join
from hashmark.schemas import LINES
from hashmark.settings import LoadSettings
from hashmark.transforms.games import GAME_KEY, filter_seasons

POINT_COLUMNS = ("spread_open", "spread_close", "total_open", "total_close")
ODDS_COLUMNS = ("home_moneyline", "away_moneyline")


def clean_quotes(feed: DataFrame) -> DataFrame:
    """Parse the line feed into typed columns. Unparseable values become null and no rows are dropped."""
    return feed.select(
        "line_seq",
        *GAME_KEY,
        "favorite_team",
        canonical_book("book").alias("book"),
        *(parse_number(name).alias(name) for name in POINT_COLUMNS),
        *(nearest_int(parse_number(name)).alias(name) for name in ODDS_COLUMNS),
        parse_instant("line_timestamp").alias("line_timestamp"),
    )


def is_listed_book(books: Sequence[str]) -> Column:
    """Check whether a cleaned quote's book is in ``books``, comparing canonical names."""
    if not books:
        return F.lit(True)
    return F.col("book").isin(*(canonical_book(F.lit(book)) for book in books))


def scheduled_ids(games: DataFrame) -> DataFrame:
    return games.select(*GAME_KEY, "game_id").distinct()


def scheduled_quotes(
    feed: DataFrame, games: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return the configured books' quotes for scheduled games, including duplicates."""
    quotes = clean_quotes(filter_seasons(feed, settings.seasons)).filter(
        is_listed_book(settings.line_books)
    )
    return lookup_join(quotes, scheduled_ids(games), GAME_KEY)


def first_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping the first in feed order.

    Quotes with a null timestamp are all retained so that the table can quarantine them.
    """
    keyed_quotes = quotes.withColumn(
        "untimed_seq", F.expr("IF(line_timestamp IS NULL, line_seq, NULL)")
    )
    return first_per_key(keyed_quotes, [*LINES.key, "untimed_seq"], "line_seq").drop(
        "untimed_seq"
    )


def game_lines(feed: DataFrame, games: DataFrame, settings: LoadSettings) -> DataFrame:
    """Deduplicate ``scheduled_quotes`` with ``first_quotes`` and conform the result to the table schema."""
    return conform_to_schema(
        first_quotes(scheduled_quotes(feed, games, settings)),
        LINES.without("load_ts").columns,
    )
