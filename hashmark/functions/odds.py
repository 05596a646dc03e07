"""Sportsbook name normalization and American odds calculations."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.text import WHITESPACE_PATTERN, empty_if_null, trimmed

# Known sportsbooks as (canonical name, abbreviations, substrings that must all match).
BOOK_ALIASES = (
    ("DraftKings", ("dk",), ("draft", "king")),
    ("FanDuel", ("fd",), ("fan", "duel")),
    ("Fanatics", (), ("fanatic",)),
)


def canonical_book(name: Column | str) -> Column:
    """Return the canonical name of the first matching sportsbook, falling back to the trimmed input."""
    lowered = F.lower(name)
    matches = []
    for book, abbreviations, substrings in BOOK_ALIASES:
        has_all_substrings = reduce(and_, map(lowered.contains, substrings))
        abbreviation_matches = (
            lowered.rlike(rf"^{WHITESPACE_PATTERN}{abbr}{WHITESPACE_PATTERN}\z")
            for abbr in abbreviations
        )
        matches.append(
            F.when(reduce(or_, abbreviation_matches, has_all_substrings), book)
        )
    return F.coalesce(*matches, trimmed(empty_if_null(name)))


def is_valid_odds(odds: str) -> Column:
    """Check that American odds are at most -100 or at least 100."""
    return ~F.col(odds).between(-99, 99)


def implied_probability(odds: str) -> Column:
    """Return the break-even win probability, or null for invalid odds."""
    price = F.col(odds).cast("double")
    return F.when(price >= 100, 100 / (price + 100)).when(
        price <= -100, -price / (100 - price)
    )


def fair_probability(odds: str, opposite_odds: str) -> Column:
    """Return the implied probability of one side with the sportsbook's margin (vig) removed."""
    probability = implied_probability(odds)
    return probability / (probability + implied_probability(opposite_odds))


def comparable_odds(odds: str) -> Column:
    """Normalize valid odds so that higher values pay more. -100 maps to 100, as both are even money."""
    price = F.col(odds)
    return F.when(price == -100, 100).when(is_valid_odds(odds), price)


def winnings(odds: str) -> Column:
    """Return the profit on a winning one-unit stake."""
    price = F.col(odds)
    return F.when(price > 0, price / 100).when(price < 0, -100 / price)
