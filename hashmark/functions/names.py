"""Name normalization for matching people across sources."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin letters to ASCII. Stroked letters have no Unicode decomposition.
ACCENT_FOLDING_MAP = {
    **{
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xE0, 0x180))
        if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
    },
    **dict(zip("øđłħı", "odlhi")),
}
# Matches parenthesized notes, generational suffixes and apostrophes.
IGNORED_NAME_PARTS_PATTERN = r"\([^)]*\)|\b(?:jr|sr|ii|iii|iv)\b|['’]"


def plain_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents, punctuation and suffixes. Return null if the result is empty."""
    unaccented = F.translate(
        F.lower(name), "".join(ACCENT_FOLDING_MAP), "".join(ACCENT_FOLDING_MAP.values())
    )
    cleaned = F.regexp_replace(
        F.regexp_replace(unaccented, IGNORED_NAME_PARTS_PATTERN, ""),
        r"[^\p{L}\p{N}]+",
        " ",
    )
    return F.nullif(F.trim(cleaned), F.lit(""))


def with_initial(plain: Column | str) -> Column:
    """Shorten the first word of a normalized name to its initial, as sportsbooks and box scores often do."""
    return F.regexp_replace(plain, r"^(.)\S* ", "$1 ")
