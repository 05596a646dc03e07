"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "key count size node row owner digest keys digests text_key component component_id kept score n_words "
    "weight target copies dropped clean_text toxic vector s tally fingerprint"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\r\n\x0b\x0c",
    "\0",
    "É é İ ß 🏈  x",
    "a",
    "a" * 5000,
    "1 2 3",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus dummy columns to catch name collisions."""
    docs = make_df(
        spark,
        list(rows),
        ", ".join(filter(None, ["doc_id long, text string", extra_schema])),
    )
    return docs.withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMNS if name not in docs.columns}
    ).coalesce(3)


def words(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(num_words, seed, alphabet))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.builders.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
