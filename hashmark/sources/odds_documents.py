"""Parse the odds service's raw JSON responses: event lists (polls) and player odds (fetches)."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.text import empty_if_null, trimmed
from hashmark.functions.times import parse_instant
from hashmark.storage import materialize

log = logging.getLogger(__name__)

POLL_SCHEMA = {"poll_id": "bigint", "snapshot_ts": "timestamp", "body": "string"}
FETCH_SCHEMA = {
    "fetch_id": "bigint",
    "poll_id": "bigint",
    "event_id": "string",
    "fetched_ts": "timestamp",
    "body": "string",
}

EVENT_LIST_SCHEMA = "array<struct<id: string, commence_time: string, home_team: string, away_team: string>>"
OUTCOME_SCHEMA = (
    "struct<name: string, description: string, point: double, price: double>"
)
MARKET_SCHEMA = f"struct<key: string, outcomes: array<{OUTCOME_SCHEMA}>>"
EVENT_ODDS_SCHEMA = (
    f"struct<bookmakers: array<struct<title: string, markets: array<{MARKET_SCHEMA}>>>>"
)


def parse_polls(polls: DataFrame, once: bool = True) -> DataFrame:
    """Parse each poll's body into ``document``, which is null when ``is_broken`` is true.

    If ``once`` is true, deduplicate by poll ID. Otherwise, keep redelivered polls and avoid shuffling the bodies.
    """
    return _parse_responses(
        polls.dropDuplicates(["poll_id"]) if once else polls,
        EVENT_LIST_SCHEMA,
        opening="[",
    )


def parse_fetches(fetches: DataFrame, once: bool = True) -> DataFrame:
    """Parse each fetch's body into ``document``, with the same semantics as ``parse_polls``."""
    return _parse_responses(
        fetches.dropDuplicates(["fetch_id"]) if once else fetches,
        EVENT_ODDS_SCHEMA,
        opening="{",
    )


def _parse_responses(responses: DataFrame, schema: str, opening: str) -> DataFrame:
    """Parse response bodies, flagging any that are not a single complete JSON value starting with ``opening``.

    from_json alone would accept a truncated response and ignore trailing text, so the body must parse
    as the only array element in an envelope whose last field is reached. Only bodies that from_json
    marks as corrupt are parsed again, to distinguish syntax errors from type mismatches.
    """
    envelope = F.concat(F.lit('{"values":['), "body", F.lit('],"complete":true}'))
    parsed = F.from_json(
        envelope,
        f"values array<{schema}>, complete boolean, flagged string",
        {
            "columnNameOfCorruptRecord": "flagged",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    untyped = F.try_parse_json(envelope).try_cast(
        "struct<values: array<variant>, complete: boolean>"
    )

    def is_complete(parsed_envelope: Column) -> Column:
        return parsed_envelope["complete"] & (F.size(parsed_envelope["values"]) == 1)

    is_well_formed = F.when(
        F.isnull("parsed.flagged"), is_complete(F.col("parsed"))
    ).otherwise(is_complete(untyped))
    is_valid = F.coalesce(
        F.col("body").rlike(rf"^\s*\{opening}") & is_well_formed, F.lit(False)
    )
    return (
        responses.withColumn("parsed", parsed)
        .withColumn("is_broken", ~is_valid)
        .selectExpr(
            *(name for name in responses.columns if name != "body"),
            "is_broken",
            "IF(is_broken, NULL, parsed.values[0]) AS document",
            "IF(is_broken, body, NULL) AS body",
        )
    )


@dataclass(frozen=True)
class ParsedResponses:
    """Parsed responses split into valid (``sound``) rows and malformed (``broken``) rows with their raw bodies."""

    sound: DataFrame
    broken: DataFrame
    broken_count: int


def quarantine_malformed(parsed_df: DataFrame, label: str) -> ParsedResponses:
    """Materialize responses so they are parsed once, then split out malformed ones, counted by first-column ID."""
    materialized_df = materialize(parsed_df, label)
    malformed_df = materialized_df.filter("is_broken").drop("is_broken", "document")
    malformed_count = malformed_df.select(parsed_df.columns[0]).distinct().count()
    log.info("set aside %d broken %s", malformed_count, label)
    return ParsedResponses(
        materialized_df.filter("NOT is_broken"), malformed_df, malformed_count
    )


def explode_events(parsed_polls: DataFrame) -> DataFrame:
    """Explode each poll into one row per event, including its array index."""
    return (
        parsed_polls.selectExpr(
            "poll_id", "snapshot_ts", "posexplode_outer(document) AS (event_pos, event)"
        )
        .filter("event IS NOT NULL")
        .select(
            "poll_id",
            "event_pos",
            F.col("event.id").alias("event_id"),
            "event.home_team",
            "event.away_team",
            parse_instant("event.commence_time").alias("commence_ts"),
            "snapshot_ts",
        )
    )


def explode_outcomes(
    parsed_fetches: DataFrame, also_keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each fetch into one row per book, market and outcome, including all three array indexes.

    The side depends on whether ``name`` contains "over" or "under". Some books put the player in
    ``name`` and omit ``description``.
    """
    fetch_cols = ("fetch_id", "poll_id", "event_id", *also_keep)
    books = parsed_fetches.selectExpr(
        *fetch_cols, "posexplode_outer(document.bookmakers) AS (book_pos, maker)"
    )
    markets = books.withColumn(
        "book", trimmed(empty_if_null("maker.title"))
    ).selectExpr(
        *fetch_cols,
        "book_pos",
        "book",
        "posexplode(maker.markets) AS (market_pos, entry)",
    )
    outcomes = markets.selectExpr(
        "*", "posexplode(entry.outcomes) AS (outcome_pos, outcome)"
    )
    return outcomes.filter("outcome IS NOT NULL").selectExpr(
        *fetch_cols,
        "book_pos",
        "market_pos",
        "outcome_pos",
        "book",
        "entry.key AS market",
        "coalesce(nullif(outcome.description, ''), outcome.name, '') AS player_name",
        "nanvl(outcome.point, NULL) AS line_value",
        "nanvl(outcome.price, NULL) AS price",
        "contains(lower(coalesce(outcome.name, '')), 'over') AS is_over",
        "contains(lower(coalesce(outcome.name, '')), 'under') AS is_under",
    )
