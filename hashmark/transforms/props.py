"""Transform polled events and quoted outcomes into player props with paired over/under odds."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.games import seasonweek
from hashmark.functions.numbers import nearest_int
from hashmark.functions.text import folded, empty_if_null, trimmed
from hashmark.functions.times import utc_day
from hashmark.operators.conform import conform_to_schema
from hashmark.operators.keyed import first_per_key, lookup_join
from hashmark.schemas import PROPS
from hashmark.settings import LoadSettings
from hashmark.sources.odds_documents import explode_outcomes

MATCH_TOLERANCE_DAYS = 2
OUTCOMES_PER_TASK = 250_000
EVENT_KEY = ("poll_id", "event_id")
GAME_SNAPSHOT_KEY = ("game_id", "ts")
TEAM_PAIR = ("home_team", "away_team")
FETCHED_PROPS = PROPS.without("load_ts").with_columns({"fetch_id": "bigint"})


def with_team_codes(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace both team names with team codes, dropping events where either team is unknown."""
    valid_aliases = aliases.filter("team_abbr <> ''").select("alias_name", "team_abbr")
    for team_column in TEAM_PAIR:
        keyed_events = events.withColumn(
            "alias_name", folded(empty_if_null(team_column))
        )
        events = (
            lookup_join(keyed_events, valid_aliases, ["alias_name"])
            .withColumn(team_column, F.col("team_abbr"))
            .select(*events.columns)
        )
    return events


def match_events(events: DataFrame, aliases: DataFrame, games: DataFrame) -> DataFrame:
    """Match each event to the first listed game between its teams within two days of its start.

    If there is none, fall back to their first listed game on any date and set ``in_band`` to false.
    The calendar is pre-aggregated to one row per team pair, holding the first game of each matchup day,
    so each event joins once, to a single row, however often its game was polled or listed.
    """
    first_game = F.min_by(
        F.struct("sched_seq", "game_id", "season", "week"), "sched_seq"
    )
    matchups = (
        games.withColumn("kickoff_day", utc_day("kickoff"))
        .groupBy(*TEAM_PAIR, "kickoff_day")
        .agg(first_game.alias("game"))
        .groupBy(*TEAM_PAIR)
        .agg(F.collect_list(F.struct("kickoff_day", "game")).alias("meetings"))
    )
    matchups_in_tolerance = F.filter(
        "meetings",
        lambda matchup: F.abs(matchup["kickoff_day"] - F.col("day"))
        <= MATCH_TOLERANCE_DAYS,
    )
    normalized_events = with_team_codes(
        events.filter("event_id IS NOT NULL"), aliases
    ).withColumn("day", utc_day("commence_ts"))
    return (
        lookup_join(normalized_events, matchups, TEAM_PAIR)
        .withColumns(
            {
                "near_game": F.array_min(matchups_in_tolerance["game"]),
                "any_game": F.array_min("meetings.game"),
            }
        )
        .withColumns(
            {
                "game": F.coalesce("near_game", "any_game"),
                "in_band": F.isnotnull("near_game"),
            }
        )
        .select(
            "poll_id",
            "event_pos",
            "event_id",
            "game.*",
            *TEAM_PAIR,
            "in_band",
            "snapshot_ts",
        )
        .drop("sched_seq")
    )


def event_games(matches: DataFrame) -> DataFrame:
    """Return the distinct games matched to each polled event, with the poll timestamp as ``ts``."""
    return matches.selectExpr(
        *EVENT_KEY, "game_id", "season", "week", "snapshot_ts AS ts"
    ).distinct()


def filter_books_and_markets(
    parsed_fetches: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Prune documents to the selected books and markets before any shuffle or write, preserving array order."""

    def filter_markets(book: Column) -> Column:
        return book.withField(
            "markets",
            F.filter(
                book["markets"],
                lambda market: _is_selected_market(market["key"], settings),
            ),
        )

    books = F.filter(
        "document.bookmakers",
        lambda book: _is_selected_book(trimmed(empty_if_null(book["title"])), settings),
    )
    return parsed_fetches.withColumn(
        "document", F.struct(F.transform(books, filter_markets).alias("bookmakers"))
    )


def pair_sides(outcomes: DataFrame, settings: LoadSettings) -> DataFrame:
    """Pivot outcomes to one row per player and line in each selected market entry, with over and under odds.

    The last price for each side is used, even if it is null.
    """
    outcomes = outcomes.filter(
        _is_selected_book(F.col("book"), settings)
        & _is_selected_market(F.col("market"), settings)
    )
    group_columns = [
        name
        for name in outcomes.columns
        if name not in ("outcome_pos", "price", "is_over", "is_under")
    ]
    return outcomes.groupBy(*group_columns).agg(
        *(
            nearest_int(
                F.expr(f"max_by(price, IF(is_{side}, outcome_pos, NULL))")
            ).alias(f"{side}_odds")
            for side in ("over", "under")
        )
    )


def estimate_pairing_partitions(parsed_fetches: DataFrame) -> int:
    """Return enough partitions to use all cores and limit each to roughly ``OUTCOMES_PER_TASK`` outcomes.

    Spark would size partitions by compressed bytes, which poorly predict a document's exploded row count.
    """
    min_partitions = ceil(explode_outcomes(parsed_fetches).count() / OUTCOMES_PER_TASK)
    return max(
        min_partitions, parsed_fetches.sparkSession.sparkContext.defaultParallelism
    )


def player_props(
    parsed_fetches: DataFrame,
    games_by_event: DataFrame,
    settings: LoadSettings,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per prop key, from the earliest fetch and entry that quotes it, with its ``fetch_id``.

    Documents are joined to games while still nested, so unmatched ones are never exploded. Documents
    may be duplicated. They are partitioned by game and snapshot time before exploding, so outcomes
    are paired and deduplicated without another shuffle. The output stays clustered by the same key,
    because similar adjacent rows compress much better on the way to the table.
    If ``num_partitions`` is omitted, Spark chooses the partition count.
    """
    documents = lookup_join(parsed_fetches, games_by_event, EVENT_KEY)
    documents = (
        documents.repartition(num_partitions, *GAME_SNAPSHOT_KEY)
        if num_partitions
        else documents.repartition(*GAME_SNAPSHOT_KEY)
    )
    paired_odds = pair_sides(
        explode_outcomes(documents, also_keep=["game_id", "season", "week", "ts"]),
        settings,
    )
    deduplicated = first_per_key(
        paired_odds.drop(*EVENT_KEY),
        PROPS.key,
        "fetch_id",
        "book_pos",
        "market_pos",
        together=GAME_SNAPSHOT_KEY,
    )
    return conform_to_schema(
        deduplicated.withColumn("seasonweek", seasonweek()), FETCHED_PROPS.columns
    )


def _is_selected_book(title: Column, settings: LoadSettings) -> Column:
    selected_books = [book.strip().lower() for book in settings.prop_books]
    return F.lower(title).isin(*selected_books) if selected_books else F.lit(True)


def _is_selected_market(key: Column, settings: LoadSettings) -> Column:
    return key.isin(*settings.prop_markets) if settings.prop_markets else F.lit(True)
