"""Load audit reports: row counts per stage, and rejected feed rows with their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.games import UNKNOWN_SLOT
from hashmark.functions.numbers import zero_if_null
from hashmark.operators.conform import all_not_null
from hashmark.operators.keyed import lookup_join, union_by_name
from hashmark.schemas import FACTS, LINES
from hashmark.sources.odds_documents import explode_events, parse_fetches, parse_polls
from hashmark.transforms.batches import Batches
from hashmark.transforms.facts import (
    FACT_REQUIRED,
    NAME_VARIANT_KEY,
    TEAM_WEEK,
    rename_to_fact_columns,
)
from hashmark.transforms.games import GAME_KEY, explode_by_team, filter_seasons
from hashmark.transforms.identity import ROSTER_REQUIRED
from hashmark.transforms.lines import clean_quotes, is_listed_book, scheduled_ids
from hashmark.transforms.props import EVENT_KEY


def fact_stage_counts(slotted_stats: DataFrame) -> DataFrame:
    """Return one row of counts for the stages from slotted statistics to facts. Reads no measure columns."""
    name_variants = (
        rename_to_fact_columns(slotted_stats)
        .groupBy(*NAME_VARIANT_KEY)
        .agg(F.sum("listings").alias("slotted_rows"))
        .withColumn("is_usable", all_not_null(FACT_REQUIRED))
    )
    key_counts = name_variants.groupBy(*FACTS.key).agg(
        F.sum("slotted_rows").alias("slotted_rows"),
        F.count_if("is_usable").alias("spellings"),
    )
    team_season_counts = key_counts.groupBy("season", "team_abbr").agg(
        F.sum("slotted_rows").alias("slotted_rows"),
        F.sum("spellings").alias("fact_groups"),
        F.expr("count_if(spellings > 0) AS fact_rows"),
        F.expr("count_if(spellings > 0 AND player_id IS NULL) AS null_player_ids"),
    )
    return team_season_counts.selectExpr(
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("slotted_rows", "fact_groups", "fact_rows", "null_player_ids")
        ),
        "count(DISTINCT season) FILTER (WHERE fact_rows > 0) AS seasons",
        "count(DISTINCT team_abbr) FILTER (WHERE fact_rows > 0) AS teams",
    )


def summary_counts(summaries: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarise_stats`` into one row of per-stage counts for a load."""
    count_exprs = {
        "stat_rows": "stat_rows",
        "unslotted_rows": "IF(listings IS NULL, stat_rows, 0)",
        "slotted_rows": "listings",
        "rows_after_roster_filter": "IF(is_wanted, listings, 0)",
        "fact_groups": "int(listings IS NOT NULL AND is_wanted AND is_complete)",
        "null_player_ids": "int(player_id IS NULL)",
    }
    by_team_season = summaries.filter("season IS NOT NULL").groupBy(
        "season", "team_abbr"
    )
    team_season_counts = by_team_season.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items())
    )
    return team_season_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs),
        "count(DISTINCT season) FILTER (WHERE fact_groups > 0) AS seasons",
        "count(DISTINCT team_abbr) FILTER (WHERE fact_groups > 0) AS teams",
    )


def load_metrics(batches: Batches) -> DataFrame:
    """Return the counts for each load stage as ``metric`` and ``amount``, without running the load."""
    team_week_counts = batches.stats.groupBy(*TEAM_WEEK).agg(
        F.count("*").alias("stat_rows")
    )
    stage_counts = (
        _with_has_slot(team_week_counts, batches.games).selectExpr(
            "coalesce(sum(stat_rows), 0) AS stat_rows",
            "coalesce(sum(IF(has_slot, 0, stat_rows)), 0) AS unslotted_rows",
        ),
        batches.identified_stats.filter("id_source <> 'feed'").selectExpr(
            "count_if(id_source = 'roster') AS roster_ids",
            "count_if(id_source = 'surrogate') AS surrogate_ids",
        ),
        fact_stage_counts(batches.wanted_players(batches.slotted_stats)),
        batches.lines.selectExpr("count(line_timestamp) AS line_rows"),
        batches.props.selectExpr("count(*) AS prop_rows"),
    )
    return union_by_name(
        *(df.unpivot([], None, "metric", "amount") for df in stage_counts)
    )


def rejected_rows(batches: Batches) -> DataFrame:
    """Return every rejected feed row with its first rejection ``reason`` and its ``raw`` values."""
    feeds = batches.feeds

    def find_null_key_rows(feed: DataFrame, *required_cols: str) -> DataFrame:
        return feed.filter(~all_not_null(required_cols)).withColumn(
            "reason", F.lit("null_key")
        )

    def build_rejections(
        source: str, feed_name: str, sequence_col: str, *dfs: DataFrame
    ) -> DataFrame:
        reasons = union_by_name(
            *(df.select(sequence_col, "reason") for df in dfs)
        ).filter("reason IS NOT NULL")
        rejections = feeds.with_raw_values(reasons, feed_name, sequence_col)
        return rejections.selectExpr(
            f"'{source}' AS source",
            f"bigint({sequence_col}) AS row_seq",
            "reason",
            "raw",
        )

    quote_rejections = find_null_key_rows(feeds.lines, "season"), _rejected_quotes(
        batches
    )
    return union_by_name(
        build_rejections(
            "schedules",
            "schedules",
            "sched_seq",
            find_null_key_rows(feeds.schedule, *GAME_KEY),
        ),
        build_rejections(
            "rosters",
            "rosters",
            "roster_seq",
            find_null_key_rows(feeds.rosters, *ROSTER_REQUIRED),
        ),
        build_rejections(
            "team_desc",
            "team_desc",
            "team_seq",
            find_null_key_rows(feeds.teams, "team_abbr", "team_name"),
        ),
        build_rejections(
            "weekly_stats",
            "weekly_stats",
            "stat_seq",
            find_null_key_rows(feeds.stats, "season"),
            _rejected_stats(batches),
        ),
        build_rejections(
            "betting_lines", feeds.line_provider, "line_seq", *quote_rejections
        ),
    )


def fetch_audit(batches: Batches) -> DataFrame:
    """Return one row per odds request with its ``status``, delivery and outcome counts, and retry flag."""
    fetches = batches.feeds.fetches
    polls = parse_polls(batches.feeds.polls)
    event_key = list(EVENT_KEY)

    markets = F.flatten(F.array_compact("document.bookmakers.markets"))
    outcome_count = F.array_size(
        F.array_compact(F.flatten(F.array_compact(markets["outcomes"])))
    ).cast("bigint")
    documents = parse_fetches(fetches).select(
        "fetch_id",
        *event_key,
        "is_broken",
        zero_if_null(outcome_count).alias("outcomes"),
    )
    delivery_counts = fetches.groupBy("fetch_id").agg(F.count("*").alias("deliveries"))
    events = (
        union_by_name(
            fetches.select(*event_key, "fetch_id"),
            explode_events(polls).select(*event_key, F.lit(True).alias("is_listed")),
            batches.matches(polls).select(*event_key, "in_band"),
        )
        .groupBy(*event_key)
        .agg(
            F.min("fetch_id").alias("first_fetch_id"),
            F.bool_or("is_listed").alias("is_listed"),
            F.bool_or("in_band").alias("in_band"),
        )
    )
    status_expr = """CASE
        WHEN is_broken THEN 'broken'
        WHEN is_listed IS NULL THEN 'unlisted'
        WHEN in_band IS NULL THEN 'unmatched'
        WHEN outcomes = 0 THEN 'empty'
        WHEN NOT in_band THEN 'fallback'
        ELSE 'ok'
    END AS status"""
    return lookup_join(
        documents.join(delivery_counts, "fetch_id"), events, event_key
    ).selectExpr(
        "fetch_id",
        *event_key,
        status_expr,
        "deliveries",
        "outcomes",
        "fetch_id > first_fetch_id AS is_retry",
    )


def _with_has_slot(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``has_slot``, which is null where the team has no game that week."""
    slot_flags = (
        explode_by_team(games)
        .groupBy(*TEAM_WEEK)
        .agg(F.bool_or(F.col("time_slot") != UNKNOWN_SLOT).alias("has_slot"))
    )
    return lookup_join(stats, slot_flags, TEAM_WEEK, "left")


def _rejected_stats(batches: Batches) -> DataFrame:
    reason = (
        F.when(F.isnull("has_slot"), "no_game")
        .when(~F.col("has_slot"), "unknown_slot")
        .when(~all_not_null(["opponent", "player_name", "position"]), "null_key")
    )
    return _with_has_slot(batches.stats, batches.games).withColumn("reason", reason)


def _rejected_quotes(batches: Batches) -> DataFrame:
    feed = filter_seasons(batches.feeds.lines, batches.settings.seasons)
    validation_error = (
        F.when(~is_listed_book(batches.settings.line_books), "unlisted_book")
        .when(F.isnull("game_id"), "no_game")
        .when(F.isnull("line_timestamp"), "no_timestamp")
    )
    quotes = lookup_join(
        clean_quotes(feed), scheduled_ids(batches.games), GAME_KEY, "left"
    ).withColumn("fault", validation_error)
    accepted = quotes.groupBy(*LINES.key).agg(
        F.expr("min(line_seq) FILTER (WHERE fault IS NULL) AS line_seq")
    )
    rejected = quotes.select("line_seq", "fault").join(
        accepted, "line_seq", "left_anti"
    )
    return rejected.withColumn("reason", F.coalesce("fault", F.lit("repeated_key")))
