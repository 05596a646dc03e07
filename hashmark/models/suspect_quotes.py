"""Outlier detection for quotes that are likely stale or caused by feed errors.

Several residuals are computed per quote, such as its margin and its deviation from the market.
Their baselines are estimated per book and market from quantiles, which are robust to outliers.
A quote is flagged if a residual is far from its baseline or its odds are invalid.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hashmark.functions.odds import implied_probability, is_valid_odds
from hashmark.functions.times import period_number
from hashmark.operators.conform import all_not_null
from hashmark.operators.keyed import lookup_join, union_by_name
from hashmark.operators.sequences import detect_hot_keys, with_previous
from hashmark.reports.prop_lines import (
    SNAPSHOT_KEY,
    can_be_main_line,
    main_lines,
    price_imbalance,
)
from hashmark.schemas import OFFER_KEY, PROPS
from hashmark.session import run_concurrently
from hashmark.storage import materialize

# Quotes for the same game are compared within time buckets of this length.
MARKET_PERIOD = timedelta(hours=6)
MIN_PEERS = 3
BOOK_MARKET_KEY = ("book", "market")
PROP_KEY = ("game_id", "player_name", "market")
# A prop with more quotes than this, across all books and timestamps, is a hot key and is split across tasks.
SKEWED_PROP_ROWS = 500_000

# Minimum standard deviation used to score each check, in that check's units.
LINE_CHECKS = {
    "margin": 0.005,
    "price_off_line": 0.05,
    "line_off_market": 0.5,
    "total_off_market": 0.5,
}
PROP_CHECKS = {"margin": 0.012, "price_off_line": 0.4, "line_off_market": 0.05}


def suspect_quotes(
    lines: DataFrame, props: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return suspect game line and prop quotes, each with its highest-scoring check as ``reason``.

    ``score`` is that check's absolute robust z-score. It is at least ``threshold``, or null for
    'invalid_odds'. An off-market line that repeats the book's previous line is labelled 'stale'.
    Game lines use 'game_line' as the market and the spread as ``line_value``.
    """
    return union_by_name(
        *run_concurrently(
            lines.sparkSession,
            lambda: _flag_outliers(
                _compute_line_residuals(lines), LINE_CHECKS, threshold
            ),
            lambda: _flag_outliers(
                _compute_prop_residuals(props), PROP_CHECKS, threshold
            ),
        )
    )


def _compute_line_residuals(lines: DataFrame) -> DataFrame:
    quotes = lines.selectExpr(
        "game_id",
        "book",
        "string(NULL) AS player_name",
        "'game_line' AS market",
        "spread_close AS line_value",
        "line_timestamp AS ts",
        "total_close",
        "home_moneyline",
        "away_moneyline",
    )
    quotes = _with_repeat_flag(quotes, ["game_id", "book"]).withColumn(
        "period", period_number("ts", MARKET_PERIOD)
    )
    market_medians = _aggregate_medians(
        lines.withColumn("period", period_number("line_timestamp", MARKET_PERIOD)),
        ["game_id", "period"],
        {"market_line": "spread_close", "market_total": "total_close"},
    )
    return lookup_join(quotes, market_medians, ["game_id", "period"], "left").select(
        *PROPS.key,
        "is_repeat",
        *_price_columns("home_moneyline", "away_moneyline"),
        F.expr("-line_value AS advantage"),
        F.expr("line_value - market_line AS line_off_market"),
        F.expr("total_close - market_total AS total_off_market"),
    )


def _compute_prop_residuals(
    props: DataFrame, skew_threshold: int = SKEWED_PROP_ROWS
) -> DataFrame:
    """Compare main lines with the market, and alternate lines with their own main line."""
    quotes = props.select(*PROPS.key, "over_odds", "under_odds")
    is_hot, hot_rows = detect_hot_keys(quotes, PROP_KEY, skew_threshold)
    compared = _compare_by_windows(quotes.filter(~is_hot))
    if hot_rows:
        compared = union_by_name(compared, _compare_by_joins(quotes.filter(is_hot)))
    market_deviation = F.expr("(main_line - market_line) / (abs(market_line) + 5)")
    return compared.select(
        *PROPS.key,
        "is_repeat",
        *_price_columns("over_odds", "under_odds"),
        F.expr("tanh((main_line - line_value) / (abs(main_line) + 1)) AS advantage"),
        F.when(F.col("line_value") == F.col("main_line"), market_deviation).alias(
            "line_off_market"
        ),
    )


def _compare_by_windows(quotes: DataFrame) -> DataFrame:
    """Add the snapshot's ``main_line``, its ``is_repeat`` flag and the prop's ``market_line``.

    The windows' sort orders are prefixes of one another, so they share a single shuffle and sort.
    """
    partition_cols = ("prop_hash", *PROP_KEY)
    snapshot_window = Window.partitionBy(*partition_cols, "book", "at").orderBy(
        F.asc_nulls_last("imbalance"), "line_value"
    )
    preceding_window = (
        Window.partitionBy(*partition_cols, "book")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    partitioned = quotes.repartition(*PROP_KEY).withColumns(
        {
            "prop_hash": F.xxhash64(*PROP_KEY),
            "at": F.unix_micros("ts"),
            "imbalance": F.when(can_be_main_line(), price_imbalance()),
            "eligible_line": F.when(can_be_main_line(), F.col("line_value")),
        }
    )
    return (
        partitioned.withColumns(
            {
                "main_line": F.first("eligible_line").over(snapshot_window),
                "place": F.row_number().over(snapshot_window),
            }
        )
        .withColumn("counted_line", F.expr("IF(place = 1, main_line, NULL)"))
        .withColumn(
            "previous_line",
            F.last("counted_line", ignorenulls=True).over(preceding_window),
        )
        .withColumn(
            "market_line", _median("counted_line", Window.partitionBy(*partition_cols))
        )
        .withColumn("main_line", F.when(all_not_null(SNAPSHOT_KEY), F.col("main_line")))
        .selectExpr(
            *quotes.columns,
            "main_line",
            "main_line = previous_line AS is_repeat",
            "market_line",
        )
    )


def _compare_by_joins(quotes: DataFrame) -> DataFrame:
    """Add the same columns as ``_compare_by_windows``, using extra shuffles to spread each prop across tasks."""
    main_quotes = materialize(
        main_lines(quotes).select(*SNAPSHOT_KEY, "line_value"), "main-lines"
    )
    market_medians = _aggregate_medians(
        main_quotes, PROP_KEY, {"market_line": "line_value"}
    )
    snapshots = lookup_join(
        _with_repeat_flag(main_quotes, OFFER_KEY), market_medians, PROP_KEY, "left"
    )
    return lookup_join(
        quotes,
        snapshots.withColumnRenamed("line_value", "main_line"),
        SNAPSHOT_KEY,
        "left",
    )


def _price_columns(odds_col: str, opposite_odds_col: str) -> list[Column]:
    probability = implied_probability(odds_col)
    opposite_probability = implied_probability(opposite_odds_col)
    return [
        (~is_valid_odds(odds_col) | ~is_valid_odds(opposite_odds_col)).alias(
            "has_invalid_odds"
        ),
        (probability + opposite_probability).alias("margin"),
        F.log(probability / opposite_probability).alias("log_odds"),
    ]


def _with_repeat_flag(quotes: DataFrame, key: Sequence[str]) -> DataFrame:
    timestamped = quotes.withColumn("at", F.unix_micros("ts"))
    return with_previous(
        timestamped, key, ["at"], {"previous_line": F.col("line_value")}
    ).selectExpr(*quotes.columns, "line_value = previous_line AS is_repeat")


def _aggregate_medians(
    quotes: DataFrame, group_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    return quotes.groupBy(*group_cols).agg(
        *(_median(source_col).alias(name) for name, source_col in columns.items())
    )


def _median(source_col: str, window: WindowSpec | None = None) -> Column:
    """Return the approximate median over a group or ``window``, or null with fewer than ``MIN_PEERS`` values."""
    count = F.count(source_col)
    median = F.percentile_approx(source_col, 0.5, 100)
    if window is not None:
        count = count.over(window)
        median = median.over(window)
    return F.when(count >= MIN_PEERS, median)


def _flag_outliers(
    residuals: DataFrame, checks: Mapping[str, float], threshold: float
) -> DataFrame:
    """Fit log odds against ``advantage``, estimate each check's baseline and return the suspect quotes."""
    residuals = materialize(residuals, "quote-residuals")
    # Unlike a least-squares slope, the median ratio is robust to outliers such as a misplaced decimal point.
    slopes = residuals.groupBy(*BOOK_MARKET_KEY).agg(
        F.percentile_approx(F.try_divide("log_odds", "advantage"), 0.5, 1000).alias(
            "slope"
        )
    )
    residuals = lookup_join(
        residuals, materialize(slopes, "price-slopes"), BOOK_MARKET_KEY
    ).withColumn("price_off_line", F.expr("log_odds - slope * advantage"))
    # The 5th and 95th percentiles of a normal distribution lie 3.29 standard deviations apart.
    baselines = residuals.groupBy(*BOOK_MARKET_KEY).agg(
        *(
            F.percentile_approx(check, [0.05, 0.5, 0.95], 1000).alias(f"{check}_norm")
            for check in checks
        )
    )
    scores_sql = ", ".join(
        f"struct(abs({check} - {check}_norm[1]) / greatest(({check}_norm[2] - {check}_norm[0]) / 3.29, {min_stddev}) "
        f"AS score, '{check}' AS reason)"
        for check, min_stddev in checks.items()
    )
    reason_sql = """CASE
        WHEN has_invalid_odds THEN 'invalid_odds'
        WHEN is_repeat AND worst.reason = 'line_off_market' THEN 'stale'
        ELSE worst.reason
    END AS reason"""
    return (
        lookup_join(residuals, materialize(baselines, "quote-norms"), BOOK_MARKET_KEY)
        .withColumn("worst", F.expr(f"greatest({scores_sql})"))
        .filter(F.col("has_invalid_odds") | (F.col("worst.score") >= threshold))
        .selectExpr(
            *PROPS.key, reason_sql, "IF(has_invalid_odds, NULL, worst.score) AS score"
        )
    )
