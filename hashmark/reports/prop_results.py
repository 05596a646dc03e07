"""Settle player props against actual player statistics and report on the results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.odds import winnings
from hashmark.functions.players import is_surrogate
from hashmark.functions.text import folded
from hashmark.operators.keyed import hash_prefixed_key
from hashmark.reports.players import PLAYER_WEEK
from hashmark.reports.prop_players import GAME_NAME_KEY, candidate_count
from hashmark.schemas import MARKET_MEASURES, OFFER_KEY

# Tie-break order when a player has multiple fact rows for the same game.
FACT_PRECEDENCE = (
    "position",
    "team_abbr",
    "opponent_abbr",
    "time_slot",
    "season",
    "week",
)

RESULT_COLUMNS = (
    *OFFER_KEY,
    *("player_id", "season", "week", "team_abbr", "time_slot"),
    *(
        "line_value",
        "over_odds",
        "under_odds",
        "actual",
        "outcome",
        "over_profit",
        "under_profit",
    ),
)


def settle_props(closing_props: DataFrame, facts: DataFrame) -> DataFrame:
    """Join closing props to player facts and add ``outcome`` and each side's profit on a unit stake.

    The outcome is 'void' if the player or measure is unknown.
    """
    market_cases = " ".join(
        f"WHEN '{market}' THEN {measure}" for market, measure in MARKET_MEASURES.items()
    )
    outcome_sql = """CASE
        WHEN actual IS NULL THEN 'void'
        WHEN actual > line_value THEN 'over'
        WHEN actual < line_value THEN 'under'
        ELSE 'push'
    END"""

    def calculate_profit(side: str, opposite_side: str) -> Column:
        outcome = F.col("outcome")
        return (
            F.when(outcome == side, winnings(f"{side}_odds"))
            .when(outcome == opposite_side, -1.0)
            .otherwise(0.0)
        )

    return (
        closing_props.withColumn("name_key", folded("player_name"))
        .join(_performances_by_name(facts), list(GAME_NAME_KEY), "left")
        .withColumn("actual", F.expr(f"CASE market {market_cases} END"))
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumns(
            {
                "over_profit": calculate_profit("over", "under"),
                "under_profit": calculate_profit("under", "over"),
            }
        )
        .drop("name_key", *MARKET_MEASURES.values())
    )


def _performances_by_name(facts: DataFrame) -> DataFrame:
    """Return one fact row per game and normalized player name, excluding ambiguous names.

    Real IDs take precedence over surrogate IDs. The only collected set is one player's name variants
    in one game. A game's row count is bounded by its players, so both aggregations share one shuffle by game.
    """
    fact_struct = F.struct(*FACT_PRECEDENCE, *MARKET_MEASURES.values())
    has_real_id = ~is_surrogate("player_id")
    return (
        facts.repartition("game_id")
        .groupBy(*hash_prefixed_key(["game_id", "player_id"]))
        .agg(
            F.min(fact_struct).alias("fact"),
            F.collect_set(folded("player_name")).alias("names"),
        )
        .withColumn("name_key", F.explode("names"))
        .groupBy(*GAME_NAME_KEY)
        .agg(
            F.max_by(F.struct("player_id", "fact"), has_real_id).alias("best"),
            candidate_count(),
        )
        .filter("candidates = 1")
        .select(*GAME_NAME_KEY, "best.player_id", "best.fact.*")
    )


def filter_decided_props(results: DataFrame) -> DataFrame:
    """Filter out pushes and voids, and add a ``went_over`` flag."""
    return results.filter("actual <> line_value").withColumn(
        "went_over", F.col("outcome") == "over"
    )


def weekly_market_values(facts: DataFrame) -> DataFrame:
    """Unpivot each player's weekly average measures into ``market`` and ``value`` rows, dropping nulls."""
    market_averages = [
        F.avg(measure).alias(market) for market, measure in MARKET_MEASURES.items()
    ]
    # Repartition for the downstream per-player windows before the unpivot multiplies the rows.
    player_weeks = (
        facts.groupBy(*PLAYER_WEEK).agg(*market_averages).repartition("player_id")
    )
    # Unlike unpivot(), the inline() generator preserves the output partitioning.
    market_structs = ", ".join(
        f"struct('{market}' AS market, {market} AS value)" for market in MARKET_MEASURES
    )
    return player_weeks.selectExpr(
        *PLAYER_WEEK, f"inline(array({market_structs}))"
    ).filter("value IS NOT NULL")


def hit_rates(results: DataFrame) -> DataFrame:
    """Compute each player's over rate by market and time slot; a null slot is the total across slots."""
    player_market_key = ["player_id", "market"]
    return (
        results.filter("actual IS NOT NULL")
        .groupingSets(
            [[*player_market_key, "time_slot"], player_market_key],
            *player_market_key,
            "time_slot",
        )
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.expr("count_if(outcome = 'over') AS overs"),
            F.expr("count_if(outcome = 'under') AS unders"),
            F.expr("count_if(outcome = 'push') AS pushes"),
            F.expr(
                "try_divide(count_if(outcome = 'over'), count_if(outcome <> 'push')) AS over_rate"
            ),
            F.avg("line_value").alias("mean_line"),
            F.avg("actual").alias("mean_actual"),
        )
    )


def form_backtest(
    results: DataFrame, facts: DataFrame, lookback_weeks: int = 4, edge: float = 0.125
) -> DataFrame:
    """Compute weekly and cumulative returns of unit bets where form deviates from the line by more than ``edge``.

    Form is a trailing average. A settled prop's player always has a value that week, so an equi-join suffices.
    """
    trailing_window = (
        Window.partitionBy("player_id", "market")
        .orderBy("season", "week")
        .rowsBetween(-lookback_weeks, -1)
    )
    player_form = weekly_market_values(facts).withColumn(
        "form",
        F.when(
            F.count("*").over(trailing_window) == lookback_weeks,
            F.avg("value").over(trailing_window),
        ),
    )
    line = F.col("line_value")
    bet_side = F.when(F.col("form") > (1 + edge) * line, "over").when(
        F.col("form") < (1 - edge) * line, "under"
    )
    weekly_returns = (
        results.filter("actual IS NOT NULL AND line_value > 0")
        .join(player_form, [*PLAYER_WEEK, "market"])
        .withColumn("side", bet_side)
        .filter("side IS NOT NULL")
        .groupBy("book", "market", "season", "week")
        .agg(
            F.count("*").alias("bets"),
            F.expr("count_if(side = outcome) AS wins"),
            F.expr("sum(1 + IF(side = 'over', over_profit, under_profit)) AS returned"),
        )
    )
    running_window = Window.partitionBy("book", "market").orderBy("season", "week")
    return weekly_returns.withColumns(
        {
            f"running_{name}": F.sum(name).over(running_window)
            for name in ("bets", "returned")
        }
    )


def teammate_correlation(results: DataFrame) -> DataFrame:
    """Compute how often two teammates' props at the same book both went over, for each pair of markets.

    Avoids a self-join: a team's pair count is the product of its per-market counts. Same-player
    pairs are counted with the equivalent per-player product and subtracted.
    """
    team_key = ["game_id", "book", "team_abbr"]
    count_structs = ", ".join(
        f"struct('{market}' AS market, count_if(market = '{market}') AS props, "
        f"count_if(market = '{market}' AND went_over) AS overs)"
        for market in MARKET_MEASURES
    )
    market_counts = (
        filter_decided_props(results)
        .groupingSets([team_key, [*team_key, "player_id"]], *team_key, "player_id")
        .agg(
            F.expr("IF(grouping(player_id) = 1, 1, -1) AS sign"),
            F.expr(f"array({count_structs}) AS tallies"),
        )
    )
    return (
        market_counts.withColumn("a", F.explode("tallies"))
        .withColumn("b", F.explode("tallies"))
        .groupBy(
            F.col("a.market").alias("market_a"), F.col("b.market").alias("market_b")
        )
        .agg(
            F.expr("sum(sign * a.props * b.props) AS pairs"),
            F.expr("sum(sign * a.overs * b.props) AS a_overs"),
            F.expr("sum(sign * a.props * b.overs) AS b_overs"),
            F.expr("sum(sign * a.overs * b.overs) AS both_overs"),
        )
        .filter("pairs > 0")
        .withColumn(
            "lift",
            F.expr("try_divide(double(both_overs) * pairs, double(a_overs) * b_overs)"),
        )
    )
