"""Reporting jobs for player props."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.inputs import games, resolve_output_folder, build_settled_props
from hashmark.reports import prop_lines, prop_players
from hashmark.reports import prop_results as results
from hashmark.sources.snapshot import Snapshot
from hashmark.storage import write_and_reload


def link_props_to_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the player names in each game's props to player ids."""
    snapshot = Snapshot(spark, data_dir)
    return prop_players.link_names(snapshot.props, snapshot.facts)


def fuzzy_prop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches for player names that a sportsbook misspelt in its props."""
    snapshot = Snapshot(spark, data_dir)
    return prop_players.suggest_names(snapshot.props, snapshot.facts)


def prop_closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each prop's opening and closing main line from its snapshots and alternate lines."""
    return prop_lines.closing_props(
        Snapshot(spark, data_dir).props, games(spark, data_dir)
    )


def prop_line_shopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best sportsbook for each prop's over and for its under, and the gap between them."""
    return prop_lines.line_shopping(prop_closing_lines(spark, data_dir))


def props_with_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prop quote to the same sportsbook's spread and total as of the quote time."""
    snapshot = Snapshot(spark, data_dir)
    return prop_lines.with_game_lines(snapshot.props, snapshot.lines)


def prop_ladder_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mispriced alternate lines, where the more likely outcome pays more than the less likely one."""
    return prop_lines.mispriced_ladders(Snapshot(spark, data_dir).props)


def approx_distinct_props(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate each sportsbook's distinct prop count from persisted weekly sketches."""
    sketches = prop_lines.weekly_prop_sketches(Snapshot(spark, data_dir).props)
    return prop_lines.distinct_props(
        write_and_reload(
            sketches, resolve_output_folder(spark, folder) / "prop_sketches"
        )
    )


def prop_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each closing prop against the player's actual statistics."""
    return build_settled_props(spark, data_dir).select(*results.RESULT_COLUMNS)


def prop_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each player goes over their line, overall and by time slot."""
    return results.hit_rates(build_settled_props(spark, data_dir))


def prop_form_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the returns from betting a player's recent form against the closing line."""
    return results.form_backtest(
        build_settled_props(spark, data_dir), Snapshot(spark, data_dir).facts
    )


def teammate_prop_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often teammates' props go over together, for pricing parlays."""
    return results.teammate_correlation(build_settled_props(spark, data_dir))
