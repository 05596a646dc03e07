"""Resolve prop player names to player ids, since books identify players by name only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.players import is_surrogate
from hashmark.functions.text import folded
from hashmark.operators.fuzzy import edit_distance_pairs
from hashmark.operators.keyed import first_per_key, lookup_join
from hashmark.storage import materialize

GAME_NAME_KEY = ("name_key", "game_id")


def names_in_games(facts: DataFrame) -> DataFrame:
    """Return the players in each game with their normalized ``name_key``."""
    named_facts = facts.filter("player_name IS NOT NULL")
    return named_facts.select(
        "game_id", folded("player_name").alias("name_key"), "player_id"
    )


def candidate_count() -> Column:
    """Count a group's candidate players. Surrogate ids count only if the group has no real ids."""
    real_id_count = F.count_if(~is_surrogate("player_id"))
    return (
        F.when(real_id_count > 0, real_id_count)
        .otherwise(F.count("*"))
        .alias("candidates")
    )


def link_names(props: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each game's prop player names, with a player id where exactly one candidate in that game matches."""
    players = (
        names_in_games(facts)
        .distinct()
        .groupBy(*GAME_NAME_KEY)
        .agg(
            F.min_by("player_id", is_surrogate("player_id")).alias("player_id"),
            candidate_count(),
        )
    )
    return (
        _count_prop_names(props)
        .join(players, list(GAME_NAME_KEY), "left")
        .selectExpr(
            "game_id",
            "player_name",
            "IF(candidates = 1, player_id, NULL) AS player_id",
            "coalesce(candidates, 0) AS candidates",
            "quotes",
        )
    )


def suggest_names(
    props: DataFrame, facts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match each unmatched name to the closest player in its game within ``max_distance`` edits."""
    prop_names = materialize(_count_prop_names(props), "quoted-names")
    quoted_game_facts = lookup_join(
        facts, prop_names.select("game_id").distinct(), ["game_id"], "left_semi"
    )
    tie_breakers = (is_surrogate("player_id"), "player_id")
    known_names = materialize(
        first_per_key(names_in_games(quoted_game_facts), GAME_NAME_KEY, *tie_breakers),
        "known-names",
    )
    unmatched = prop_names.join(
        known_names, list(GAME_NAME_KEY), "left_anti"
    ).withColumnRenamed("name_key", "text")
    targets = known_names.withColumnRenamed("name_key", "target")
    candidates = edit_distance_pairs(
        unmatched, targets, ["game_id"], max_distance
    ).join(targets, ["game_id", "target"])
    best_matches = first_per_key(
        candidates, ["game_id", "text"], "distance", *tie_breakers
    )
    return unmatched.join(best_matches, ["game_id", "text"], "left").select(
        "game_id", "player_name", "player_id", "distance"
    )


def _count_prop_names(props: DataFrame) -> DataFrame:
    quote_counts = props.groupBy("game_id", "player_name").agg(
        F.count("*").alias("quotes")
    )
    return quote_counts.withColumn("name_key", folded("player_name"))
