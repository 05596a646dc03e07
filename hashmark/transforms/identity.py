"""Identity resolution for players whose id is missing from a feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.players import (
    identity_key,
    is_missing_id,
    is_surrogate,
    surrogate_id,
)
from hashmark.operators.conform import all_not_null
from hashmark.operators.keyed import (
    lookup_join,
    prefilter_by_key_hash,
    union_by_name,
    anti_join,
)
from hashmark.schemas import FACTS

ROSTER_REQUIRED = ("player_id", "player_name", "team")


def keyed_roster(rosters: DataFrame) -> DataFrame:
    """Return the ``identity_key`` and ``player_id`` of every complete roster row."""
    key = identity_key("player_name", "team", "position").alias("identity_key")
    return rosters.filter(all_not_null(ROSTER_REQUIRED)).select(key, "player_id")


def identity_map(rosters: DataFrame) -> DataFrame:
    """Map each identity key to its most frequent player id, breaking ties by the smallest id."""
    return (
        keyed_roster(rosters)
        .groupBy("identity_key", "player_id")
        .agg(F.count("*").alias("listings"))
        .groupBy("identity_key")
        .agg(
            F.min_by("player_id", F.struct(-F.col("listings"), "player_id")).alias(
                "player_id"
            ),
            F.sum("listings").alias("listings"),
            F.count("*").alias("distinct_ids"),
        )
    )


def resolve_ids(stats: DataFrame, identities: DataFrame) -> DataFrame:
    """Fill every missing ``player_id`` and record each id's origin in ``id_source``.

    The order of precedence is the row's own id ('feed'), a roster match ('roster'), then a 'surrogate'.
    Only the few rows without an id are joined.
    """
    is_missing = is_missing_id("player_id")
    surrogate = surrogate_id("player_name", "season", "week", "team", "opponent")
    resolved = _with_roster_id(
        stats.filter(is_missing), identities, "team"
    ).withColumns(
        {
            "player_id": F.coalesce("roster_id", surrogate),
            "id_source": F.expr("IF(roster_id IS NULL, 'surrogate', 'roster')"),
        }
    )
    return union_by_name(
        stats.filter(~is_missing).withColumn("id_source", F.lit("feed")),
        resolved.drop("roster_id"),
    )


def repairable_facts(facts: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the key and ``roster_id`` of each fact whose surrogate id now resolves to a roster id."""
    surrogate_facts = _with_roster_id(
        facts.filter(is_surrogate("player_id")), identities, "team_abbr"
    )
    return surrogate_facts.filter("roster_id <> player_id").select(
        *FACTS.key, "roster_id"
    )


def id_changes(facts: DataFrame, repairable: DataFrame) -> DataFrame:
    """Return the key of each ``repairable`` fact with its ``new_id``, which is null if the fact must be deleted.

    On a key collision, a row whose id is unchanged takes precedence, followed by the smallest surrogate id.
    """
    rekeyed = repairable.selectExpr(
        "* EXCEPT (player_id, roster_id)",
        "roster_id AS player_id",
        "player_id AS old_id",
    )
    candidates = rekeyed.groupBy(*FACTS.key).agg(F.min("old_id").alias("old_id"))
    potential_conflicts = prefilter_by_key_hash(
        _exclude_repairable(facts, repairable), rekeyed, FACTS.key
    )
    non_conflicting = anti_join(candidates, potential_conflicts, FACTS.key)
    new_ids = non_conflicting.selectExpr(
        "* EXCEPT (player_id, old_id)", "old_id AS player_id", "player_id AS new_id"
    )
    return repairable.drop("roster_id").join(new_ids, list(FACTS.key), "left")


def apply_id_changes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the updates and deletes from ``id_changes``. Rows with a real id pass through unchanged."""
    surrogate_facts = facts.filter(is_surrogate("player_id"))
    joined = surrogate_facts.join(
        changes.withColumn("is_changed", F.lit(True)), list(FACTS.key), "left"
    )
    repaired = joined.withColumn(
        "player_id", F.expr("IF(is_changed, new_id, player_id)")
    )
    retained = repaired.filter("player_id IS NOT NULL").drop("is_changed", "new_id")
    return union_by_name(facts.filter(~is_surrogate("player_id")), retained)


def repair_surrogates(facts: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace surrogate ids in ``facts`` with real ids wherever the rosters have a match."""
    return apply_id_changes(
        facts, id_changes(facts, repairable_facts(facts, identities))
    )


def _exclude_repairable(facts: DataFrame, repairable: DataFrame) -> DataFrame:
    unresolved = anti_join(
        facts.filter(is_surrogate("player_id")), repairable, FACTS.key
    )
    return union_by_name(facts.filter(~is_surrogate("player_id")), unresolved)


def _with_roster_id(
    df: DataFrame, identities: DataFrame, team_column: str
) -> DataFrame:
    keyed = df.withColumn(
        "identity_key", identity_key("player_name", team_column, "position")
    )
    roster_ids = identities.selectExpr("identity_key", "player_id AS roster_id")
    return lookup_join(keyed, roster_ids, ["identity_key"], "left").drop("identity_key")
