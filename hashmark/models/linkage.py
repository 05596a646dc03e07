"""Record linkage: assign one master id per player across statistics, rosters, facts and props.

Player entities are built from trusted ids. A trained matcher compares every other record with the
players on its team, and with an exact name match that is unique in its league. Records are matched
to entities, never to each other, so an ambiguous initial cannot merge two players.
The matcher also trains on records with no true match, and abstains unless one candidate is far more
likely than both the other candidates and no match.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.names import plain_name, with_initial
from hashmark.functions.players import is_missing_id, is_surrogate
from hashmark.functions.text import trimmed
from hashmark.models.learning import fit_logistic
from hashmark.operators.components import connected_components
from hashmark.operators.fuzzy import edit_distance_pairs
from hashmark.operators.keyed import last_per_key, lookup_join, union_by_name
from hashmark.session import run_concurrently
from hashmark.storage import materialize

log = logging.getLogger(__name__)

RECORD_COLUMNS = (
    "source",
    "source_id",
    "player_name",
    "team_abbr",
    "position",
    "season",
    "game_id",
)
COMPARISON_COLUMNS = ("record_id", "name", "role", "season", "teams")
MAX_EDIT_DISTANCE = 2
MATCH_THRESHOLD = 0.8
# One in this many players is withheld from the training candidates, so their records have no true match.
HOLDOUT_MODULUS = 10
NO_MATCH_ID = ""
# Record ids are hashes, which don't compress, so they are stored as binary and hex-encoded only where needed.
RECORD_ID_HEX_SQL = "lower(hex(record_id))"

# Matcher features for a record-candidate pair. Ids are never used as features.
FEATURES = {
    "edits": "distance",
    "abbreviated": "int(is_abbreviation)",
    "abbreviated_edits": "IF(is_abbreviation, distance, 0)",
    "both_names_differ": """int(
        NOT is_elsewhere
        AND split_part(text, ' ', 1) <> split_part(target, ' ', 1)
        AND split_part(text, ' ', -1) <> split_part(target, ' ', -1)
        AND levenshtein(replace(text, ' '), replace(target, ' ')) > 1
    )""",
    "other_team": "int(is_elsewhere)",
    "same_position": "coalesce(int(position = known_position), 0)",
    "other_position": "coalesce(int(position <> known_position), 0)",
    "seasons_apart": "IF(is_elsewhere, 0, least(greatest(first_season - season, season - last_season, 0), 3))",
}


def player_records(
    stats: DataFrame, rosters: DataFrame, facts: DataFrame, props: DataFrame
) -> DataFrame:
    """Return the distinct player records in each source, with their row counts in ``source_rows``.

    Props have no player id, team or position, so their records are per game.
    """
    common_cols = ("player_id AS source_id", "player_name", "position", "season")
    return (
        union_by_name(
            stats.selectExpr(
                "'statistics' AS source", *common_cols, "team AS team_abbr"
            ),
            rosters.selectExpr(
                "'rosters' AS source", *common_cols, "team AS team_abbr"
            ),
            facts.selectExpr("'facts' AS source", *common_cols, "team_abbr"),
            props.selectExpr("'props' AS source", "player_name", "season", "game_id"),
        )
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count("*").alias("source_rows"))
    )


def link_records(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign every record a ``master_id``, which is the player's most frequently used id.

    ``linked_by`` is 'id' if the record's own id was trusted and 'model' if the matcher selected
    the player, in which case ``match_probability`` is set. Otherwise it is 'none', and records get a
    surrogate master id derived from their name and whichever of their teams is most frequent for that name.
    ``facts`` is used to infer which teams form a league.
    """
    records = materialize(_normalize_records(records), "player-records")
    claims = materialize(_validate_claimed_ids(records), "id-claims")
    trusted, leagues = run_concurrently(
        records.sparkSession,
        lambda: materialize(
            _assign_master_ids(claims.filter("is_believed")), "trusted-records"
        ),
        lambda: _infer_leagues(facts),
    )
    queries = union_by_name(
        records.filter("claimed_id IS NULL"), claims.filter("NOT is_believed")
    ).select(*COMPARISON_COLUMNS)
    is_withheld = F.pmod(F.xxhash64("master_id"), F.lit(HOLDOUT_MODULUS)) == 0
    examples = materialize(
        _build_training_examples(trusted, is_withheld), "link-exercises"
    )
    candidates, probability = run_concurrently(
        records.sparkSession,
        lambda: _generate_candidate_pairs(
            queries.withColumn("true_id", F.lit(NO_MATCH_ID)), trusted, leagues
        ),
        lambda: _fit_matcher(
            examples,
            _generate_candidate_pairs(examples, trusted.filter(~is_withheld), leagues),
        ),
    )
    matches = materialize(_select_best_matches(candidates, probability), "link-matches")

    links = union_by_name(
        trusted.selectExpr("record_id", "master_id", "'id' AS linked_by"),
        matches.selectExpr(
            "record_id", "master_id", "'model' AS linked_by", "match_probability"
        ),
        _build_unmatched_keys(
            materialize(
                queries.join(matches, "record_id", "left_anti"), "unlinked-records"
            )
        ),
    )
    return records.join(links, "record_id", "left").selectExpr(
        *RECORD_COLUMNS,
        "source_rows",
        f"coalesce(master_id, concat('unlinked_', coalesce(stranger, {RECORD_ID_HEX_SQL}))) AS master_id",
        "coalesce(linked_by, 'none') AS linked_by",
        "match_probability",
    )


def _normalize_records(records: DataFrame) -> DataFrame:
    has_source_id = ~is_missing_id("source_id") & ~is_surrogate("source_id")
    game_teams = F.slice(F.split(F.upper("game_id"), "_"), 3, 2)
    return records.withColumns(
        {
            "record_id": F.unhex(F.md5(F.to_json(F.struct(*RECORD_COLUMNS)))),
            "name": plain_name("player_name"),
            "claimed_id": F.when(has_source_id, trimmed("source_id")),
            "role": F.nullif(F.upper(trimmed("position")), F.lit("")),
            "teams": F.coalesce(game_teams, F.array(F.upper(trimmed("team_abbr")))),
        }
    )


def _validate_claimed_ids(records: DataFrame) -> DataFrame:
    """Return records with an id, flagged ``is_believed`` if the id has a majority name and theirs matches or is null.

    This rejects placeholder ids and ids assigned to the wrong player.
    """
    claims = records.filter("claimed_id IS NOT NULL")
    majority_names = (
        claims.filter("name IS NOT NULL")
        .groupBy("claimed_id", "name")
        .agg(F.sum("source_rows").alias("uses"))
        .groupBy("claimed_id")
        .agg(
            F.max_by("name", "uses").alias("owner"),
            F.max("uses").alias("uses"),
            F.sum("uses").alias("all_uses"),
        )
        .filter("2 * uses > all_uses")
    )
    is_trusted_sql = (
        "owner IS NOT NULL AND (name IS NULL OR name = owner) AS is_believed"
    )
    with_majority_name = lookup_join(claims, majority_names, ["claimed_id"], "left")
    return with_majority_name.selectExpr(
        *COMPARISON_COLUMNS, "team_abbr", "claimed_id", "uses", is_trusted_sql
    )


def _assign_master_ids(trusted: DataFrame) -> DataFrame:
    """Add ``master_id`` to trusted records, merging ids that share a name, team, position and season."""
    match_key = ["name", "team_abbr", "role", "season"]
    min_ids = trusted.groupBy(*match_key).agg(F.min("claimed_id").alias("hub"))
    edges = lookup_join(trusted, min_ids, match_key, "left").selectExpr(
        "claimed_id AS a", "coalesce(hub, claimed_id) AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "claimed_id")
    members = materialize(
        trusted.select("claimed_id", "uses").distinct().join(components, "claimed_id"),
        "person-ids",
    )
    master_ids = members.groupBy("component").agg(
        F.expr("min_by(claimed_id, struct(-uses, claimed_id)) AS master_id")
    )
    return lookup_join(
        trusted, lookup_join(members, master_ids, ["component"]), ["claimed_id"]
    ).select(*COMPARISON_COLUMNS, "master_id")


def _infer_leagues(facts: DataFrame) -> DataFrame:
    edges = facts.selectExpr("upper(team_abbr) AS a", "upper(opponent_abbr) AS b")
    return materialize(connected_components(edges).toDF("team", "league"), "leagues")


def _build_training_examples(trusted: DataFrame, is_withheld: Column) -> DataFrame:
    """Build labelled examples from trusted names: unchanged, abbreviated, or with one deletion or transposition.

    The label is ``NO_MATCH_ID`` for withheld players, and for hard negatives whose first and last names both differ.
    """
    edit_pos_sql = "int(pmod(xxhash64(name, season), length(name))) + 1"
    variants = F.array(
        "name",
        with_initial("name"),
        F.expr(f"overlay(name, '', {edit_pos_sql}, 1)"),
        F.expr(
            f"overlay(name, reverse(substring(name, {edit_pos_sql}, 2)), {edit_pos_sql})"
        ),
        F.regexp_replace("name", r"^(\S)[^\sq](.* \S*)[^\sq](\S)$", "$1q$2q$3"),
    )
    grouped = trusted.filter("name IS NOT NULL").groupBy(
        "name", "role", "season", "teams", "master_id"
    )
    variant_idx = F.pmod(F.hash(F.expr(RECORD_ID_HEX_SQL)), F.size(variants))
    is_hard_negative = (variant_idx == F.size(variants) - 1) & (
        variants[variant_idx] != F.col("name")
    )
    return (
        grouped.agg(F.min("record_id").alias("record_id"))
        .withColumn(
            "true_id",
            F.when(is_withheld | is_hard_negative, NO_MATCH_ID).otherwise(
                F.col("master_id")
            ),
        )
        .withColumns(
            {
                "name": variants[variant_idx],
                "role": F.expr(f"IF(xxhash64({RECORD_ID_HEX_SQL}) < 0, role, NULL)"),
            }
        )
        .drop("master_id")
    )


def _build_unmatched_keys(unmatched: DataFrame) -> DataFrame:
    """Hash name and team into the ``stranger`` key. A prop has two teams and uses the more frequent one for its name."""
    record_teams = (
        unmatched.filter("name IS NOT NULL")
        .selectExpr("record_id", "name", "explode(teams) AS team")
        .fillna("")
    )
    with_counts = lookup_join(
        record_teams, record_teams.groupBy("name", "team").count(), ["name", "team"]
    )
    most_frequent = last_per_key(with_counts, ["record_id"], "count", "team")
    return most_frequent.selectExpr(
        "record_id", "md5(concat_ws('|', name, team)) AS stranger"
    )


def _generate_candidate_pairs(
    queries: DataFrame, trusted: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Pair each query record with its candidate players and compute ``FEATURES`` for each pair."""
    team_queries, stints = run_concurrently(
        queries.sparkSession,
        lambda: materialize(
            queries.filter("name IS NOT NULL").selectExpr(
                "record_id",
                "true_id",
                "name AS text",
                "role AS position",
                "bigint(season)",
                "explode(teams) AS team",
            ),
            "link-questions",
        ),
        lambda: materialize(_aggregate_stints(trusted), "player-stints"),
    )
    name_variants = union_by_name(
        stints.withColumns({"target": F.col("name"), "is_abbreviation": F.lit(False)}),
        stints.withColumns(
            {"target": with_initial("name"), "is_abbreviation": F.lit(True)}
        ),
    )
    # Many queries share a team and name, so deduplicate them before searching for candidates.
    distinct_names = materialize(
        team_queries.select("team", "text").distinct(), "asked-names"
    )
    fuzzy_matches = edit_distance_pairs(
        distinct_names, name_variants, ["team"], MAX_EDIT_DISTANCE
    ).join(name_variants, ["team", "target"])
    team_candidates = fuzzy_matches.withColumn("is_elsewhere", F.lit(False))

    unambiguous_names = (
        lookup_join(stints, leagues, ["team"])
        .groupBy("league", F.col("name").alias("text"))
        .agg(
            F.min(F.struct("master_id", "known_position")).alias("bearer"),
            F.max("master_id").alias("last_id"),
        )
        .filter("bearer.master_id = last_id")
        .selectExpr(
            "league",
            "text",
            "bearer.*",
            "0 AS distance",
            "false AS is_abbreviation",
            "true AS is_elsewhere",
        )
    )
    league_candidates = lookup_join(
        lookup_join(distinct_names, leagues, ["team"]),
        unambiguous_names,
        ["league", "text"],
    )
    pairs = lookup_join(
        team_queries,
        union_by_name(team_candidates, league_candidates),
        ["team", "text"],
    ).selectExpr(
        "record_id",
        "true_id",
        "season",
        "master_id",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )
    return materialize(pairs, "link-candidates")


def _aggregate_stints(trusted: DataFrame) -> DataFrame:
    return (
        trusted.filter("name IS NOT NULL")
        .groupBy("master_id", "name", F.col("teams")[0].alias("team"))
        .agg(
            F.mode("role", deterministic=True).alias("known_position"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )


def _fit_matcher(examples: DataFrame, candidates: DataFrame) -> Column:
    """Train on all but the last season and evaluate on the last. If there is only one season, use it for both."""
    first_season, last_season = candidates.agg(F.min("season"), F.max("season")).first()
    is_held_out = F.col("season").eqNullSafe(last_season)
    training = (
        candidates if first_season == last_season else candidates.filter(~is_held_out)
    )
    probability = fit_logistic(
        training, list(FEATURES), F.col("master_id") == F.col("true_id")
    )

    predictions = _select_best_matches(candidates.filter(is_held_out), probability)
    metrics = (
        examples.filter(is_held_out)
        .join(predictions, "record_id", "left")
        .selectExpr(
            "avg(int(master_id = true_id))",
            f"avg(int(master_id <=> true_id)) FILTER (WHERE true_id <> '{NO_MATCH_ID}')",
            f"avg(int(master_id IS NULL)) FILTER (WHERE true_id = '{NO_MATCH_ID}')",
        )
    )
    log.info(
        "held-out precision: %s; recall: %s; strangers left unlinked: %s",
        *metrics.first(),
    )
    return probability


def _select_best_matches(candidates: DataFrame, probability: Column) -> DataFrame:
    """Return each record's top candidate if it meets the threshold, normalizing odds over all candidates and no match."""
    candidate_odds = candidates.groupBy("record_id", "master_id").agg(
        F.max(probability / (1 - probability)).alias("odds")
    )
    best_matches = candidate_odds.groupBy("record_id").agg(
        F.max_by("master_id", "odds").alias("master_id"),
        F.expr("max(odds) / (1 + sum(odds)) AS match_probability"),
    )
    return best_matches.filter(F.col("match_probability") >= MATCH_THRESHOLD)
