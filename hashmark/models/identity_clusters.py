"""Cluster roster ids that may belong to the same player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.components import connected_components
from hashmark.operators.keyed import lookup_join
from hashmark.transforms.identity import keyed_roster


def identity_clusters(rosters: DataFrame) -> DataFrame:
    """Cluster ids transitively connected by shared identity keys, using the smallest id as ``cluster_id``.

    Each id is linked only to its key's smallest id, which gives the same components as linking all pairs.
    """
    roster_entries = keyed_roster(rosters)
    min_ids = roster_entries.groupBy("identity_key").agg(F.min("player_id").alias("b"))
    members = connected_components(
        lookup_join(roster_entries, min_ids, ["identity_key"]).selectExpr(
            "player_id AS a", "b"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).selectExpr(
        "node AS player_id", "cluster_id", "cluster_size"
    )
