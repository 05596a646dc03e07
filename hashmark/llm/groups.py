"""Duplicate clustering. Each row has a ``component`` label, and edges between labels merge components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.components import connected_components
from hashmark.operators.keyed import lookup_join
from hashmark.storage import materialize


def merge_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``df`` so that components connected by ``edges`` (``a``, ``b``) share one label."""
    edges = materialize(edges, "links")
    if edges.isEmpty():
        return df
    labels = connected_components(edges, is_stored=True).selectExpr(
        "node AS component", "component AS merged"
    )
    merged = lookup_join(df, labels, ["component"], "left").withColumn(
        "component", F.coalesce("merged", "component")
    )
    return materialize(merged.drop("merged"), "components")


def with_component_id(df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each row's component."""
    return lookup_join(
        df,
        df.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
