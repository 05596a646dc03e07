"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.keyed import lookup_join, union_by_name
from hashmark.storage import materialize

# With a fixed node ordering, a star graph of any size contracts in two passes. Reseeding breaks up long chains.
PASSES_PER_SEED = 3


def connected_components(edges: DataFrame, is_stored: bool = False) -> DataFrame:
    """Label every node of the undirected ``edges`` (columns ``a``, ``b``) with its ``component``.

    The label is one of the component's nodes. Each pass maps every node to the node with the
    smallest hash among itself and its neighbours. This shrinks the graph by a constant factor, so
    even a long chain takes a logarithmic number of passes. A pass is one aggregation and two joins,
    and never builds adjacency lists. The edges are materialized first unless ``is_stored`` is set.
    """
    mappings: list[DataFrame] = []
    edges = edges if is_stored else materialize(_normalize_edges(edges), "edges")
    while not mappings or not edges.isEmpty():
        mapping = _merge_into_neighbours(edges, seed=len(mappings) // PASSES_PER_SEED)
        # Materialize the node mapping and remaining edges together so each pass needs only one write.
        checkpoint = materialize(
            union_by_name(mapping, _contract_edges(edges, mapping)), "contraction"
        )
        mappings.append(
            checkpoint.filter("node IS NOT NULL").select("node", "component")
        )
        edges = checkpoint.filter("a IS NOT NULL").select("a", "b")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS later_component"
        )
        labels = mapping.join(parent_labels, "component", "left").selectExpr(
            "node", "coalesce(later_component, component) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS candidate",
        )
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias(
                "component"
            )
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            mapping.selectExpr(f"node AS {endpoint}", f"component AS new_{endpoint}"),
            [endpoint],
        )
    return _normalize_edges(
        edges.selectExpr("new_a AS a", "new_b AS b").filter("a <> b")
    )
