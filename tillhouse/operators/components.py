"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node.

    ``edges`` must have two non-null columns. Each component is identified by one of its nodes.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours.
    This shrinks any graph by a constant factor on average, so even a long chain needs only a
    logarithmic number of progressively smaller iterations. High-degree nodes are handled by
    aggregation, without collecting adjacency lists.
    """
    edges = materialize(edges.toDF("a", "b").filter("a <> b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, mappings[-1]))
        release(previous_edges)
    if not mappings:
        return edges.toDF("node", "component")
    release(edges)

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components
        joined = mapping.join(resolved.toDF("component", "_final"), "component", "left")
        components = materialize(
            joined.selectExpr("node", "nvl(_final, component) AS component")
        )
        release(mapping, resolved)
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [
        F.expr(f"struct(xxhash64({seed}, {col}) AS lot, {col} AS node)") for col in "ab"
    ]
    pairs = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashed).alias("best")
    )
    return pairs.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "new_a"), "a")
        .join(representatives.toDF("b", "new_b"), "b")
        .filter("new_a <> new_b")
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
