"""Connected components by graph contraction.

Each iteration merges every node into the node with the smallest hash among itself and its
neighbours. This shrinks the graph by a constant factor, so the number of iterations is logarithmic
in the graph's size, regardless of its diameter. See Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from filmloom.frames import measured
from filmloom.operators.joins import spread_join
from filmloom.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between nodes ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted.
    """
    mappings = []
    edges, metrics = measured(materialize, _normalize_edges(edges))
    while metrics["rows"]:
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1], "b"),
            "b",
            mappings[-1],
            "a",
            census=edges,
        )
        edges, metrics = measured(materialize, _normalize_edges(contracted))
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components, "node")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_node = f"least(struct(xxhash64({seed}, a), a AS to), struct(xxhash64({seed}, b), b AS to))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_node} AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["to"].alias("component"))


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    mapping: DataFrame,
    salt_col: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, if any."""
    lookup = mapping.selectExpr(f"node AS {node_col}", "component AS _into")
    joined = spread_join(
        df, lookup, [node_col], "left", left_id=[salt_col], census=census
    )
    return joined.withColumn(node_col, coalesce("_into", node_col)).select(*df.columns)
