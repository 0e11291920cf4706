"""Connected components for graphs of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.scratch import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` that has an edge (``a``, ``b``) to another vertex with its ``component``.

    Uses randomized contraction: each vertex is merged into the lowest-hash vertex among itself and
    its neighbours, which shrinks the graph by a constant factor in expectation. This repeats with
    a new hash seed until no edges remain. Each component is labelled with one of its vertices.
    """
    contractions: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "explode(array(a, b)) AS vertex", "a", "b"
        ).selectExpr("vertex", "explode(array(a, b)) AS neighbour")
        leader_expr = F.expr(
            f"min_by(neighbour, xxhash64({len(contractions)}, neighbour)) AS leader"
        )
        contractions.append(pin(neighbours.groupBy("vertex").agg(leader_expr)))
        for endpoint in ("a", "b"):
            edges = edges.join(
                contractions[-1].withColumnRenamed("vertex", endpoint), endpoint
            ).drop(endpoint)
            edges = edges.withColumnRenamed("leader", endpoint)
        edges = _normalize_edges(edges)

    labels = edges.selectExpr("a AS vertex", "b AS component")
    for leaders in reversed(contractions):
        joined_df = leaders.join(
            labels.withColumnRenamed("vertex", "leader"), "leader", "left"
        )
        labels = joined_df.selectExpr(
            "vertex", "coalesce(component, leader) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return pin(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
