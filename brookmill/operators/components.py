"""Connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.joins import balanced_join
from brookmill.plans.stages import Stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for a materialized table of undirected edges ``a, b``.

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    every node merges into the neighbour with the smallest hash, and the edges between the resulting groups form the
    next, smaller graph. The iteration count is logarithmic in path length, and high-degree nodes need no extra
    memory. Each intermediate result is materialized and released as soon as it is no longer needed.
    """
    leader_stages: list[Stage] = []
    graph = None
    while graph is None or not graph.rows.isEmpty():
        previous = graph
        remaining_edges = graph.rows if graph else edges.select("a", "b")
        leader_stages.append(
            Stage(_choose_leaders(remaining_edges, seed=len(leader_stages)), "leaders")
        )
        graph = Stage(_contract_edges(remaining_edges, leader_stages[-1].rows), "edges")
        if previous:
            previous.release()
    graph.release()
    components = leader_stages.pop()
    for stage in reversed(leader_stages):
        final_leaders = components.rows.selectExpr("node AS leader", "leader AS final")
        resolved = balanced_join(
            stage.rows, final_leaders, ["leader"], "left", spread_by=["node"]
        )
        previous = components
        components = Stage(
            resolved.selectExpr("node", "coalesce(final, leader) AS leader")
        )
        previous.release()
        stage.release()
    return components.rows.withColumnRenamed("leader", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"least(struct(xxhash64({seed}, a) AS hash, a AS id), struct(xxhash64({seed}, b) AS hash, b AS id))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the edges between distinct leaders. Both endpoints are resolved in one join, then regrouped by edge."""
    endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
    return (
        balanced_join(endpoints, leaders, ["node"], spread_by=["a", "b"])
        .groupBy("a", "b")
        .agg(F.min("leader").alias("low"), F.max("leader").alias("high"))
        .filter("low != high")
        .selectExpr("low AS a", "high AS b")
        .distinct()
    )
