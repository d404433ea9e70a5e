"""Compute connected components from an edge list, labelling each component with its smallest id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.joins import balanced_join
from brookmill.plans.stages import Stage


def find_min_component_ids(links: DataFrame) -> DataFrame:
    """Return ``id, component_id`` for each node in the undirected ``links`` (``a, b``) connected to a smaller id.

    Alternates the small-star and large-star steps of Kiveris et al. (2014) until every node points directly to the
    smallest id in its component. Minima use partial aggregation and high-degree nodes are salted, so no task collects
    all neighbours of a node. Each step is materialized and releases the previous stage.
    """
    edges = (
        links.filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS parent")
        .distinct()
    )
    stage = Stage(edges, "links")
    unchanged_steps = 0
    iteration = 0
    while unchanged_steps < 2:
        step = _large_star if iteration % 2 else _small_star
        min_parents = stage.rows.groupBy("id").agg(F.min("parent").alias("smallest"))
        updated_edges = (
            step(stage.rows, min_parents)
            .groupBy("id", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        previous_stage = stage
        stage = Stage(updated_edges, "links")
        previous_stage.release()
        unchanged_steps = (
            0 if stage.rows.filter("moved").count() else unchanged_steps + 1
        )
        iteration += 1
    return stage.rows.selectExpr("id", "parent AS component_id")


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    return balanced_join(edges, smallest, ["id"], spread_by=["parent"]).selectExpr(
        "if(parent = smallest, id, parent) AS id",
        "smallest AS parent",
        "parent != smallest AS moved",
    )


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = smallest.withColumnRenamed("id", "parent")
    return balanced_join(
        edges, grandparents, ["parent"], "left", spread_by=["id"]
    ).selectExpr(
        "id", "coalesce(smallest, parent) AS parent", "smallest IS NOT NULL AS moved"
    )


def merge_components(roots: np.ndarray, node: int, neighbours: np.ndarray) -> None:
    """Merge the components of ``node`` and ``neighbours`` within a tile.

    ``roots`` maps each row to the smallest index in its component and is updated in place.
    """
    neighbour_roots = roots[neighbours]
    if (neighbour_roots != roots[node]).any():
        merge_mask = np.zeros(len(roots), bool)
        merge_mask[neighbour_roots] = merge_mask[roots[node]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
