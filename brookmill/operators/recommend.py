"""Recommendations from user clusters (taste groups). Cost scales with the view count, not users times items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.joins import balanced_join
from brookmill.operators.ordered import OrderedGroups
from brookmill.operators.ranking import top_per_group
from brookmill.plans.stages import materialize

# A shared account may have viewed most items, so its candidate ranks are exploded in chunks of this size.
_PLACES_PER_ROW = 10_000


def recommend(
    views_df: DataFrame, limit: int = 10, num_iterations: int = 1
) -> DataFrame:
    """Recommend to each ``user`` the ``limit`` most popular unseen items in their cluster.

    Returns ``user, rank, item``. Falls back to globally popular items when a cluster has too few.
    """
    edges_df = materialize(
        views_df.groupBy("user", "item").agg(F.count("*").alias("weight")), "views"
    )
    return top_unseen_items(
        edges_df, build_taste_groups(edges_df, num_iterations), limit
    )


def build_taste_groups(edges_df: DataFrame, num_iterations: int) -> DataFrame:
    """Cluster users by label propagation on a materialized bipartite graph of ``user, item, weight`` edges.

    Each user's initial label is their most viewed item. Items and users then alternately adopt the label whose
    edge count most exceeds the count expected by chance (Barber and Clark, 2009), so that a cluster cannot
    dominate by size alone. Returns ``user, taste, degree``, where ``degree`` is the user's item count.
    """
    most_viewed_item = F.max_by("item", F.struct("weight", F.xxhash64("item")))
    users_df = edges_df.groupBy("user").agg(
        most_viewed_item.alias("taste"), F.count("*").alias("degree")
    )
    users_df = materialize(users_df, "user-tastes")
    num_edges = edges_df.count()
    for _ in range(num_iterations):
        items_df = _propagate_labels(
            edges_df, num_edges, users_df, voter="user", chooser="item"
        )
        users_df = _propagate_labels(
            edges_df, num_edges, items_df, voter="item", chooser="user"
        )
    return users_df


def top_unseen_items(edges_df: DataFrame, users_df: DataFrame, limit: int) -> DataFrame:
    """Return each user's top ``limit`` unseen items, ranked by cluster popularity and then global popularity.

    A user has seen only ``degree`` items, so restricting candidates to the top ``limit + degree`` ranks still
    gives an exact result.
    """
    popularity_df = (
        balanced_join(edges_df, users_df, ["user"], spread_by=["item"])
        .groupingSets([["taste", "item"], ["item"]], "taste", "item")
        .agg(F.count("*").alias("audience"))
    )
    by_popularity = OrderedGroups(
        materialize(popularity_df, "audiences"), ["taste"], [-F.col("audience"), "item"]
    )
    rankings_df = by_popularity.numbered("place").select("taste", "place", "item")
    candidate_ranks_df = (
        users_df.selectExpr(
            "user", "explode(array(taste, NULL)) AS taste", f"{limit} + degree AS reach"
        )
        .selectExpr("*", f"explode(sequence(1, reach, {_PLACES_PER_ROW}L)) AS first")
        .repartition("user", "first")
        .selectExpr(
            "user",
            "taste",
            f"explode(sequence(first, least(first + {_PLACES_PER_ROW - 1}, reach))) AS place",
        )
    )
    unseen_df = (
        balanced_join(
            candidate_ranks_df,
            rankings_df,
            ["taste", "place"],
            null_safe=["taste"],
            spread_by=["user"],
        )
        .join(edges_df, ["user", "item"], "left_anti")
        .groupBy("user", "item")
        .agg(
            F.expr("min(if(taste IS NOT NULL, place, NULL)) AS group_place"),
            F.expr("min(if(taste IS NULL, place, NULL)) AS overall_place"),
        )
    )
    order_by = [F.asc_nulls_last("group_place"), "overall_place"]
    return top_per_group(unseen_df, ["user"], order_by, limit, "rank").select(
        "user", "rank", "item"
    )


def _propagate_labels(
    edges_df: DataFrame, num_edges: int, labels_df: DataFrame, voter: str, chooser: str
) -> DataFrame:
    """Assign each ``chooser`` node the label that most exceeds its expected count among its ``voter`` neighbours."""
    votes_df = (
        balanced_join(
            edges_df, labels_df.select(voter, "taste"), [voter], spread_by=[chooser]
        )
        .groupBy(chooser, "taste")
        .agg(F.count("*").alias("votes"))
        .transform(materialize, "votes")
    )
    degrees_df = votes_df.groupBy(chooser).agg(F.sum("votes").alias("degree"))
    shares_df = labels_df.groupBy("taste").agg(
        (F.sum("degree") / num_edges).alias("share")
    )
    best_label = F.max_by("taste", F.expr("struct(votes - degree * share, taste)"))
    return (
        balanced_join(votes_df, shares_df, ["taste"], spread_by=[chooser])
        .transform(
            balanced_join,
            degrees_df,
            [chooser],
            spread_by=["taste"],
            keys_like=votes_df,
        )
        .groupBy(chooser)
        .agg(best_label.alias("taste"), F.max("degree").alias("degree"))
        .transform(materialize, f"{chooser}-tastes")
    )
