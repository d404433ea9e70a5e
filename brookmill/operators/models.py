"""Small models that are fitted by aggregation and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import quote


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit a least-squares linear regression and return its prediction expression, or null for empty input.

    The training rows must not contain nulls. Means and covariances are computed in a single pass. Constant or
    collinear features get the minimum-norm solution.
    """
    names = [quote(name) for name in (*features, target)]
    covariances = ", ".join(
        f"covar_pop({row}, {column})" for row in names[:-1] for column in names
    )
    means = ", ".join(f"double(avg({name}))" for name in names)
    count, means, moments = train_df.selectExpr(
        "count(*)", f"array({means})", f"array({covariances})"
    ).first()
    if not count:
        return F.lit(None).cast("double")
    cov_matrix = np.reshape(moments, (len(features), len(names)))
    weights = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[
        0
    ].tolist()
    terms = (
        f"{weight!r}D * ({name} - {mean!r}D)"
        for weight, name, mean in zip(weights, names, means)
    )
    return F.expr(" + ".join([f"{means[-1]!r}D", *terms]))


def standardize_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the features scaled to zero mean and unit variance over ``df``. Constant features become 0."""
    stats_template = "struct(avg({0}), if(min({0}) < max({0}), stddev_pop({0}), 0))"
    stats = df.selectExpr(
        *(stats_template.format(quote(name)) for name in features)
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, stats)
    ]


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_col: str,
    tolerance: float = 0.002,
) -> Column:
    """Run k-means from the cluster assignment in ``initial_col`` and return the final assignment as an expression.

    Each iteration is one aggregation over the materialized table ``points`` and never increases the cost, so the
    result is at least as good as the initial assignment. Converges when the fraction of points that would be
    reassigned is at most ``tolerance``.
    """
    assignment = F.col(initial_col)
    previous = F.lit(None)
    while True:
        moved = F.count_if(~assignment.eqNullSafe(previous)).alias("moved")
        centroid = F.array(*map(F.avg, features)).alias("centre")
        clusters = (
            points.groupBy(assignment.alias("id"))
            .agg(F.count("*").alias("size"), moved, centroid)
            .collect()
        )
        if not clusters:
            return assignment
        if sum(cluster.moved for cluster in clusters) <= tolerance * sum(
            cluster.size for cluster in clusters
        ):
            return previous
        previous = assignment
        assignment = _nearest_centroid(
            features, {cluster.id: cluster.centre for cluster in clusters}
        )


def _nearest_centroid(
    features: Sequence[str], centroids: dict[int, Sequence[float]]
) -> Column:
    def distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({quote(name)} - {value!r}D, 2)"
            for name, value in zip(features, centroid)
        )

    candidates = ", ".join(
        f"struct({distance_sql(centroid)} AS distance, {i} AS id)"
        for i, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates})).id")
