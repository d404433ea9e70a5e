"""Tests for queries with no single correct result: check sketches against exact values and models on held-out data."""

import random
from collections import Counter, defaultdict
from itertools import islice, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from brookmill.jobs.commits import queries as commits
from brookmill.jobs.commits.sql import KEY_FREQUENCIES
from brookmill.jobs.purchases import queries as purchases
from brookmill.jobs.sensors import queries as sensors
from brookmill.jobs.sensors.sql import READINGS_CTE
from brookmill.jobs.telemetry import queries as telemetry
from brookmill.jobs.telemetry.sql import DRIVING_FEATURES, SAMPLES_CTE
from brookmill.jobs.viewing import queries as viewing
from brookmill.jobs.viewing.sql import EVENTS_CTE, EXACT_VIEWERS
from brookmill.operators.components import connected_components
from brookmill.operators.models import fit_least_squares, standardize_features
from brookmill.operators.recommend import recommend
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
)


def test_approx_distinct_viewers_are_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(EXACT_VIEWERS, data_dir))
    }
    actual = collect_sorted_rows(viewing.approx_distinct_viewers(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(exact.keys())
    assert all(
        abs(row[3] - exact[row[:3]]) <= max(1, 0.03 * exact[row[:3]]) for row in actual
    )


def test_signal_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_sql = f"""{SAMPLES_CTE}
        SELECT signal_name, list(value_number) FROM samples WHERE value_number NOT NULL GROUP BY 1"""
    values = {
        name: np.array(samples)
        for name, samples in collect_sorted_rows(run_sql(values_sql, data_dir))
    }
    actual = collect_sorted_rows(telemetry.approx_signal_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(samples) for name, samples in values.items()
    }
    for name, _, *estimates in actual:
        for quantile, estimate in zip([0.05, 0.5, 0.95, 0.99], estimates, strict=True):
            assert estimate in values[name]
            assert (
                np.mean(values[name] < estimate) - 0.002
                <= quantile
                <= np.mean(values[name] <= estimate) + 0.002
            )


def test_hot_keys_are_reported_with_their_counts(spark, data_dir):
    exact = collect_sorted_rows(run_sql(KEY_FREQUENCIES, data_dir))
    total = sum(count for column, _, count in exact if column == "project")
    actual = set(collect_sorted_rows(commits.approx_hot_join_keys(spark, data_dir)))
    assert (
        {row for row in exact if row[2] >= total / 100}
        <= actual
        <= {row for row in exact if row[2] >= total / 200}
    )


def test_published_purchases_preserve_per_customer_order(spark, data_dir):
    published_df = purchases.purchases_publish_ordered(spark, data_dir)
    keys_sql = "SELECT purchase_id, customer_id::VARCHAR AS msg_key FROM purchases"
    assert_matches_sql(
        published_df.select("purchase_id", "msg_key"), keys_sql, data_dir
    )
    offsets_by_partition = defaultdict(list)
    positions_by_key = defaultdict(list)
    for _, key, partition, offset in sorted(collect_sorted_rows(published_df)):
        offsets_by_partition[partition].append(offset)
        positions_by_key[key].append((partition, offset))
    positions_by_key.pop(None)
    assert sorted(offsets_by_partition) == list(range(8))
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        a[0] == b[0] and a[1] < b[1]
        for positions in positions_by_key.values()
        for a, b in pairwise(positions)
    )


def test_driving_clusters_converge_and_beat_speed_band_baseline(spark, data_dir):
    result_df = telemetry.vehicle_driving_clusters(spark, data_dir)
    assert_matches_sql(result_df.drop("cluster_no"), DRIVING_FEATURES, data_dir)
    vehicles = sorted(collect_sorted_rows(result_df), key=lambda row: (row[1], row[0]))
    features = np.array([row[1:3] for row in vehicles])
    labels = np.array([row[3] for row in vehicles])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [scaled[labels == label] for label in range(3)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    nearest = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.mean(nearest == labels) >= 0.99
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(scaled, 3))


def test_predicted_humidity_matches_least_squares_fit(spark, sample_dir):
    valid_sql = f"""{READINGS_CTE}
        SELECT msg_partition, msg_offset, temperature, pressure, if(humidity BETWEEN 0 AND 120, humidity, NULL)
        FROM readings WHERE temperature BETWEEN 0 AND 60 AND pressure BETWEEN 0 AND 1600"""
    train, test = (
        collect_sorted_rows(
            run_sql(f"{valid_sql} AND sent_at {op} '2024-03-04'", sample_dir)
        )
        for op in ("<", ">=")
    )
    train_matrix = np.array(
        [(1, *row[2:]) for row in train if row[4] is not None], float
    )
    coefficients = np.linalg.lstsq(train_matrix[:, :3], train_matrix[:, 3])[0]
    expected = [(*row, float(coefficients @ (1, *row[2:4]))) for row in test]
    assert_rows(sensors.sensor_humidity_model(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("training", "prediction"),
    [
        ([], None),
        ([(1, 1, 5)], 5.0),
        ([(1, 7, 2), (2, 7, 4)], 6.0),
        ([(1, 1, 2), (2, 2, 4)], 6.0),
    ],
    ids=["no rows", "one row", "constant feature", "collinear features"],
)
def test_least_squares_handles_degenerate_input(spark, training, prediction):
    model = fit_least_squares(
        create_df(spark, training, "a int, b int, y int"), ["a", "b"], "y"
    )
    assert_rows(
        create_df(spark, [(3, 3)], "a int, b int").select(model), [(prediction,)]
    )


def test_constant_feature_is_scaled_to_zero(spark):
    df = create_df(spark, [(0.1, 1.0), (0.1, 3.0)], "a double, b double")
    assert_rows(
        df.select(*standardize_features(df, ["a", "b"])), [(0.0, -1.0), (0.0, 1.0)]
    )


def test_recommendations_beat_popularity_baseline_on_held_out_events(
    spark, large_sample_dir
):
    pairs_sql = f"{EVENTS_CTE} SELECT DISTINCT userid, title FROM views WHERE userid NOT NULL AND title NOT NULL"
    seen, held_out = (
        set(
            collect_sorted_rows(
                run_sql(
                    f"{pairs_sql} AND event_time {op} '2024-03-11'", large_sample_dir
                )
            )
        )
        for op in ("<", ">=")
    )
    viewers = {user for user, _ in seen}
    viewer_counts = Counter(title for _, title in seen)
    ranking = sorted(viewer_counts, key=lambda title: (-viewer_counts[title], title))
    popular = {
        (user, title)
        for user in viewers
        for title in islice((t for t in ranking if (user, t) not in seen), 10)
    }
    actual = collect_sorted_rows(viewing.title_recommendations(spark, large_sample_dir))
    recommended = {(user, title) for user, _, title in actual}
    assert sorted(row[:2] for row in actual) == sorted(
        (user, rank) for user in viewers for rank in range(1, 11)
    )
    assert len(recommended) == len(actual) and not recommended & seen
    assert {title for _, title in recommended} <= set(ranking)
    assert len(recommended & held_out) >= 1.5 * len(popular & held_out)


@pytest.mark.usefixtures("no_broadcast")
def test_recommends_all_unseen_items_when_catalog_is_small(spark):
    seen = {"everything": "abcde", "most": "abcd", "loner": "e", "": "aab"}
    views_df = create_df(
        spark,
        [(user, item) for user, items in seen.items() for item in items],
        "user string, item string",
    )
    expected = [
        (user, item)
        for user, items in seen.items()
        for item in "abcde"
        if item not in items
    ]
    assert_rows(recommend(views_df).drop("rank"), expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(1000), 400)
    components = [chain, list(range(1000, 1500)), [2000]]
    edges = [
        *pairwise(chain),
        *((node, 1000) for node in components[1][1:]),
        (2000, 2000),
    ]
    result_df = connected_components(
        create_df(spark, edges + edges[:50], "a int, b int")
    )
    members_df = (
        result_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(members_df, [(sorted(component),) for component in components])
