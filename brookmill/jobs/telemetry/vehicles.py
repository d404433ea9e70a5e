"""Per-vehicle reports. Test rigs share one name, causing skew, so no report sends all of a vehicle's samples to one task."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from brookmill.functions.names import field, quote
from brookmill.functions.times import HOUR, from_epoch_millis, to_micros
from brookmill.jobs.telemetry.uploads import (
    CHARGE_SIGNAL,
    SPEED_SIGNAL,
    UNIT_DIMENSION,
    parse_samples,
)
from brookmill.operators.components import connected_components
from brookmill.operators.joins import balanced_join
from brookmill.operators.models import refine_clusters, standardize_features
from brookmill.operators.ordered import OrderedGroups
from brookmill.operators.payloads import parse_json
from brookmill.operators.timeline import (
    as_of_join,
    session_time_bucket,
    number_sessions,
)
from brookmill.plans.stages import materialize
from brookmill.sources.topics import MESSAGE_ID_COLUMNS

MAX_SPEED_KMH = 260
MIN_VALID_EVENT_TIME = datetime(2000, 1, 1, tzinfo=UTC)


def sessionize_trips(
    messages: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return each vehicle's trips with top speed and distance. A gap longer than ``max_gap`` starts a new trip.

    Distance is summed within each time bucket first, then the segments between consecutive buckets are added.
    """
    points = (
        _parse_valid_speeds(messages)
        .filter("sample_time IS NOT NULL")
        .groupBy("vehicle_name", F.col("sample_time").alias("time"))
        .agg(F.max("value_number").alias("speed"))
        .select(
            "vehicle_name",
            session_time_bucket("time", max_gap),
            F.struct("time", "speed").alias("point"),
        )
    )
    previous_point = F.lag("point").over(
        Window.partitionBy("vehicle_name", "cell").orderBy("point.time")
    )
    bucket_stats = (
        points.withColumn("before", previous_point)
        .withColumn("km", _distance_km(F.col("before"), F.col("point")))
        .groupBy("vehicle_name", "cell")
        .agg(
            F.min("point").alias("entry"),
            F.max("point").alias("exit"),
            F.count("*").alias("points"),
            F.max("point.speed").alias("top_speed"),
            F.sum("km").alias("km"),
        )
        .selectExpr("*", "entry.time AS start", "exit.time AS end")
    )
    sessionized = number_sessions(
        bucket_stats, ["vehicle_name"], "start", "end", max_gap, "trip_no"
    )
    previous_exit = F.lag("exit").over(
        Window.partitionBy("vehicle_name", "trip_no").orderBy("cell")
    )
    return (
        sessionized.withColumn(
            "km", F.col("km") + _distance_km(previous_exit, F.col("entry"))
        )
        .groupBy("vehicle_name", "trip_no")
        .agg(
            F.min("start").alias("trip_start"),
            F.max("end").alias("trip_end"),
            F.sum("points").alias("point_count"),
            F.max("top_speed").alias("top_speed"),
            F.sum("km").alias("distance_km"),
        )
    )


def join_speed_with_charge(messages: DataFrame) -> DataFrame:
    """Join each speed reading to the vehicle's latest battery charge as of that time."""
    points = (
        parse_samples(messages, [SPEED_SIGNAL, CHARGE_SIGNAL])
        .dropna(subset=["vehicle_name", "sample_time", "value_number"])
        .groupBy("vehicle_name", "sample_time")
        .agg(
            F.max(
                F.when(F.col("signal_name") == SPEED_SIGNAL, F.col("value_number"))
            ).alias("speed"),
            F.max(
                F.when(F.col("signal_name") == CHARGE_SIGNAL, F.col("value_number"))
            ).alias("charge"),
        )
    )
    points = materialize(points, "speed-and-charge")
    speeds = points.filter("speed IS NOT NULL").drop("charge")
    charges = points.filter("charge IS NOT NULL").drop("speed")
    joined = as_of_join(
        speeds, charges, ["vehicle_name"], "sample_time", right_time_as="charge_time"
    )
    return joined.select(
        "vehicle_name", "sample_time", "speed", "charge", "charge_time"
    )


def find_identity_groups(messages: DataFrame) -> DataFrame:
    """Group vehicle names into connected components, linked by shared on-board units."""
    edges = materialize(
        _parse_unit_observations(messages)
        .selectExpr("vehicle_name AS node", "unit")
        .distinct(),
        "links",
    )
    # Link each unit's vehicles to the one with the smallest name, which connects them without generating all pairs.
    unit_owners = edges.groupBy("unit").agg(F.min("node").alias("owner"))
    owner_edges = materialize(
        balanced_join(edges, unit_owners, ["unit"], spread_by=["node"]).drop("unit"),
        "unit-owners",
    )
    components = connected_components(
        owner_edges.filter("node != owner").toDF("a", "b")
    )
    members = (
        owner_edges.groupBy("node")
        .agg(F.count_if(F.expr("node = owner")).alias("units"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS vehicle_name", "coalesce(component, node) AS component", "units"
        )
    )
    members = materialize(members, "vehicle-components")
    groups = members.groupBy("component").agg(
        F.min("vehicle_name").alias("group_name"),
        F.count("*").alias("vehicle_count"),
        F.sum("units").alias("unit_count"),
    )
    return balanced_join(
        members, groups, ["component"], spread_by=["vehicle_name"]
    ).drop("component", "units")


def detect_unit_moves(messages: DataFrame) -> DataFrame:
    """Detect vehicle changes between consecutive observations of an on-board unit, ordered by event time.

    A unit whose clock has been reset reports times near 1970. These observations fall back to the message timestamp.
    """
    event_time = F.when(
        F.col("time") < MIN_VALID_EVENT_TIME, F.col("msg_timestamp")
    ).otherwise(F.col("time"))
    observations = (
        _parse_unit_observations(messages)
        .withColumn("time", event_time)
        .drop("msg_timestamp")
    )
    observations = materialize(observations.dropna().distinct(), "unit-sightings")

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_vehicle": F.lag("vehicle_name").over(window),
            "last_seen_at": F.lag("time").over(window),
        }

    return (
        OrderedGroups(observations, ["unit"], ["time", "vehicle_name"])
        .with_neighbours(build_lag_columns, before=1)
        .filter("from_vehicle != vehicle_name")
        .selectExpr(
            "unit AS vid",
            "from_vehicle",
            "last_seen_at",
            "vehicle_name AS to_vehicle",
            "time AS moved_at",
        )
    )


def cluster_driving_profiles(messages: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Cluster vehicles by mean speed and fraction of zero-speed samples. ``cluster_no`` increases with speed.

    K-means is initialized from quantile buckets of mean speed, so the result is deterministic.
    """
    features = ["mean_speed", "stop_share"]
    speeds = (
        _parse_valid_speeds(messages)
        .select(*MESSAGE_ID_COLUMNS, "sample_no", "vehicle_name", "value_number")
        .distinct()
    )
    vehicles = speeds.groupBy("vehicle_name").agg(
        F.avg("value_number").alias("mean_speed"),
        F.expr("avg(double(value_number = 0)) AS stop_share"),
    )
    vehicles = materialize(vehicles, "driving-features")
    scaled_features = dict(zip(["x", "y"], standardize_features(vehicles, features)))
    initial_cluster = F.expr(
        f"int((place - 1) * {num_clusters} DIV {max(vehicles.count(), 1)})"
    )
    ranked = OrderedGroups(vehicles, [], ["mean_speed", "vehicle_name"]).numbered(
        "place"
    )
    points = materialize(
        ranked.withColumns({**scaled_features, "band": initial_cluster}),
        "driving-points",
    )
    clustered = points.withColumn(
        "cluster", refine_clusters(points, list(scaled_features), "band")
    )
    cluster_speeds = clustered.groupBy("cluster").agg(F.avg("mean_speed")).collect()
    sorted_clusters = [
        cluster for cluster, _ in sorted(cluster_speeds, key=lambda row: row[::-1])
    ]
    cluster_no = (
        F.array_position(F.lit(sorted_clusters).cast("array<int>"), F.col("cluster"))
        - 1
    )
    return clustered.select(
        "vehicle_name", *features, cluster_no.cast("int").alias("cluster_no")
    )


def _parse_unit_observations(messages: DataFrame) -> DataFrame:
    schema = f"vehicleName string, collectionEventTime bigint, dimensions struct<{quote(UNIT_DIMENSION)}: string>"
    observations = parse_json(
        messages, "msg_value", schema, keep=["msg_timestamp"]
    ).select(
        "msg_timestamp",
        F.col("vehicleName").alias("vehicle_name"),
        field("dimensions", UNIT_DIMENSION).alias("unit"),
        from_epoch_millis(F.col("collectionEventTime")).alias("time"),
    )
    return observations.filter("vehicle_name != '' AND unit != ''")


def _parse_valid_speeds(messages: DataFrame) -> DataFrame:
    samples = parse_samples(messages, [SPEED_SIGNAL])
    return samples.filter(
        f"vehicle_name IS NOT NULL AND value_number BETWEEN 0 AND {MAX_SPEED_KMH}"
    )


def _distance_km(start_point: Column, end_point: Column) -> Column:
    """Estimate the distance between two points from their mean speed, or return 0 if ``start_point`` is null."""
    hours = (
        F.unix_micros(end_point["time"]) - F.unix_micros(start_point["time"])
    ) / to_micros(HOUR)
    return F.coalesce(
        (start_point["speed"] + end_point["speed"]) / 2 * hours, F.lit(0.0)
    )
