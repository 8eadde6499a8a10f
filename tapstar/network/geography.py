"""Walking-distance analysis of stops, using the register's projected coordinates in metres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.network.structure import with_parent_zone
from tapstar.operators.joins import lookup
from tapstar.operators.proximity import (
    find_nearest_within_radius,
    with_proximity_cluster,
)
from tapstar.session import checkpoint
from tapstar.vocabulary import RAIL_MODES, SURFACE_MODES

WALK_TO_RAIL_METRES = 500.0
INTERCHANGE_METRES = 150.0


def compute_rail_access(
    stops: DataFrame, radius: float = WALK_TO_RAIL_METRES
) -> DataFrame:
    """For each bus and tram stop with coordinates, find rail and metro stops within ``radius`` and the nearest one."""
    points = _get_stops_with_coordinates(stops, "mode")
    mode = F.lower("mode")
    nearest = find_nearest_within_radius(
        points.where(mode.isin(*SURFACE_MODES)),
        points.where(mode.isin(*RAIL_MODES)),
        radius,
    )
    return nearest.withColumnsRenamed(
        {"id": "stop_id", "nearest": "rail_stop_id", "distance": "distance_m"}
    )


def cluster_stops(
    stops: DataFrame, areas: DataFrame, radius: float = INTERCHANGE_METRES
) -> DataFrame:
    """Cluster stops with coordinates into connected components, linking those within ``radius`` of each other.

    A cluster that spans several interchange zones indicates a mismatch between the register and the geography.
    """
    clustered = with_proximity_cluster(
        _get_stops_with_coordinates(stops, "zone_arrets_id"), radius
    )
    cluster_stats = (
        with_parent_zone(clustered, areas)
        .groupBy("component")
        .agg(
            F.min("id").alias("cluster_id"),
            F.count("*").alias("n_stops"),
            F.count_distinct("zone_correspondance_id").alias("n_zones"),
        )
    )
    members = clustered.select(F.col("id").alias("stop_id"), "component")
    return lookup(members, "component", cluster_stats, "component").drop("component")


def _get_stops_with_coordinates(stops: DataFrame, extra_column: str) -> DataFrame:
    points = stops.select(
        "id",
        F.col("x_lambert93").alias("x"),
        F.col("y_lambert93").alias("y"),
        extra_column,
    )
    return checkpoint(points.dropna(subset=["x", "y"]))
