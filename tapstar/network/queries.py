"""Network queries. Each reads from a warehouse or a directory of raw tables at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from tapstar.layers.model import open_model
from tapstar.layers.register import (
    INTERCHANGE_ZONES,
    LINES,
    OPERATOR_STOPS,
    REFERENCE_STOPS,
    STOP_AREAS,
)
from tapstar.layers.ridership import RAIL_DAILY
from tapstar.network import geography, history, rail_keys, structure


def stop_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Flatten the stop register into one table, from operator stop up to interchange zone."""
    levels = open_model(spark, location).clean_tables(
        [OPERATOR_STOPS, REFERENCE_STOPS, STOP_AREAS, INTERCHANGE_ZONES]
    )
    return structure.flatten_hierarchy(*levels.values())


def line_external_code(spark: SparkSession, location: str) -> DataFrame:
    """Derive each commercial line's external code, which the register does not provide."""
    return structure.build_external_codes(open_model(spark, location).raw(LINES))


def snapshot_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the operator stops added, removed or changed in each snapshot."""
    return history.diff_snapshots(
        OPERATOR_STOPS, open_model(spark, location).raw(OPERATOR_STOPS)
    )


def rail_key_crosswalk(spark: SparkSession, location: str) -> DataFrame:
    """Map each rail stop code to its keys in the three eras, flagging keys that were renamed or moved to zone level."""
    tables = open_model(spark, location).clean_tables(
        [RAIL_DAILY, REFERENCE_STOPS, STOP_AREAS]
    )
    return rail_keys.build_key_crosswalk(*tables.values())


def rail_key_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Resolve the rail keys of every era to their interchange zones."""
    tables = open_model(spark, location).clean_tables(
        [RAIL_DAILY, REFERENCE_STOPS, STOP_AREAS, INTERCHANGE_ZONES]
    )
    rail, *levels = tables.values()
    return rail_keys.resolve_rail_keys(rail, structure.build_key_ancestry(*levels))


def station_identity(spark: SparkSession, location: str) -> DataFrame:
    """Assign a stable station id to each group of rail keys linked by stop codes across eras."""
    return rail_keys.assign_station_ids(open_model(spark, location).clean(RAIL_DAILY))


def match_unknown_stops(spark: SparkSession, location: str) -> DataFrame:
    """Suggest an interchange zone, by fuzzy name matching, for rail labels whose key is unknown."""
    model = open_model(spark, location)
    return rail_keys.match_zones_by_name(model.clean(RAIL_DAILY), model.places())


def nearest_rail_stop(spark: SparkSession, location: str) -> DataFrame:
    """Find the nearest rail or metro stop within walking distance of each bus and tram stop."""
    return geography.compute_rail_access(
        open_model(spark, location).clean(REFERENCE_STOPS)
    )


def walking_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster stops by walking distance and count the interchange zones that each cluster spans."""
    return geography.cluster_stops(
        *open_model(spark, location)
        .clean_tables([REFERENCE_STOPS, STOP_AREAS])
        .values()
    )
