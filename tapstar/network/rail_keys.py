"""Reconciliation of the rail join key, which was renamed in 2023 and 2025 and may also have changed meaning.

The operator's own stop codes are stable, so they link keys across the three eras. Each
function first reduces the daily rows to their distinct codes, keys or labels.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapstar.network.structure import with_parent_zone
from tapstar.operators.components import with_connected_component
from tapstar.operators.edit_distance import edit_distance_join
from tapstar.operators.grouping import aggregate_non_null_keys
from tapstar.operators.joins import lookup
from tapstar.operators.ranking import weighted_mode
from tapstar.session import checkpoint, map_concurrently
from tapstar.vocabulary import STOP, UNDETERMINED, ZONE

STOP_CODE = ("transporteur_id", "reseau_id", "arret_code_stif")
RAIL_KEY = ("id_jointure_type", "id_arret_jointure")
MAX_NAME_DISTANCE = 2


def build_key_crosswalk(
    rail: DataFrame, stops: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return each stop code's most frequent key per era, and whether the second era kept the key or moved to zones."""
    key_counts = rail.groupBy(*STOP_CODE, *RAIL_KEY).agg(
        F.count("id_arret_jointure").alias("n_rows")
    )
    frequency_order = F.struct(
        -F.col("n_rows"), F.col("id_arret_jointure").alias("key")
    )
    eras = {"key_arret": STOP, "key_zdc": ZONE, "key_2025": UNDETERMINED}
    most_frequent_keys = [
        F.min(F.when(F.col("id_jointure_type") == era, frequency_order))["key"].alias(
            name
        )
        for name, era in eras.items()
    ]
    crosswalk = (
        key_counts.dropna(subset=STOP_CODE)
        .where(F.col("n_rows") > 0)
        .groupBy(*STOP_CODE)
        .agg(*most_frequent_keys)
    )

    parent_zones = (
        with_parent_zone(stops, areas)
        .select("id", "zone_correspondance_id")
        .toDF("key_arret", "parent_zone_id")
    )
    is_same_key, is_parent_zone = (
        F.col("key_zdc") == F.col(other) for other in ("key_arret", "parent_zone_id")
    )
    verdict = (
        F.when(is_same_key.isNull(), "UNDECIDED")
        .when(is_same_key & is_parent_zone, "BOTH")
        .when(is_same_key, "RENAMED")
        .when(is_parent_zone, "ZONE")
        .otherwise("OTHER")
    )
    return lookup(crosswalk, "key_arret", parent_zones, "key_arret").withColumn(
        "verdict", verdict
    )


def assign_station_ids(rail: DataFrame) -> DataFrame:
    """Assign a stable ``station_id`` to each connected component of rail keys linked by shared stop codes.

    Only numeric codes and keys are used, because placeholders such as ``ND`` or ``-1`` would merge
    unrelated stations.
    """
    key = F.concat_ws(":", *RAIL_KEY)
    code = F.concat_ws(":", *STOP_CODE)
    key_code_pairs = (
        checkpoint(rail.select(*STOP_CODE, *RAIL_KEY).distinct())
        .where(_all_numeric(*STOP_CODE, "id_arret_jointure"))
        .select(*RAIL_KEY, key.alias("key"), code.alias("code"))
    )
    # Link each of a code's keys to its smallest key, which connects them without generating all pairs.
    edges = lookup(
        key_code_pairs,
        "code",
        key_code_pairs.groupBy("code").agg(F.min("key").alias("first_key")),
        "code",
    )
    vertices = edges.groupBy(*RAIL_KEY, "key").agg(
        F.count_if(F.col("key") == F.col("first_key")).alias("codes_led")
    )
    members = with_connected_component(
        vertices, "key", edges.select("key", "first_key")
    )
    station_stats = members.groupBy("component").agg(
        F.min("key").alias("station_id"),
        F.count("*").alias("n_keys"),
        F.sum("codes_led").alias("n_codes"),
    )
    return lookup(
        members.select(*RAIL_KEY, "component"), "component", station_stats, "component"
    ).drop("component")


def resolve_rail_keys(rail: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Resolve the rail keys of all three eras to interchange zones, recording the method used in ``basis``.

    A first-era key is resolved as a STOP. A later key is resolved as a ZONE, unless the register has
    it only as a stop, or its stop codes mapped to that stop's zone during the first era. A key that
    resolves to no zone falls back to the first-era zone of its STOP_CODE. Otherwise the basis is NONE,
    as it is for placeholders such as ``?``, ``-1`` or a blank, which are shared by unrelated stations.
    """
    key = "id_arret_jointure"
    is_first_era = F.col("id_jointure_type") == STOP
    candidate_zones = (
        ancestry.where(_all_numeric("id_point"))
        .groupBy(F.col("id_point").alias(key))
        .agg(
            F.max(F.when(is_first_era, F.col("zone_id"))).alias("as_stop"),
            F.max(F.when(~is_first_era, F.col("zone_id"))).alias("as_zone"),
        )
    )
    key_counts = aggregate_non_null_keys(
        rail, RAIL_KEY, F.count("*").alias("n_rows"), nullable=STOP_CODE
    )
    code = F.when(_all_numeric(*STOP_CODE, key), F.concat_ws(":", *STOP_CODE))
    key_counts = checkpoint(
        lookup(
            key_counts.select(*RAIL_KEY, code.alias("code"), "n_rows"),
            key,
            candidate_zones,
            key,
        )
    )

    first_era_zones = weighted_mode(
        key_counts.where(is_first_era), ["code"], "as_stop", "n_rows"
    ).toDF("code", "by_code")
    inferred_zones = weighted_mode(
        lookup(key_counts, "code", first_era_zones, "code", "inner"),
        RAIL_KEY,
        "by_code",
        "n_rows",
    )

    as_stop = F.col("as_stop")
    as_zone = F.when(~is_first_era, F.col("as_zone"))
    by_code = F.col("by_code")
    is_stop = as_stop.isNotNull() & (
        as_zone.isNull() | ((by_code == as_stop) & (by_code != as_zone))
    )
    basis = (
        F.when(is_stop, "STOP")
        .when(as_zone.isNotNull(), "ZONE")
        .when(by_code.isNotNull(), "STOP_CODE")
    )
    zone_id = F.when(is_stop, as_stop).otherwise(F.coalesce(as_zone, by_code))
    return (
        key_counts.groupBy(*RAIL_KEY, "as_stop", "as_zone")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(inferred_zones, list(RAIL_KEY), "left")
        .select(
            *RAIL_KEY,
            zone_id.alias("zone_id"),
            basis.otherwise("NONE").alias("basis"),
            "n_rows"
        )
    )


def match_zones_by_name(
    rail: DataFrame, places: DataFrame, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Match each label whose key is not in the register to the closest interchange zone name by edit distance."""
    unmatched_labels = (
        rail.dropna(subset="arret_libelle")
        .groupBy("arret_libelle", F.col("id_arret_jointure").alias("id"))
        .count()
        .transform(lookup, "id", places.select("id"), "id", "anti")
        .groupBy("arret_libelle")
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("text", normalize_name("arret_libelle"))
    )
    zone_names = (
        places.where(F.col("granularite") == ZONE)
        .groupBy(normalize_name("nom").alias("name"))
        .agg(F.min("id").alias("zone_id"), F.count("*").alias("n_zones"))
    )
    unmatched_labels, zone_names = map_concurrently(
        rail.sparkSession, checkpoint, [unmatched_labels, zone_names]
    )

    matches = edit_distance_join(
        unmatched_labels.select("text").dropna().distinct(),
        zone_names.select("name").dropna(),
        max_distance,
    )
    best_matches = (
        matches.join(zone_names, "name")
        .groupBy("text", "distance")
        .agg(F.min("zone_id").alias("zone_id"), F.sum("n_zones").alias("n_best"))
        .groupBy("text")
        .agg(F.min(F.struct("distance", "zone_id", "n_best")).alias("best"))
    )
    return (
        lookup(unmatched_labels, "text", best_matches, "text")
        .select(
            "arret_libelle", "n_rows", "best.zone_id", "best.distance", "best.n_best"
        )
        .fillna(0, "n_best")
    )


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name and strip accents and non-alphanumeric characters; return null if the result is empty."""

    # Spark has no built-in Unicode decomposition. Arrow's is vectorised and only runs on distinct names.
    @F.arrow_udf("string")
    def normalize_nfd(text: pa.Array) -> pa.Array:
        return pc.utf8_normalize(text, "NFD")

    return F.nullif(
        F.regexp_replace(F.upper(normalize_nfd(name)), "[^A-Z0-9]", ""), F.lit("")
    )


def _all_numeric(*columns: str) -> Column:
    return F.least(
        F.lit(True),
        *(F.col(name).rlike(r"^\d+\z").eqNullSafe(True) for name in columns)
    )
