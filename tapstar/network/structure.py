"""Build hierarchy and lookup tables from the stop and line register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.layers.register import LINES
from tapstar.operators.frames import union_all
from tapstar.operators.joins import lookup
from tapstar.operators.ranking import deduplicate_by_precedence
from tapstar.vocabulary import STOP, ZONE


def flatten_hierarchy(
    operator_stops: DataFrame, stops: DataFrame, areas: DataFrame, zones: DataFrame
) -> DataFrame:
    """Join each operator stop to its reference stop, stop area and interchange zone, up to the first missing parent."""
    levels = {
        "stop": (stops, F.col("zone_arrets_id")),
        "area": (areas, F.col("zone_correspondance_id")),
        "zone": (zones, F.lit(None)),
    }
    df = operator_stops.select("id", "nom", "arret_reference_id").toDF(
        "operator_stop_id", "operator_stop_name", "up"
    )
    for level, (table, parent_id) in levels.items():
        level_df = table.select("id", "nom", parent_id).toDF(
            f"{level}_id", f"{level}_name", "next_up"
        )
        df = (
            lookup(df, "up", level_df, f"{level}_id")
            .drop("up")
            .withColumnRenamed("next_up", "up")
        )
    levels_found = sum(F.col(f"{level}_id").isNotNull().cast("int") for level in levels)
    return df.drop("up").withColumn("levels_found", levels_found)


def build_key_ancestry(
    stops: DataFrame, areas: DataFrame, zones: DataFrame
) -> DataFrame:
    """Map each rail key in the register to its ``stop_id``, ``area_id`` and ``zone_id``, where they exist."""
    zone_ids = zones.select(F.col("id").alias("zone_id"))
    area_ids = areas.select(F.col("id").alias("area_id"), "zone_correspondance_id")
    stop_ancestry = (
        stops.select(F.col("id").alias("stop_id"), "zone_arrets_id")
        .transform(lookup, "zone_arrets_id", area_ids, "area_id")
        .transform(lookup, "zone_correspondance_id", zone_ids, "zone_id")
    )
    keyed_dfs = [
        stop_ancestry.withColumns(
            {"id_point": F.col("stop_id"), "id_jointure_type": F.lit(STOP)}
        ),
        zone_ids.withColumns(
            {"id_point": F.col("zone_id"), "id_jointure_type": F.lit(ZONE)}
        ),
    ]
    return union_all(keyed_dfs).select(
        "id_point", "id_jointure_type", "stop_id", "area_id", "zone_id"
    )


def with_parent_zone(stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``zone_correspondance_id`` of the stop area referenced by each row's ``zone_arrets_id``."""
    parent_zones = areas.select(
        F.col("id").alias("zone_arrets_id"), "zone_correspondance_id"
    )
    return lookup(stops, "zone_arrets_id", parent_zones, "zone_arrets_id")


def build_external_codes(raw_lines: DataFrame) -> DataFrame:
    """Return each current line's external code, ``<private code>:<short name>``, and the number of lines sharing it."""
    candidates = LINES.candidates(raw_lines, F.col("privatecode").cast("string"))
    private_code = F.trim("privatecode")
    short_name = F.col("nom_court")
    external_code = F.when(
        (private_code != "") & (short_name != ""),
        F.concat_ws(":", private_code, short_name),
    )
    current_lines = deduplicate_by_precedence(
        candidates, ["id"], [*LINES.precedence, "privatecode"]
    )
    line_codes = current_lines.select("id", external_code.alias("external_code"))
    code_counts = line_codes.groupBy("external_code").agg(
        F.count("*").alias("n_lines_with_code")
    )
    return lookup(line_codes, "external_code", code_counts, "external_code")
