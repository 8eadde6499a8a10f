"""Rail traffic aggregations by place: stops, zones, stations, communes, fare zones and grid cells."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.dates import ceil_to_utc_date, is_weekend
from tapstar.functions.measures import total, total_validations
from tapstar.indicators.points import compute_mean_slot_percents
from tapstar.layers.dimensions import with_day_category
from tapstar.operators.frames import union_all
from tapstar.operators.grouping import aggregate_non_null_keys
from tapstar.operators.joins import as_of_join, lookup
from tapstar.operators.median import exact_median
from tapstar.operators.ranking import top_n_per_group
from tapstar.session import checkpoint
from tapstar.vocabulary import RAIL, RAIL_MODES, STOP

TOP_N_PLACES = 20
GRID_CELL_METRES = 1000

_RAIL_KEY = ["id_point", "id_jointure_type"]
_NEGLIGIBLE_SHARE = 1e-9


def rank_places(
    daily: DataFrame, places: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank stops and zones by total validations in descending order, without double counting.

    Keys are joined on both id and granularity, and places with the same name are not merged.
    """
    traffic = _filter_rail(daily).groupBy(_RAIL_KEY).agg(total_validations())
    ranked = (
        _join_places(traffic, places)
        .select("id", "granularite", "nom", "commune", "total_validations")
        .orderBy(F.desc("total_validations"), "id", "granularite")
    )
    return ranked if limit is None else ranked.limit(limit)


def get_top_places_per_year(
    daily: DataFrame, places: DataFrame, limit: int = TOP_N_PLACES
) -> DataFrame:
    """Return the top ``limit`` stops or zones by validations for each year, without double counting."""
    yearly = _join_places(_sum_by_key(daily, "annee", F.year("jour")), places)
    top_places = top_n_per_group(
        yearly, ["annee"], [F.desc("total_validations"), "id", "granularite"], limit
    )
    return top_places.select(
        "annee", "position", "id", "granularite", "nom", "commune", "total_validations"
    )


def aggregate_commune_monthly(daily: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate total and weekend validations by commune and month."""
    weekend_total = total(F.when(is_weekend("jour"), F.col("nb_validations"))).alias(
        "weekend"
    )
    return (
        _join_places(
            _sum_by_key(daily, "month_start", F.trunc("jour", "month"), weekend_total),
            places,
        )
        .groupBy("code_insee_commune", "month_start")
        .agg(
            F.min("commune").alias("commune"),
            F.count("*").alias("n_places"),
            total_validations("total_validations"),
            F.sum("weekend").alias("weekend_validations"),
        )
    )


def aggregate_level_monthly(daily: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Roll up monthly validations to the STOP, AREA, ZONE and NETWORK levels.

    Traffic unmatched at a level is grouped under a null ``place_id``, so every level has the same total.
    """
    levels = {
        "STOP": F.col("stop_id"),
        "AREA": F.col("area_id"),
        "ZONE": F.col("zone_id"),
        "NETWORK": F.lit(None),
    }
    return (
        _sum_by_key(daily, "month_start", F.trunc("jour", "month"))
        .join(ancestry, _RAIL_KEY, "left")
        .select("month_start", _explode_levels(levels), "total_validations")
        .groupBy("month_start", "level", "place_id")
        .agg(total_validations("total_validations"))
    )


def aggregate_station_yearly(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate validations by station and year, across the join key changes of 2023 and 2025.

    Every rail row with a date is counted exactly once; unmatched keys are grouped under a null ``station_id``.
    """
    station_keys = stations.select(
        "station_id", "id_jointure_type", F.col("id_arret_jointure").alias("id_point")
    )
    return (
        _sum_by_key(daily, "jour", F.col("jour"))
        .join(station_keys, _RAIL_KEY, "left")
        .groupBy("station_id", F.year("jour").alias("annee"))
        .agg(
            F.count_distinct("jour").alias("n_days"),
            total_validations("total_validations"),
        )
        .withColumn("daily_mean", F.col("total_validations") / F.col("n_days"))
    )


def aggregate_zone_yearly(
    daily: DataFrame, resolved_keys: DataFrame, zones: DataFrame
) -> DataFrame:
    """Aggregate validations by interchange zone and year, across all join key types, including that of 2025.

    Every rail row with a date is counted exactly once; unmatched keys are grouped under a null ``zone_id``.
    """
    return (
        _sum_by_key(daily, "annee", F.year("jour"))
        .join(_select_key_zone_mapping(resolved_keys), _RAIL_KEY, "left")
        .groupBy("annee", "zone_id")
        .agg(
            F.count("id_point").alias("n_keys"), total_validations("total_validations")
        )
        .transform(
            lookup,
            "zone_id",
            zones.select("id", "nom").toDF("zone_id", "nom"),
            "zone_id",
        )
        .select("annee", "zone_id", "nom", "n_keys", "total_validations")
    )


def estimate_zone_hourly(
    daily: DataFrame, hourly: DataFrame, categories: DataFrame, resolved_keys: DataFrame
) -> DataFrame:
    """Estimate validations by interchange zone, year, day category and hour slot.

    All rail traffic with a date is included; an unmatched zone or day category is left null. Traffic not covered by
    a key's hourly profile (all of it, if there is no profile) goes to a null slot. Profiles summing to more than 100
    percent are normalised. Daily counts are aggregated before the profile join to avoid a 24-row fan-out per day.
    """
    profile_key = [*_RAIL_KEY, "cat_jour"]
    percents = compute_mean_slot_percents(_filter_rail(hourly)).where("percent > 0")
    slots = percents.withColumnsRenamed(
        {"point_id": "id_point", "point_type": "id_jointure_type"}
    )
    total_percent = F.sum("percent")
    profile_window = Window.partitionBy(profile_key)
    shares = union_all(
        [
            slots.withColumn(
                "share",
                F.col("percent")
                / F.greatest(total_percent.over(profile_window), F.lit(100)),
            ),
            slots.groupBy(profile_key)
            .agg((1 - total_percent / 100).alias("share"))
            .where(F.col("share") > _NEGLIGIBLE_SHARE),
        ]
    )
    return (
        with_day_category(_sum_by_key(daily, "jour", F.col("jour")), categories, "left")
        .groupBy(*profile_key, F.year("jour").alias("annee"))
        .agg(total_validations("total_validations"))
        .join(_select_key_zone_mapping(resolved_keys), _RAIL_KEY, "left")
        .join(shares, profile_key, "left")
        .groupBy("zone_id", "annee", "cat_jour", "tranche_horaire")
        .agg(
            F.sum(F.col("total_validations") * F.coalesce("share", F.lit(1))).alias(
                "estimated_validations"
            )
        )
    )


def aggregate_place_daily(
    daily: DataFrame, ancestry: DataFrame, resolved_keys: DataFrame
) -> DataFrame:
    """Aggregate daily validations and masked counts by stop AREA and interchange ZONE.

    Every rail row with a date is counted once per ``level``, under a null ``place_id`` if unmatched at that level.
    """
    levels = {"AREA": F.col("area_id"), "ZONE": F.col("zone_id")}
    return (
        _sum_by_key(
            daily, "jour", F.col("jour"), F.count_if("is_truncated").alias("n_masked")
        )
        .join(ancestry.select(*_RAIL_KEY, "area_id"), _RAIL_KEY, "left")
        .join(_select_key_zone_mapping(resolved_keys), _RAIL_KEY, "left")
        .select("*", _explode_levels(levels))
        .groupBy("level", "place_id", "jour")
        .agg(
            total_validations("total_validations"), F.sum("n_masked").alias("n_masked")
        )
    )


def aggregate_grid_yearly(
    daily: DataFrame, places: DataFrame, cell_size: int = GRID_CELL_METRES
) -> DataFrame:
    """Aggregate yearly validations for each square grid cell and for its 3x3 neighbourhood."""
    cell_cols = [
        F.floor(F.col(f"{axis}_lambert93") / cell_size).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    cells = (
        _join_places(
            _sum_by_key(daily, "annee", F.year("jour")),
            places.dropna(subset=["x_lambert93", "y_lambert93"]),
        )
        .groupBy("annee", *cell_cols)
        .agg(F.count("*").alias("n_places"), total_validations("total_validations"))
    )
    # Explode each cell over its 3x3 neighbourhood and aggregate, which avoids a self-join.
    offset = F.explode(F.lit([-1, 0, 1]))
    is_centre = (F.col("dx") == 0) & (F.col("dy") == 0)
    return (
        cells.withColumn("dx", offset)
        .withColumn("dy", offset)
        .groupBy(
            "annee",
            *(
                F.try_add(f"cell_{axis}", f"d{axis}").alias(f"cell_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            *(
                F.max(F.when(is_centre, F.col(name))).alias(name)
                for name in ("n_places", "total_validations")
            ),
            F.sum("total_validations").alias("neighbourhood_validations"),
        )
        .dropna(subset="n_places")
    )


def compare_supply_and_usage(daily: DataFrame, places: DataFrame) -> DataFrame:
    """Return each commune's stop counts, rail traffic and daily usage per rail stop relative to the median commune."""
    supply = (
        places.where(F.col("granularite") == STOP)
        .dropna(subset="code_insee_commune")
        .groupBy("code_insee_commune")
        .agg(
            F.count("*").alias("n_stops"),
            F.count_if(F.lower("mode").isin(*RAIL_MODES)).alias("n_rail_stops"),
        )
    )
    usage = (
        _join_places(_sum_by_key(daily, "jour", F.col("jour")), places)
        .groupBy("code_insee_commune")
        .agg(
            total_validations("total_validations"),
            F.count_distinct("jour").alias("n_days"),
        )
    )
    daily_per_stop = F.try_divide(
        "total_validations", F.col("n_days") * F.col("n_rail_stops")
    )
    communes = checkpoint(
        supply.join(usage, "code_insee_commune", "left")
        .fillna(0)
        .withColumn("daily_per_rail_stop", daily_per_stop)
    )
    median = F.lit(exact_median(communes, "daily_per_rail_stop")).cast("double")
    return communes.withColumn("use_index", F.try_divide("daily_per_rail_stop", median))


def aggregate_fare_zone_yearly(daily: DataFrame, stop_changes: DataFrame) -> DataFrame:
    """Aggregate yearly validations by each stop's fare zone as of the validation date, using ``stop_changes``.

    ``rezoned_validations`` counts those whose stop is in a different zone in the current register.
    Dates before a stop's first change are backfilled with the zone of that change.
    """
    modified_at = F.col("derniere_modification")
    zone = F.col("zone_tarifaire")
    # Changes take effect at the next UTC midnight, so only the last change of each day ever applies.
    daily_changes = stop_changes.groupBy(
        F.col("id").alias("id_point"), ceil_to_utc_date(modified_at).alias("jour")
    ).agg(
        F.min_by(zone, modified_at).alias("earliest"),
        F.max_by(zone, modified_at).alias("latest"),
    )
    stop_window = Window.partitionBy("id_point").orderBy("jour")
    current_zone = F.last("latest").over(
        stop_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    versions = daily_changes.withColumns(
        {"number": F.row_number().over(stop_window), "current_zone": current_zone}
    )
    zone_history = union_all(
        [
            versions.select(
                "id_point",
                "jour",
                F.col("latest").alias("zone_tarifaire"),
                "current_zone",
            ),
            versions.where("number = 1").select(
                "id_point", F.col("earliest").alias("zone_tarifaire"), "current_zone"
            ),
        ]
    ).withColumn("is_known", F.lit(True))

    daily_totals = _sum_by_key(
        daily.where(F.col("id_jointure_type") == STOP), "jour", F.col("jour")
    )
    rezoned = F.when(
        ~zone.eqNullSafe(F.col("current_zone")), F.col("total_validations")
    )
    return (
        as_of_join(daily_totals, zone_history, ["id_point"], "jour")
        .where("is_known")
        .groupBy(F.year("jour").alias("annee"), zone)
        .agg(
            F.count_distinct("id_point").alias("n_stops"),
            total_validations("total_validations"),
            total(rezoned).alias("rezoned_validations"),
        )
    )


def _filter_rail(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("mode_reseau") == RAIL)


def _select_key_zone_mapping(resolved_keys: DataFrame) -> DataFrame:
    return resolved_keys.select(
        F.col("id_arret_jointure").alias("id_point"), "id_jointure_type", "zone_id"
    )


def _explode_levels(levels: Mapping[str, Column]) -> Column:
    """Explode each row into one (``level``, ``place_id``) row per hierarchy level."""
    structs = [
        F.struct(F.lit(level).alias("level"), place_id.alias("place_id"))
        for level, place_id in levels.items()
    ]
    return F.inline(F.array(*structs))


def _sum_by_key(
    daily: DataFrame, period_name: str, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Sum rail validations by key and period, dropping null dates but keeping null keys as a group."""
    return aggregate_non_null_keys(
        _filter_rail(daily).withColumn(period_name, period),
        [period_name],
        total_validations(),
        *extra_aggs,
        nullable=_RAIL_KEY,
    )


def _join_places(traffic: DataFrame, places: DataFrame) -> DataFrame:
    """Join traffic to the place dimension on id and granularity, so each key matches at most one place."""
    renamed = traffic.withColumnsRenamed(
        {"id_point": "id", "id_jointure_type": "granularite"}
    )
    return renamed.join(places, ["id", "granularite"])
