"""Indicator queries. Each reads from a warehouse or a folder of raw tables at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from tapstar.indicators import lines, networks, places, points
from tapstar.layers.model import open_model
from tapstar.layers.register import (
    INTERCHANGE_ZONES,
    LINES,
    OPERATORS,
    REFERENCE_STOPS,
    STOP_AREAS,
)
from tapstar.layers.ridership import RAIL_DAILY
from tapstar.network.history import extract_stop_changes
from tapstar.network.queries import rail_key_resolution
from tapstar.network.rail_keys import assign_station_ids
from tapstar.network.structure import build_key_ancestry


def kpi_time_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up validations by day, month, year and all time, per network and for both combined."""
    return networks.compute_time_rollup(open_model(spark, location).daily())


def kpi_fare_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the breakdown of validations by fare category for each year and network."""
    return networks.compute_fare_mix(open_model(spark, location).daily())


def kpi_hourly_volume(spark: SparkSession, location: str) -> DataFrame:
    """Estimate validations by network, day and hour slot."""
    model = open_model(spark, location)
    return networks.estimate_hourly_volume(
        points.compute_daily_totals(model.daily()),
        model.hourly(),
        model.day_categories(),
    )


def kpi_weighted_hourly_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each network's hourly profile, weighting stops and lines by their traffic."""
    model = open_model(spark, location)
    return networks.compute_weighted_profile(
        points.compute_daily_totals(model.daily()),
        model.hourly(),
        model.day_categories(),
    )


def network_disruptions(spark: SparkSession, location: str) -> DataFrame:
    """Detect periods, such as strikes, in which much of a network was far below its baseline traffic."""
    model = open_model(spark, location)
    return networks.detect_disruptions(
        points.compute_daily_totals(model.daily()), model.day_categories()
    )


def approx_active_points(spark: SparkSession, location: str) -> DataFrame:
    """Return the approximate distinct count of reporting stops and lines by month, by year and overall."""
    return networks.estimate_active_points(open_model(spark, location).daily())


def approx_count_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate quantiles of daily counts by year, network and fare."""
    return networks.estimate_count_quantiles(open_model(spark, location).daily())


def kpi_daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return daily validations per stop and line, with an upper bound that allows for masked counts."""
    return points.compute_daily_totals(open_model(spark, location).daily())


def kpi_rolling_week(spark: SparkSession, location: str) -> DataFrame:
    """Return rolling 7-day and year-to-date validations per stop and line."""
    return points.compute_rolling_week(kpi_daily_totals(spark, location))


def kpi_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Return like-for-like year-over-year growth per stop and line."""
    return points.compute_yoy_growth(kpi_daily_totals(spark, location))


def kpi_typical_day(spark: SparkSession, location: str) -> DataFrame:
    """Return mean and median daily validations per stop and line, by year and day category."""
    model = open_model(spark, location)
    return points.compute_daily_baselines(
        points.compute_daily_totals(model.daily()), model.day_categories()
    )


def daily_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Detect days on which a stop or line was far from its baseline, e.g. due to strikes, events or bad data loads."""
    model = open_model(spark, location)
    return points.detect_anomalies(
        points.compute_daily_totals(model.daily()), model.day_categories()
    )


def kpi_peak_slot(spark: SparkSession, location: str) -> DataFrame:
    """Return the peak hour slot per stop and line for each day category."""
    return points.get_peak_slots(open_model(spark, location).hourly())


def kpi_top_stops_strict(spark: SparkSession, location: str) -> DataFrame:
    """Rank all rail stops and zones by validations, counting each key only at its own granularity."""
    model = open_model(spark, location)
    return places.rank_places(model.daily(), model.places())


def top_stops_per_year(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 rail stops or zones by validations for each year."""
    model = open_model(spark, location)
    return places.get_top_places_per_year(model.daily(), model.places())


def kpi_zone_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up monthly rail validations to the stop, stop area, interchange zone and network levels."""
    model = open_model(spark, location)
    hierarchy_tables = model.clean_tables(
        [REFERENCE_STOPS, STOP_AREAS, INTERCHANGE_ZONES]
    )
    return places.aggregate_level_monthly(
        model.daily(), build_key_ancestry(*hierarchy_tables.values())
    )


def kpi_zone_yearly(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly rail validations per interchange zone, across all join key types, including that of 2025."""
    model = open_model(spark, location)
    return places.aggregate_zone_yearly(
        model.daily(),
        rail_key_resolution(spark, location),
        model.clean(INTERCHANGE_ZONES),
    )


def kpi_zone_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Estimate validations by interchange zone, year, day category and hour slot."""
    model = open_model(spark, location)
    resolved_keys = rail_key_resolution(spark, location)
    return places.estimate_zone_hourly(
        model.daily(), model.hourly(), model.day_categories(), resolved_keys
    )


def kpi_station_yearly(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten-year series of rail validations per station, across join key changes."""
    model = open_model(spark, location)
    return places.aggregate_station_yearly(
        model.daily(), assign_station_ids(model.clean(RAIL_DAILY))
    )


def kpi_commune_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly rail validations per commune, for municipal reporting."""
    model = open_model(spark, location)
    return places.aggregate_commune_monthly(model.daily(), model.places())


def supply_versus_use(spark: SparkSession, location: str) -> DataFrame:
    """Compare each commune's stop count with its rail traffic."""
    model = open_model(spark, location)
    return places.compare_supply_and_usage(model.daily(), model.places())


def kpi_fare_zone_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly rail validations by each stop's fare zone as of the validation date."""
    model = open_model(spark, location)
    return places.aggregate_fare_zone_yearly(
        model.daily(), extract_stop_changes(model.raw(REFERENCE_STOPS))
    )


def ridership_grid(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly rail validations on a one-kilometre grid, for maps."""
    model = open_model(spark, location)
    return places.aggregate_grid_yearly(model.daily(), model.places())


def kpi_operator_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return each operator's monthly bus and tram validations and its share of the surface network."""
    model = open_model(spark, location)
    return lines.aggregate_operator_monthly(
        model.daily(), model.administrative_lines(), model.clean(OPERATORS)
    )


def top_lines_per_operator(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 5 administrative lines by validations for each operator and year."""
    model = open_model(spark, location)
    return lines.get_top_lines(model.daily(), model.administrative_lines())


def line_service_versus_use(spark: SparkSession, location: str) -> DataFrame:
    """Report lines without validations, and validations on days when no line was in service."""
    model = open_model(spark, location)
    return lines.compare_line_service_and_usage(model.daily(), model.clean(LINES))
