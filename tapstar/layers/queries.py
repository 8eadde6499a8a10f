"""Queries for the model's tables and views. Each reads from a warehouse or a folder of raw tables at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from tapstar.layers import register, ridership, views
from tapstar.layers.model import open_model


def silver_rail_daily(spark: SparkSession, location: str) -> DataFrame:
    """Return daily rail counts in a unified, typed schema, with each row's join key type."""
    return open_model(spark, location).clean(ridership.RAIL_DAILY)


def silver_surface_daily(spark: SparkSession, location: str) -> DataFrame:
    """Return daily bus and tram counts in a unified, typed schema, keyed by administrative line."""
    return open_model(spark, location).clean(ridership.SURFACE_DAILY)


def silver_rail_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Return hourly rail profiles in a unified, typed schema."""
    return open_model(spark, location).clean(ridership.RAIL_HOURLY)


def silver_surface_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Return hourly bus and tram profiles in a unified, typed schema."""
    return open_model(spark, location).clean(ridership.SURFACE_HOURLY)


def silver_operator_stops(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each operator-declared stop (pole or platform)."""
    return open_model(spark, location).clean(register.OPERATOR_STOPS)


def silver_reference_stops(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each reference stop shared across operators."""
    return open_model(spark, location).clean(register.REFERENCE_STOPS)


def silver_stop_areas(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each stop area."""
    return open_model(spark, location).clean(register.STOP_AREAS)


def silver_interchange_zones(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each interchange zone."""
    return open_model(spark, location).clean(register.INTERCHANGE_ZONES)


def silver_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per commercial line, preferring its most recently ingested active version."""
    return open_model(spark, location).clean(register.LINES)


def silver_operators(spark: SparkSession, location: str) -> DataFrame:
    """Return each operator with its latest contact details; this also serves as the operator dimension."""
    return open_model(spark, location).clean(register.OPERATORS)


def dim_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Return the calendar dimension, from 2015 to one year after the latest register ingestion."""
    return open_model(spark, location).calendar()


def calendar_day_category(spark: SparkSession, location: str) -> DataFrame:
    """Return each calendar day's category, derived from the list of holidays and school vacations."""
    return open_model(spark, location).day_categories()


def dim_stop_or_zone(spark: SparkSession, location: str) -> DataFrame:
    """Return the combined dimension of reference stops and interchange zones."""
    return open_model(spark, location).places()


def dim_line(spark: SparkSession, location: str) -> DataFrame:
    """Return the administrative line dimension, with attributes from one representative commercial line each."""
    return open_model(spark, location).administrative_lines()


def kpi_monthly_by_mode(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly validations and masked counts for the rail and surface networks."""
    return views.aggregate_network_monthly(open_model(spark, location).daily())


def kpi_top_stops(spark: SparkSession, location: str) -> DataFrame:
    """Rank all rail stops and zones, grouped by name and commune, by validations in descending order."""
    model = open_model(spark, location)
    return views.get_top_rail_stops(model.daily(), model.places())


def kpi_hourly_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean share of daily validations in each hour slot, by network and day category."""
    return views.compute_mean_hourly_profile(open_model(spark, location).hourly())
