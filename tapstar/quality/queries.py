"""Entry points for the data quality checks. Each runs on the warehouse or folder of raw tables at ``location``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapstar.indicators.points import compute_daily_totals
from tapstar.layers.model import open_model
from tapstar.layers.register import REGISTER_TABLES
from tapstar.layers.ridership import (
    DATASETS,
    RAIL_DAILY,
    RAIL_HOURLY,
    SURFACE_DAILY,
    SURFACE_HOURLY,
)
from tapstar.quality import register, ridership
from tapstar.sources.warehouse import SILVER, Warehouse
from tapstar.vocabulary import PERIOD

QUARANTINE_TABLE = "quarantaine"


def qc_null_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows with a null stop or line key in each clean ridership table."""
    return ridership.count_null_keys(open_model(spark, location).clean_tables(DATASETS))


def qc_layer_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Check that the clean and fact tables exist and that their row counts match the raw tables."""
    return ridership.reconcile_layer_counts(
        open_model(spark, location).raw_tables(DATASETS), Warehouse(spark, location)
    )


def qc_out_of_period_rows(spark: SparkSession, location: str) -> DataFrame:
    """Count each daily file's rows outside the period in its name, a sign of late data or a wrongly assumed year."""
    model = open_model(spark, location)
    return ridership.count_out_of_period_rows(
        model.clean(RAIL_DAILY), model.clean(SURFACE_DAILY)
    )


def qc_profile_sums(spark: SparkSession, location: str) -> DataFrame:
    """Find hourly profiles whose percentages do not sum to about 100."""
    model = open_model(spark, location)
    return ridership.find_incomplete_profiles(
        model.clean(RAIL_HOURLY), model.clean(SURFACE_HOURLY)
    )


def qc_grain_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate keys at the declared grain of the daily fact table."""
    return ridership.find_grain_duplicates(open_model(spark, location).daily())


def qc_missing_days(spark: SparkSession, location: str) -> DataFrame:
    """Find the date gaps in which a stop or line reported no data."""
    return ridership.find_missing_days(
        compute_daily_totals(open_model(spark, location).daily())
    )


def qc_unmatched_fact_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find daily fact keys with no matching dimension row, and the validations that indicators miss as a result."""
    model = open_model(spark, location)
    return ridership.find_unmatched_keys(
        model.daily(), model.places(), model.administrative_lines()
    )


def key_ambiguity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Measure how much traffic of each rail join key type matches a stop, a zone, both or neither."""
    model = open_model(spark, location)
    return ridership.measure_key_ambiguity(model.daily(), model.places())


def qc_register_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Report the row count and latest ingestion time of each raw register table."""
    return register.check_freshness(
        open_model(spark, location).raw_tables(REGISTER_TABLES)
    )


def qc_reference_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Report each register snapshot's size, days since the previous snapshot and number of conflicting ids."""
    return register.summarize_snapshots(
        open_model(spark, location).raw_tables(REGISTER_TABLES)
    )


def qc_orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """Find current register records whose foreign key is null or has no matching parent."""
    return register.find_orphans(
        open_model(spark, location).clean_tables(REGISTER_TABLES)
    )


def _get_raw_tables_by_name(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {
        dataset.input_table: df
        for dataset, df in open_model(spark, location).raw_tables(DATASETS).items()
    }
