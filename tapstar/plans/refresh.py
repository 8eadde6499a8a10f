"""Scheduled jobs. Stages run in order, and a failure stops all downstream stages.

Raw tables track what has been ingested and all other tables are overwritten, so an interrupted
job can simply be rerun.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from tapstar.layers.model import PublishedModel
from tapstar.layers.raw_ridership import RawRidership
from tapstar.layers.register import (
    LINES_FOLDER,
    REGISTER_TABLES,
    STOPS_FOLDER,
    RegisterTable,
)
from tapstar.plans import ingest, place_traffic, rebuild
from tapstar.session import run_concurrently
from tapstar.sources import folders
from tapstar.sources.landing import LandingZone
from tapstar.sources.landing_folder import LandingFolder
from tapstar.sources.manifest import DEFAULT_PARQUET_YEAR, PARQUET_FOLDER, TEXT_FOLDER
from tapstar.sources.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse

LANDING_FOLDERS = (STOPS_FOLDER, LINES_FOLDER, TEXT_FOLDER, PARQUET_FOLDER)


def set_up(warehouse: Warehouse, landing_root: str) -> None:
    """Create the namespaces and landing folders if they do not exist."""
    for layer in LAYERS:
        warehouse.create_namespace(layer)
    for folder in LANDING_FOLDERS:
        folders.create_folder(warehouse.spark, f"{landing_root}/{folder}")


def refresh_register(
    warehouse: Warehouse,
    landing_root: str,
    run_date: date | None = None,
    load_times: Mapping[RegisterTable, datetime] | None = None,
) -> None:
    """Run the daily job: append the six landed snapshots, then rebuild the clean tables and dimensions."""
    set_up(warehouse, landing_root)
    ingest.ingest_register(warehouse, landing_root, load_times)
    rebuild_register(warehouse, run_date)


def rebuild_register(warehouse: Warehouse, run_date: date | None = None) -> None:
    """Rebuild the tables downstream of the raw register. ``run_date`` defaults to the date of its latest load."""
    bronze_model = PublishedModel(warehouse, stored_up_to=BRONZE)
    # Open the raw tables once up front so the three concurrent steps can share them.
    bronze_model.raw_tables(REGISTER_TABLES)
    *_, run_date = run_concurrently(
        warehouse.spark,
        lambda: rebuild.rebuild_clean_register(warehouse, bronze_model),
        lambda: ingest.publish_raw_register(warehouse, bronze_model),
        lambda: run_date or bronze_model.run_date(),
    )
    rebuild.publish_dimensions(
        warehouse, PublishedModel(warehouse, stored_up_to=SILVER), run_date
    )


def refresh_ridership(
    warehouse: Warehouse,
    landing: LandingZone | str,
    default_year: int = DEFAULT_PARQUET_YEAR,
) -> DataFrame:
    """Run the quarterly job: ingest new files, then rebuild the clean tables, facts and views.

    ``landing`` is a landing zone root path or a ``LandingZone``, such as one that holds files as rows.
    With a path, ``default_year`` applies to Parquet files whose name has a quarter but no year.
    Returns the files that this run loaded or rejected, with their status.
    """
    if isinstance(landing, str):
        landing = LandingFolder.at(warehouse.spark, landing, default_year=default_year)
    processed_files = ingest.ingest_ridership(warehouse, landing)
    rebuild_ridership(warehouse)
    return processed_files


def rebuild_ridership(warehouse: Warehouse) -> None:
    """Rebuild the tables downstream of raw ridership. Also run this after changing a cleaning rule."""
    bronze_model = PublishedModel(warehouse, stored_up_to=BRONZE)
    run_concurrently(
        warehouse.spark,
        lambda: rebuild.rebuild_clean_ridership(warehouse, bronze_model),
        lambda: RawRidership(warehouse).publish(bronze_model.raw_ridership()),
    )
    rebuild.publish_facts(warehouse, PublishedModel(warehouse, stored_up_to=SILVER))


def restore_catalog(warehouse: Warehouse) -> None:
    """Register every table and view of a fully loaded warehouse in a catalog that lacks them."""
    ingest.publish_raw_register(warehouse)
    RawRidership(warehouse).publish()
    for layer in (SILVER, GOLD):
        for table in warehouse.tables(layer):
            warehouse.attach(layer, table)
    rebuild.publish_views(warehouse)
    if warehouse.has(GOLD, place_traffic.TRAFFIC_TABLE):
        place_traffic.publish_monthly_view(warehouse)


def full_load(
    warehouse: Warehouse,
    landing_root: str,
    run_date: date | None = None,
    default_year: int = DEFAULT_PARQUET_YEAR,
) -> DataFrame:
    """Build the warehouse from a landing zone. The register loads first because the views need its dimensions."""
    refresh_register(warehouse, landing_root, run_date)
    return refresh_ridership(warehouse, landing_root, default_year)
