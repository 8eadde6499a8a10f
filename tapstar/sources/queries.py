"""Looking at the files in ``<folder>/landing_files.parquet`` without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.sources.inputs import read_table
from tapstar.sources.landing import FILES_SCHEMA, LandingZone
from tapstar.sources.manifest import PARQUET_FOLDER, TEXT_FOLDER
from tapstar.sources.records import UnifiedRecordLayout


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file's dataset, period, encoding, delimiter and validation status."""
    return _open_landing_zone(spark, folder).manifest().drop("columns", "digest")


def scan_delimited_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of all accepted text files, each parsed with its own encoding, delimiter and header."""
    return _scan(spark, folder, TEXT_FOLDER)


def scan_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of all accepted Parquet files as strings, reading each file with its own schema."""
    return _scan(spark, folder, PARQUET_FOLDER)


def _open_landing_zone(spark: SparkSession, folder: str) -> LandingZone:
    return LandingZone(read_table(spark, folder, "landing_files", FILES_SCHEMA))


def _scan(spark: SparkSession, folder: str, landing_folder: str) -> DataFrame:
    return (
        _open_landing_zone(spark, folder)
        .where(F.col("file_path").startswith(landing_folder))
        .open()
        .rows(UnifiedRecordLayout())
    )
