"""Classify landed files by path and header, and determine whether they can be loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.functions.delimited import delimiter_of, split_fields
from tapstar.functions.file_names import (
    dataset_of,
    names_no_network,
    parse_period_label,
)

# Landing zone folders: text files through 2024, Parquet files after that.
RIDERSHIP_FOLDER = "frequentation"
TEXT_FOLDER = "frequentation/historique"
PARQUET_FOLDER = "frequentation/recent"
# Default year for Parquet files whose name contains only the quarter.
DEFAULT_PARQUET_YEAR = 2025

# Data file formats.
TEXT = "TEXT"
PARQUET = "PARQUET"

# File statuses. Only accepted files are loaded.
ACCEPTED = "ACCEPTED"
IGNORED = "IGNORED"
NO_PERIOD = "NO_PERIOD"
UNREADABLE = "UNREADABLE"

MANIFEST_COLUMNS = (
    "file_path",
    "file_name",
    "dataset",
    "network_guessed",
    "period_label",
    "encoding",
    "delimiter",
    "status",
    "columns",
    "digest",
)


def with_path_metadata(files_df: DataFrame, default_year: int | None) -> DataFrame:
    """Derive the file name, ``format``, dataset and period from ``file_path``. Non-ridership files get only a name."""
    path = F.col("file_path")
    name = F.col("file_name")
    file_format = F.col("format")
    is_text = path.rlike(rf"^{TEXT_FOLDER}/[^/]*\.(?i:csv|txt)\z")
    is_parquet = path.rlike(rf"^{PARQUET_FOLDER}/[^/]*\.(?i:parquet)\z")
    classified_df = files_df.withColumns(
        {
            "file_name": F.substring_index(path, "/", -1),
            "format": F.when(is_text, TEXT).when(is_parquet, PARQUET),
        }
    )
    is_data_file = file_format.isNotNull()
    fallback_year = F.when(file_format == PARQUET, F.lit(default_year))
    return classified_df.withColumns(
        {
            "dataset": F.when(is_data_file, dataset_of(name)),
            "network_guessed": F.when(is_data_file, names_no_network(name)),
            "period_label": F.when(
                is_data_file, parse_period_label(name, fallback_year)
            ),
        }
    )


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Add ``delimiter``, ``columns`` and ``status`` based on path metadata and ``first_line`` or ``parquet_columns``.

    A data file with a missing header or duplicate column names is marked unreadable.
    """
    first_line = F.col("first_line")
    columns = F.col("columns")
    text_columns = F.when(
        first_line != "", split_fields(first_line, F.col("delimiter"))
    )
    normalized_names = F.transform(
        F.coalesce("parquet_columns", text_columns), lambda name: F.lower(F.trim(name))
    )
    status = (
        F.when(F.col("format").isNull(), IGNORED)
        .when(F.col("period_label").isNull(), NO_PERIOD)
        .when(F.array_distinct(columns) == columns, ACCEPTED)
        .otherwise(UNREADABLE)
    )
    return (
        files_df.withColumn("delimiter", delimiter_of(first_line))
        .withColumn("columns", normalized_names)
        .withColumn("status", status)
        .drop("first_line", "parquet_columns")
    )
