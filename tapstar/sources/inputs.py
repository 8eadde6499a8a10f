"""Batch and streaming readers for input tables, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapstar.sources.folders import escape_glob

# Cap the micro-batch size so that little work is lost if the job fails while processing a backlog.
MAX_BATCH_BYTES = 256 << 30
# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read an input table, inferring the schema unless ``schema`` is given."""
    return spark.read.load(table_path(folder, name), "parquet", schema)


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # The file source requires a directory unless the path is a glob pattern.
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
        f"{escape_glob(str(folder).rstrip('/'))}/{{{name}.parquet}}"
    )
