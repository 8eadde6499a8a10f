"""The output warehouse: Parquet tables under one root folder, registered in the session catalog."""

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapstar.functions.sql_text import literal, quoted
from tapstar.session import new_scratch_dir
from tapstar.sources import folders
from tapstar.sources.sinks import (
    AppendOnlyTable,
    VersionedTable,
    counted,
    unsorted_writes,
)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
# The sandbox is reserved for analysts' own tables; no job writes to it.
SANDBOX = "sandbox"
LAYERS = (BRONZE, SILVER, GOLD, SANDBOX)

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been published."""


class Warehouse:
    """Manage tables stored at ``<root>/<layer>/<table>`` and registered as ``<name>_<layer>.<table>``.

    If ``root`` is None, a new scratch directory in the session's shared folder is used. ``name`` defaults
    to the root folder's name. Jobs read tables by path, so they do not need a metastore; the catalog
    entries exist for dashboards and analysts.
    """

    def __init__(self, spark: SparkSession, root: str | None, name: str | None = None):
        self.spark = spark
        self.root = folders.qualify_path(
            spark, new_scratch_dir(spark) if root is None else str(root)
        )
        self.name = re.sub(
            r"\W", "_", name or self.root.rpartition("/")[2], flags=re.ASCII
        ).lower()
        self._namespaces: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        self._attached: dict[str, str] = {}

    def path(self, layer: str, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer}/{table}"

    def appended(self, layer: str, table: str) -> AppendOnlyTable:
        """Return a handle to an append-only table, written in batches."""
        return AppendOnlyTable(self.spark, self.path(layer, table))

    def versioned(self, layer: str, table: str) -> VersionedTable:
        """Return a handle to a versioned table, used as a merge target."""
        return VersionedTable(self.spark, self.path(layer, table))

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/_streams/{stream_name}"

    def identifier(self, layer: str, table: str) -> str:
        """Return the qualified SQL identifier of a table or view."""
        return f"{self.name}_{layer}.{table}"

    def create_namespace(self, layer: str) -> None:
        """Create a layer's namespace if it does not exist. Raise ``ValueError`` if another warehouse owns it."""
        if layer in self._namespaces:
            return
        namespace = f"{self.name}_{layer}"
        location = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {literal(location)}"
        )
        registered = dict(self.spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect())[
            "Location"
        ]
        if registered != location:
            raise ValueError(
                f"The namespace {namespace} belongs to {registered}; give {self.root} another name."
            )
        self._namespaces.add(layer)

    def replace(
        self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Overwrite a table's data and schema, and return the number of rows written.

        The new version is written to a separate folder before the catalog entry is switched to it, so the
        previous version and its views remain queryable after a failure.
        """
        if self.has(layer, table):
            # An interrupted replace may have left the catalog pointing at the folder about to be overwritten.
            self.attach(layer, table)
        observed_df, observation = counted(df)
        with unsorted_writes(self.spark):
            self.versioned(layer, table).write(observed_df, partition_by=partition_by)
        self._schemas[self._required(layer, table)] = df.schema
        log.info(
            "%s: %d rows written", self.attach(layer, table), observation.get["rows"]
        )
        return observation.get["rows"]

    def replace_partitions(
        self, layer: str, table: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions whose ``partition_column`` value appears in ``df``.

        If the table is not yet partitioned by that column, it is rewritten with that partitioning.
        """
        folder = self._required(layer, table)
        if self._partitioning(folder) == [partition_column]:
            with unsorted_writes(self.spark):
                df.write.option("partitionOverwriteMode", "dynamic").parquet(
                    folder, "overwrite", partition_column
                )
            self._attached.pop(self.identifier(layer, table), None)
            self.attach(layer, table)
        else:
            replaced_values = [
                value for (value,) in df.select(partition_column).distinct().collect()
            ]
            retained_df = self.read(layer, table).where(
                ~F.col(partition_column).isin(replaced_values).eqNullSafe(True)
            )
            self.replace(layer, table, df.unionByName(retained_df), [partition_column])

    def has(self, layer: str, table: str) -> bool:
        """Return whether a table has a committed version, i.e. a :meth:`replace` has completed."""
        return self.versioned(layer, table).folder() is not None

    def tables(self, layer: str) -> list[str]:
        """List the names of the committed tables in a layer."""
        markers = folders.glob_paths(
            self.spark, f"{self.root}/{layer}", "*/?/_VERSION_*"
        )
        return sorted({marker.split("/")[-3] for marker in markers})

    def read(
        self, layer: str, table: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current version of a table."""
        folder = self._required(layer, table)
        return self.spark.read.load(
            folder, "parquet", schema or self._schemas.get(folder)
        )

    def attach(self, layer: str, table: str) -> str:
        """Register a table's current version in the catalog and return its identifier."""
        identifier = self.identifier(layer, table)
        folder = self._required(layer, table)
        if self._attached.get(
            identifier
        ) != folder or not self.spark.catalog.tableExists(identifier):
            schema = self._schemas.get(folder) or self.read(layer, table).schema
            partition_by = self._partitioning(folder)
            self._register(layer, table, folder, schema, partition_by)
            if partition_by:
                self.spark.catalog.recoverPartitions(identifier)
            self._attached[identifier] = folder
        return identifier

    def attach_partitions(
        self,
        layer: str,
        table: str,
        schema: StructType,
        partition_by: Sequence[str],
        partitions: Iterable[Sequence],
    ) -> str:
        """Register a partitioned table with only the given partitions and return its identifier."""
        identifier = self._register(
            layer, table, self.path(layer, table), schema, partition_by
        )
        specs = [
            ", ".join(
                f"{name} = {literal(value)}"
                for name, value in zip(partition_by, values, strict=True)
            )
            for values in partitions
        ]
        if specs:
            self.spark.sql(
                f"ALTER TABLE {identifier} ADD "
                + " ".join(f"PARTITION ({spec})" for spec in specs)
            )
        return identifier

    def describe(self, layer: str, table: str, comment: str) -> None:
        """Set a table's comment in the catalog."""
        self.spark.sql(
            f"COMMENT ON TABLE {self.attach(layer, table)} IS {literal(comment)}"
        )

    def create_view(self, layer: str, view: str, query: str, comment: str) -> None:
        """Create or replace a catalog view."""
        self.create_namespace(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier(layer, view)} COMMENT {literal(comment)} AS {query}"
        )

    def view(self, layer: str, view: str) -> DataFrame:
        """Read a catalog view."""
        return self.spark.table(self.identifier(layer, view))

    def _register(
        self,
        layer: str,
        table: str,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> str:
        identifier = self.identifier(layer, table)
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.create_namespace(layer)
        # The table is external, so dropping it removes the catalog entry but not the data files.
        self.spark.sql(f"DROP TABLE IF EXISTS {identifier}")
        self.spark.sql(
            f"CREATE TABLE {identifier} ({columns}) USING parquet {partitioning} LOCATION {literal(folder)}"
        )
        return identifier

    def _partitioning(self, folder: str) -> list[str]:
        """Infer a folder's partition columns from its Hive-style subdirectories."""
        subdirs = folders.glob_paths(self.spark, folder, "*=*")
        return (
            [
                subdirs[0].rpartition("/")[2].partition("=")[0],
                *self._partitioning(subdirs[0]),
            ]
            if subdirs
            else []
        )

    def _required(self, layer: str, table: str) -> str:
        folder = self.versioned(layer, table).folder()
        if folder is None:
            raise MissingTableError(
                f"{layer}/{table} is missing from {self.root}; run the job that publishes it."
            )
        return folder
