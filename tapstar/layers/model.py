"""Access to every table of the data model by name, whether materialised or derived on demand.

Reports get their inputs from a :class:`Model`, so the same report runs on a folder of raw tables,
where Spark fuses the cleaning into the scan, and on a published warehouse, where it reads the
materialised tables with partition pruning.
"""

from collections.abc import Callable, Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.functions.dates import to_utc_date
from tapstar.layers import dimensions, facts
from tapstar.layers.added_aliases import with_added_aliases
from tapstar.layers.raw_ridership import RawRidership, RawTable
from tapstar.layers.register import (
    INTERCHANGE_ZONES,
    LINES,
    REFERENCE_STOPS,
    RegisterTable,
)
from tapstar.layers.ridership import (
    RAIL_DAILY,
    RAIL_HOURLY,
    SURFACE_DAILY,
    SURFACE_HOURLY,
    Dataset,
)
from tapstar.session import map_concurrently
from tapstar.sources import folders
from tapstar.sources.inputs import read_table
from tapstar.sources.landing import FILES_SCHEMA, LandingZone
from tapstar.sources.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse

Table = Dataset | RegisterTable


class Model:
    """Data model backed by a folder of raw input tables. All other tables are derived lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._inputs: dict[str, DataFrame] = {}

    def _input(self, name: str) -> DataFrame:
        if name not in self._inputs:
            self._inputs[name] = read_table(self.spark, self.folder, name)
        return self._inputs[name]

    def _table(
        self, layer: str, name: str, derive: Callable[[], DataFrame]
    ) -> DataFrame:
        return derive()

    def raw(self, table: Table) -> DataFrame:
        """Return a raw ridership table, or all snapshots of a register table."""
        return self._input(table.input_table)

    def rules(self, table: Table) -> Table:
        """Return the cleaning rules that this model applies to ``table``."""
        return table

    def clean(self, table: Table) -> DataFrame:
        """Return a silver table: typed ridership rows, or the current rows of a register table."""
        return self._table(
            SILVER, table.clean_table, lambda: self.rules(table).clean(self.raw(table))
        )

    def raw_tables(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Load several raw tables concurrently, since opening each one triggers a small Spark job."""
        return dict(
            zip(tables, map_concurrently(self.spark, self.raw, tables), strict=True)
        )

    def clean_tables(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Load several silver tables concurrently."""
        return dict(
            zip(tables, map_concurrently(self.spark, self.clean, tables), strict=True)
        )

    def landing(self) -> LandingZone:
        """Return the landing zone of ridership files backed by the input table ``landing_files``."""
        return LandingZone.of_table(
            read_table(self.spark, self.folder, "landing_files", FILES_SCHEMA)
        )

    def manifest(self) -> DataFrame:
        """Return the landed ridership files with their status and column names."""
        return self.landing().manifest()

    def run_date(self) -> date | None:
        """Return the UTC date of the latest stop register ingestion, or None if there has been none."""
        return (
            self.raw(REFERENCE_STOPS).agg(to_utc_date(F.max("_ingested_at"))).first()[0]
        )

    def calendar(self) -> DataFrame:
        """Return the calendar dimension."""
        return self._table(
            GOLD,
            dimensions.CALENDAR_TABLE,
            lambda: dimensions.calendar(self.spark, self.run_date()),
        )

    def day_categories(self) -> DataFrame:
        """Return each calendar day with its category, derived from the input table ``special_days``."""
        return dimensions.categorise_days(self.calendar(), self._input("special_days"))

    def places(self) -> DataFrame:
        """Return the stop-or-zone dimension."""
        return self._gold(
            dimensions.PLACE_TABLE,
            dimensions.stops_and_zones,
            REFERENCE_STOPS,
            INTERCHANGE_ZONES,
        )

    def administrative_lines(self) -> DataFrame:
        """Return the line dimension."""
        return self._gold(dimensions.LINE_TABLE, dimensions.administrative_lines, LINES)

    def daily(self) -> DataFrame:
        """Return the daily fact table."""
        return self._gold(
            facts.DAILY_TABLE, facts.daily_fact, RAIL_DAILY, SURFACE_DAILY
        )

    def hourly(self) -> DataFrame:
        """Return the hourly fact table."""
        return self._gold(
            facts.HOURLY_TABLE, facts.hourly_fact, RAIL_HOURLY, SURFACE_HOURLY
        )

    def _gold(
        self, name: str, build: Callable[..., DataFrame], *sources: Table
    ) -> DataFrame:
        return self._table(
            GOLD, name, lambda: build(*self.clean_tables(sources).values())
        )


class PublishedModel(Model):
    """Data model backed by a warehouse. ``special_days.parquet`` is read from the warehouse root.

    Tables above the ``stored_up_to`` layer are recomputed rather than read, as required by jobs that
    overwrite them. Tables that have not been published are also computed on demand.
    """

    def __init__(self, warehouse: Warehouse, stored_up_to: str = GOLD):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse
        self._stored_layers = LAYERS[: LAYERS.index(stored_up_to) + 1]
        self._ridership: dict[Dataset, RawTable] = {}
        self._snapshots: dict[tuple[RegisterTable, tuple[int, ...]], DataFrame] = {}
        self._opening = Lock()

    def _table(
        self, layer: str, name: str, derive: Callable[[], DataFrame]
    ) -> DataFrame:
        is_stored = layer in self._stored_layers and self.warehouse.has(layer, name)
        return self.warehouse.read(layer, name) if is_stored else derive()

    def raw(self, table: Table) -> DataFrame:
        if isinstance(table, Dataset):
            return self.raw_ridership()[table].read()
        # Reading merges the schemas of all snapshot files, so reuse the DataFrame until a new snapshot arrives.
        bronze_table = self.warehouse.appended(BRONZE, table.raw_table)
        batches = tuple(bronze_table.batches())
        if (table, batches) not in self._snapshots:
            self._snapshots[table, batches] = bronze_table.read(batches=batches)
        return self._snapshots[table, batches]

    def raw_ridership(self) -> dict[Dataset, RawTable]:
        """Return the four raw ridership tables, loaded from a single read of the ledger. Thread-safe."""
        with self._opening:
            self._ridership = self._ridership or RawRidership(self.warehouse).tables()
        return self._ridership

    def rules(self, table: Table) -> Table:
        return (
            with_added_aliases(self.warehouse, table)
            if isinstance(table, Dataset)
            else table
        )

    def manifest(self) -> DataFrame:
        return RawRidership(self.warehouse).ledger().dropna(subset="file_path")


def open_model(spark: SparkSession, location: str) -> Model:
    """Open the model at ``location``, which is either a warehouse root or a folder of raw input tables."""
    if folders.exists(spark, f"{location}/{BRONZE}"):
        return PublishedModel(Warehouse(spark, location))
    return Model(spark, location)
