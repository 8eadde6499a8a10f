"""The four raw ridership tables: every ingested row as strings, with the union of the source files' columns.

A load appends to each table, partitioned by period, and then commits its files to the ledger. Readers
only see committed loads, so each file is ingested atomically, and a later run can tell what is loaded
from the ledger without scanning any data. Stored rows are immutable: when the schema gains a column,
it reads as null in earlier rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tapstar.functions.sql_text import literal, quoted
from tapstar.layers.ridership import DATASETS, Dataset
from tapstar.operators.frames import union_all
from tapstar.session import map_concurrently
from tapstar.sources import folders
from tapstar.sources.manifest import ACCEPTED
from tapstar.sources.records import escape_column_name
from tapstar.sources.sinks import AppendOnlyTable, unsorted_writes
from tapstar.sources.warehouse import BRONZE, Warehouse
from tapstar.vocabulary import BATCH, INGESTED_AT, LINEAGE, PERIOD, SOURCE_FILE

LEDGER_TABLE = "ridership_files"

# Load ID reserved for adopted external tables.
ADOPTION_LOAD_ID = 0
# Status of a ledger entry without a file: its load contains the full period and overwrites it.
REWRITTEN = "REWRITTEN"

_LEDGER_SCHEMA = (
    "load int, file_path string, file_name string, dataset string, period_label string, status string, "
    "columns array<string>, n_rows bigint, adopted_from string, digest string, run int"
)
_FILE_KEY = ["dataset", "period_label", "file_name"]


class RawRidership:
    """The raw ridership tables of a warehouse. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._ledger = warehouse.appended(BRONZE, LEDGER_TABLE)

    def ledger(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Return the accepted and rejected files of the given loads (default: all), with ``status`` and ``n_rows``."""
        return self._ledger.read(_LEDGER_SCHEMA, load_ids)

    def loaded_files(self) -> DataFrame:
        """Return the ledger entries of all ingested files, including header-only ones."""
        return self.ledger().where(F.col("status") == ACCEPTED)

    def current_files(self) -> DataFrame:
        """Like :meth:`loaded_files`, but keep only the latest load of each dataset and file name."""
        latest_load = F.max("load").over(Window.partitionBy("dataset", "file_name"))
        return (
            self.loaded_files()
            .withColumn("latest", latest_load)
            .where("load = latest")
            .drop("latest")
        )

    def adopt(self, locations: Mapping[Dataset, str]) -> None:
        """Register external raw tables as the initial load. They are read in place, never copied or modified."""
        load_ids = self._ledger.batches()
        if ADOPTION_LOAD_ID in load_ids:
            return
        if load_ids:
            raise ValueError(
                f"{self.warehouse.root} already holds ridership; adopt tables before the first load."
            )

        def build_entries(dataset: Dataset) -> DataFrame:
            external_df = self.spark.read.parquet(locations[dataset])
            return _count_rows_per_file(dataset, external_df).withColumns(
                {
                    "status": F.lit(ACCEPTED),
                    "columns": F.lit(
                        [name for name in external_df.columns if name not in LINEAGE]
                    ),
                    "adopted_from": F.lit(
                        folders.qualify_path(self.spark, locations[dataset])
                    ),
                }
            )

        self._record(
            ADOPTION_LOAD_ID,
            union_all(map_concurrently(self.spark, build_entries, locations)),
        )

    def append(
        self,
        manifest: DataFrame,
        dfs: Mapping[Dataset, DataFrame],
        run_id: int | None = None,
        block_sizes: DataFrame | None = None,
    ) -> int:
        """Append ``dfs``, the rows of the files in ``manifest``, as one load of ``run_id`` and return the load ID.

        If ``block_sizes`` is not given, the load is read back to count the rows of each file.
        """
        load_id = self._ledger.next_batch()
        entries = manifest.join(
            self._store(load_id, dfs, block_sizes), _FILE_KEY, "left"
        )
        self._record(load_id, entries.withColumn("run", F.lit(run_id).cast("int")))
        return load_id

    def rewrite(
        self, periods: DataFrame, manifest: DataFrame, dfs: Mapping[Dataset, DataFrame]
    ) -> int:
        """Like :meth:`append`, but ``dfs`` overwrite entire (dataset, period_label) partitions."""
        load_id = self._ledger.next_batch()
        row_counts = self._store(load_id, dfs)
        rewrite_entries = (
            union_all(
                [periods, row_counts.join(manifest, ["dataset", "file_name"], "anti")]
            )
            .groupBy("dataset", "period_label")
            .agg(F.sum("n_rows").alias("n_rows"), F.lit(REWRITTEN).alias("status"))
        )
        self._record(
            load_id,
            union_all([manifest.join(row_counts, _FILE_KEY, "left"), rewrite_entries]),
        )
        return load_id

    def tables(self) -> dict[Dataset, "RawTable"]:
        """Return a snapshot of the four tables; later loads are not visible in it."""
        nonempty_file_columns = F.when(F.col("n_rows") > 0, F.col("columns"))
        # Collect one row per partition (load, dataset and period), regardless of the number of files.
        parts = (
            self.ledger()
            .where(F.col("status").isin(ACCEPTED, REWRITTEN))
            .groupBy("load", "dataset", "period_label", "adopted_from")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.bool_or(F.col("status") == REWRITTEN).alias("rewrites"),
                F.array_distinct(F.flatten(F.collect_set(nonempty_file_columns))).alias(
                    "columns"
                ),
            )
            .collect()
        )
        return {
            dataset: RawTable(
                self.warehouse,
                dataset,
                sorted(part for part in parts if part.dataset == dataset.name),
            )
            for dataset in DATASETS
        }

    def publish(self, tables: Mapping[Dataset, "RawTable"] | None = None) -> None:
        """Register the ledger and the four ``tables`` (default: the current snapshot) in the catalog."""
        schema = StructType.fromDDL(_LEDGER_SCHEMA).add(BATCH, IntegerType())
        self.warehouse.attach_partitions(
            BRONZE,
            LEDGER_TABLE,
            schema,
            [BATCH],
            [(n,) for n in self._ledger.batches()],
        )
        map_concurrently(
            self.spark, RawTable.publish, (tables or self.tables()).values()
        )

    def _store(
        self,
        load_id: int,
        dfs: Mapping[Dataset, DataFrame],
        block_sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Write a load and return the number of rows stored per file."""

        def write_dataset(dataset: Dataset) -> None:
            with unsorted_writes(self.spark):
                _get_loads_table(self.warehouse, dataset).write(
                    load_id, dfs[dataset], [PERIOD]
                )

        def count_written_rows(dataset: Dataset) -> DataFrame:
            table = _get_loads_table(self.warehouse, dataset)
            return _count_rows_per_file(
                dataset, table.read(f"{SOURCE_FILE} string, {PERIOD} string", [load_id])
            )

        map_concurrently(self.spark, write_dataset, dfs)
        if block_sizes is not None:
            return _count_rows_per_file(F.col("dataset"), block_sizes, weight="n_rows")
        empty_df = self._ledger.read(_LEDGER_SCHEMA, []).select(*_FILE_KEY, "n_rows")
        return union_all(
            map_concurrently(self.spark, count_written_rows, dfs) or [empty_df]
        )

    def _record(self, load_id: int, entries: DataFrame) -> None:
        entries = entries.withColumn("load", F.lit(load_id)).fillna(0, "n_rows")
        self._ledger.write(load_id, entries.hint("rebalance"))


@dataclass(frozen=True)
class RawTable:
    """A snapshot of one raw table. ``parts`` holds its partition metadata from the ledger, oldest first."""

    warehouse: Warehouse
    dataset: Dataset
    parts: Sequence[Row]

    def read(self) -> DataFrame:
        """Read the current rows using the merged schema of all source files."""
        load_ids = sorted({load_id for load_id, _ in self._partitions})
        df = _get_loads_table(self.warehouse, self.dataset).read(self._schema, load_ids)
        if self._adopted:
            adopted_df = self.warehouse.spark.read.schema(self._schema).parquet(
                self._adopted.adopted_from
            )
            df = df.unionByName(adopted_df.withColumn(BATCH, F.lit(ADOPTION_LOAD_ID)))
        return df.where(self._is_current).select(*self._columns)

    def publish(self) -> None:
        """Register the table in the catalog as a view equivalent to :meth:`read`."""
        table_name = _loads_table_name(self.dataset)
        source = self.warehouse.attach_partitions(
            BRONZE, table_name, self._schema, [BATCH, PERIOD], self._partitions
        )
        columns = ", ".join(self._columns)
        if self._adopted:
            adopted_columns = set(map(quoted, (*self._adopted.columns, *LINEAGE)))
            select_list = ", ".join(
                name if name in adopted_columns else "NULL" for name in self._columns
            )
            adopted_sql = f"SELECT {select_list}, {ADOPTION_LOAD_ID} FROM parquet.{quoted(self._adopted.adopted_from)}"
            source = (
                f"(SELECT {columns}, {BATCH} FROM {source} UNION ALL {adopted_sql})"
            )
        query = f"SELECT {columns} FROM {source} WHERE {self._is_current}"
        self.warehouse.create_view(
            BRONZE,
            self.dataset.raw_table,
            query,
            f"{self.dataset.name} rows, as delivered",
        )

    @property
    def _schema(self) -> StructType:
        """The merged schema: columns used by cleaning, other source columns, lineage columns and the load ID."""
        file_columns = {
            name if part.load == ADOPTION_LOAD_ID else escape_column_name(name)
            for part in self.parts
            for name in part.columns
        }
        names = [
            *self.dataset.columns_read,
            *sorted(file_columns - {*self.dataset.columns_read}),
            SOURCE_FILE,
            PERIOD,
        ]
        schema = StructType([StructField(name, StringType()) for name in names])
        return schema.add(INGESTED_AT, TimestampType()).add(BATCH, IntegerType())

    @property
    def _columns(self) -> list[str]:
        return [quoted(name) for name in self._schema.names if name != BATCH]

    @property
    def _adopted(self) -> Row | None:
        return next(
            (part for part in self.parts if part.load == ADOPTION_LOAD_ID), None
        )

    @property
    def _partitions(self) -> list[tuple[int, str]]:
        """The non-empty (load, period) partitions stored in the warehouse."""
        return [
            (part.load, part.period_label)
            for part in self.parts
            if part.n_rows and part.load != ADOPTION_LOAD_ID
        ]

    @property
    def _is_current(self) -> str:
        """A SQL predicate that excludes rows whose period a later load overwrote. It allows partition pruning."""
        rewritten = defaultdict(list)
        for part in self.parts:
            if part.rewrites:
                rewritten[part.load].append(literal(part.period_label))
        conditions = (
            f"({BATCH} >= {load} OR {PERIOD} NOT IN ({', '.join(rewritten[load])}))"
            for load in rewritten
        )
        return " AND ".join(conditions) or "TRUE"


def _loads_table_name(dataset: Dataset) -> str:
    return f"{dataset.raw_table}_loads"


def _get_loads_table(warehouse: Warehouse, dataset: Dataset) -> AppendOnlyTable:
    return warehouse.appended(BRONZE, _loads_table_name(dataset))


def _count_rows_per_file(
    dataset: Dataset | Column, df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count rows per file, or sum the ``weight`` column if given. ``dataset`` may be a column of dataset names."""
    dataset_name = F.lit(dataset.name) if isinstance(dataset, Dataset) else dataset
    counts = df.groupBy(dataset_name, PERIOD, SOURCE_FILE).agg(
        F.sum(weight) if weight else F.count("*")
    )
    return counts.toDF(*_FILE_KEY, "n_rows")
