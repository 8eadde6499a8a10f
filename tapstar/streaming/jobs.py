"""Streaming jobs. Each returns a ``DataStreamWriter`` to pass to :func:`start`.

No job sets a watermark: files can arrive years after their event dates and must still be counted. Spark
may replay a micro-batch after a restart, so every sink is idempotent and skips batches already written.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapstar.functions.measures import total_validations
from tapstar.functions.sql_text import quoted
from tapstar.layers.register import RegisterTable
from tapstar.layers.ridership import Dataset
from tapstar.layers.views import aggregate_network_monthly
from tapstar.operators.grouping import aggregate_non_null_keys
from tapstar.operators.joins import broadcast_if_small
from tapstar.plans.ingest import ingest_ridership
from tapstar.plans.upserts import upsert_current_records
from tapstar.session import checkpoint
from tapstar.sources import folders
from tapstar.sources.landing import LandingZone
from tapstar.sources.landing_folder import LandingFolder, arrivals
from tapstar.sources.manifest import DEFAULT_PARQUET_YEAR
from tapstar.sources.sinks import AppendOnlyTable, VersionedTable
from tapstar.sources.warehouse import Warehouse
from tapstar.vocabulary import INGESTED_AT, LINEAGE, PERIOD, SOURCE_FILE

# Struct column with the raw values that cannot be derived from the cleaned row. Used to detect duplicates.
RAW_REMAINDER = "_raw_remainder"
# Partition column derived from the period label. Unlike the label, it is never an empty string.
PERIOD_FOLDER = "_period"
# Target number of rows per deduplication task. Each task holds its rows in memory.
ROWS_PER_TASK = 400_000


def start(
    writer: DataStreamWriter, checkpoint_location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_location``, which must be on shared storage.

    With an ``interval`` such as ``"5 minutes"`` it runs until stopped; otherwise it processes the
    available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


def ingest_files(files_stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the ridership files in a streamed table to the raw tables. The ledger deduplicates by file name.

    The stream reads only file names; content is fetched only for new files.
    """

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        paths = [
            folders.uri_to_literal_path(uri)
            for (uri,) in batch_df.select("uri").distinct().collect()
        ]
        files_df = batch_df.sparkSession.read.load(
            paths, "parquet", files_stream.schema
        )
        ingest_ridership(warehouse, LandingZone.of_table(files_df).only(batch_df))

    return (
        LandingZone.of_table(files_stream)
        .listing()
        .writeStream.foreachBatch(ingest_batch)
    )


def watch_folder(
    landing_root: str, warehouse: Warehouse, default_year: int = DEFAULT_PARQUET_YEAR
) -> DataStreamWriter:
    """Ingest files as they arrive in a landing folder. The stream reads only file names."""

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_ridership(
            warehouse,
            LandingFolder.of_arrivals(
                batch_df, landing_root, default_year=default_year
            ),
        )

    return arrivals(warehouse.spark, landing_root).writeStream.foreachBatch(
        ingest_batch
    )


def upsert_monthly_totals(
    daily_stream: DataFrame, target: VersionedTable
) -> DataStreamWriter:
    """Maintain the monthly KPI from a daily fact stream. The state holds one row per month and network."""

    def write_batch(monthly_df: DataFrame, batch_id: int) -> None:
        if target.has_reached(batch_id):
            # A replayed batch must still be consumed, or Spark would not update the state store.
            monthly_df.write.format("noop").mode("overwrite").save()
        else:
            target.write(monthly_df.hint("rebalance"), batch_id)

    return (
        aggregate_network_monthly(daily_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )


def upsert_weekly_network_totals(
    surface_df: DataFrame, lines: DataFrame, target: VersionedTable
) -> DataStreamWriter:
    """Maintain weekly validations per commercial network and mode from a stream of cleaned surface rows.

    Each micro-batch is pre-aggregated by line and week before joining the line dimension, so a busy line
    cannot skew the join. The result is then added to the stored totals.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not target.has_reached(batch_id):
            weekly_df = aggregate_weekly_by_network(batch_df, lines)
            target.write(
                _sum_weekly_totals(
                    weekly_df.unionByName(target.read(weekly_df.schema))
                ),
                batch_id,
            )

    return surface_df.writeStream.foreachBatch(merge_batch)


def aggregate_weekly_by_network(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate cleaned surface rows by week, commercial network and mode.

    Rows without a date are dropped. Network and mode are null for unmatched lines.
    """
    keyed_df = df.withColumns(
        {
            "week_start": F.trunc("jour", "week"),
            "id_groupe_lignes": F.col("id_ligne_jointure"),
        }
    )
    per_line_df = aggregate_non_null_keys(
        keyed_df,
        ["week_start"],
        total_validations(),
        F.count("*").alias("n_rows"),
        nullable=["id_groupe_lignes"],
    )
    return _sum_weekly_totals(per_line_df.join(lines, "id_groupe_lignes", "left"))


def upsert_snapshot_stream(
    raw_stream: DataFrame, table: RegisterTable, target: VersionedTable
) -> DataStreamWriter:
    """Upsert incoming snapshot rows into a table of current records, which is the job's only state."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not target.has_reached(batch_id):
            upsert_current_records(target, table, batch_df, batch_id)

    return raw_stream.writeStream.foreachBatch(upsert_batch)


def append_deduplicated_rows(
    raw_stream: DataFrame, dataset: Dataset, target: AppendOnlyTable
) -> DataStreamWriter:
    """Clean and append incoming rows, deduplicating on every raw column except the ingestion timestamp.

    Duplicates can arrive years later, so a state store would grow without bound. Rows are checked against
    the target table instead. A duplicate has the same period and source file as the original, so the table
    is partitioned by period and sorted by source file, and only rows from the incoming files are read.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_batches = target.batches()
        if batch_id in committed_batches:
            return
        incoming_df = batch_df.drop(INGESTED_AT)
        existing_df = None
        if committed_batches:
            target_df = target.read(
                _clean_with_raw_remainder(incoming_df, dataset).schema
            )
            existing_df = _restore_raw_rows(
                filter_to_incoming_files(target_df, batch_df),
                dataset,
                incoming_df.columns,
            )
        new_df = _clean_with_raw_remainder(
            _deduplicate_new_rows(incoming_df, existing_df), dataset
        )
        target.write(
            batch_id,
            new_df.sortWithinPartitions(PERIOD_FOLDER, SOURCE_FILE),
            [PERIOD_FOLDER],
        )

    return raw_stream.writeStream.foreachBatch(append_batch)


def filter_to_incoming_files(df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter rows written by :func:`append_deduplicated_rows` to the periods and source files in ``incoming_df``."""
    files_df = checkpoint(
        incoming_df.select(_period_partition_column(), SOURCE_FILE).distinct()
    )
    periods, lower, upper = files_df.agg(
        F.collect_set(PERIOD_FOLDER), F.min(SOURCE_FILE), F.max(SOURCE_FILE)
    ).first()
    pruned_df = df.where(
        F.col(PERIOD_FOLDER).isin(periods)
        & F.col(SOURCE_FILE).between(F.lit(lower), F.lit(upper))
    )
    return pruned_df.join(
        broadcast_if_small(files_df), [PERIOD_FOLDER, SOURCE_FILE], "semi"
    )


def _deduplicate_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``existing_df``, clustered by period and file.

    A single range shuffle on all columns does both: duplicates are co-located, each task gets few files, and
    a large file is spread over many tasks. The partition count is based on the row count, since compressed
    size is a poor estimate of memory use.
    """
    keys = [
        PERIOD,
        SOURCE_FILE,
        *(quoted(name) for name in incoming_df.columns if name not in LINEAGE),
    ]
    df = incoming_df.withColumn("_is_seen", F.lit(False))
    if existing_df is not None:
        df = df.union(existing_df.withColumn("_is_seen", F.lit(True)))
    n_partitions = max(
        math.ceil(df.count() / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    distinct_df = (
        df.repartitionByRange(n_partitions, *keys)
        .groupBy(*keys)
        .agg(F.bool_or("_is_seen").alias("_is_seen"))
    )
    return distinct_df.where(~F.col("_is_seen")).drop("_is_seen")


def _period_partition_column() -> Column:
    return F.concat(F.lit("p"), PERIOD).alias(PERIOD_FOLDER)


def _clean_with_raw_remainder(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Clean rows losslessly, so that output rows are equal if and only if the raw rows are.

    A raw value is stored only where it cannot be derived from the cleaned columns.
    """
    df = raw_df.select(
        *dataset.clean_columns(raw_df.columns), F.struct("*").alias("raw")
    )
    derived = dataset.usual_raw_values()

    def remainder_column(name: str) -> Column:
        raw_value = F.col("raw")[name]
        return (
            F.when(~raw_value.eqNullSafe(derived[name]), raw_value)
            if name in derived
            else raw_value
        ).alias(name)

    remainder = F.struct(
        *(remainder_column(name) for name in raw_df.columns if name not in LINEAGE)
    )
    return df.select(
        "*", remainder.alias(RAW_REMAINDER), _period_partition_column()
    ).drop("raw")


def _restore_raw_rows(
    stored_df: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Reconstruct the raw rows from the output of :func:`_clean_with_raw_remainder`."""
    derived = dataset.usual_raw_values()

    def restore_column(name: str) -> Column:
        stored_value = F.col(name) if name in LINEAGE else F.col(RAW_REMAINDER)[name]
        return (
            F.coalesce(stored_value, derived[name]) if name in derived else stored_value
        ).alias(name)

    return stored_df.select(*map(restore_column, columns))


def _sum_weekly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("week_start", "reseau_commercial", "mode").agg(
        total_validations("total_validations"), F.sum("n_rows").alias("n_rows")
    )
