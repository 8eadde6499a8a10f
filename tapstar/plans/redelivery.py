"""Reload files that the publisher redelivered under an already ingested file name."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapstar.functions.measures import total
from tapstar.layers.raw_ridership import RawRidership
from tapstar.layers.ridership import Dataset
from tapstar.operators.frames import create_literal_df, union_all
from tapstar.operators.joins import broadcast_if_small
from tapstar.plans.ingest import stamped_tables
from tapstar.session import checkpoint
from tapstar.sources.landing import LandingZone
from tapstar.sources.manifest import ACCEPTED
from tapstar.sources.warehouse import Warehouse
from tapstar.vocabulary import PERIOD, SOURCE_FILE

_FILE_KEY = ["dataset", "file_name"]


def reload_redelivered(
    warehouse: Warehouse, landing: LandingZone, ingested_at: datetime | None = None
) -> DataFrame:
    """Replace the stored rows of each already ingested file whose digest has changed in the landing zone.

    Only period partitions that lose or gain rows are rewritten, once each, as a period's files are batched together.
    Returns those periods with their before, removed, added and after row counts, taken from the load ledger.
    """
    raw = RawRidership(warehouse)
    files_before = raw.current_files()

    def find_changed_files(batch: LandingZone) -> DataFrame:
        accepted_files = batch.manifest().where(F.col("status") == ACCEPTED)
        return checkpoint(
            accepted_files.join(files_before, [*_FILE_KEY, "digest"], "anti").select(
                _FILE_KEY
            )
        )

    changed_files = union_all(
        map(find_changed_files, landing.among(files_before).portions())
    )
    for batch in (
        []
        if changed_files.isEmpty()
        else landing.among(changed_files).portions(["dataset", "period_label"])
    ):
        with batch.open() as delivery:
            manifest = checkpoint(
                delivery.manifest().where(F.col("status") == ACCEPTED)
            )
            _overwrite_period_partitions(
                raw, manifest, stamped_tables(delivery, ingested_at)
            )
    return _summarize_period_changes(files_before, raw.current_files(), changed_files)


def _overwrite_period_partitions(
    raw: RawRidership, manifest: DataFrame, incoming_dfs: Mapping[Dataset, DataFrame]
) -> None:
    """Overwrite the affected period partitions with ``incoming_dfs`` in one load, retaining rows from other files."""
    file_keys = broadcast_if_small(manifest.select(_FILE_KEY))
    tables = raw.tables()
    superseded_files = raw.current_files().join(file_keys, _FILE_KEY, "semi")
    periods = (
        union_all([manifest, superseded_files])
        .select("dataset", "period_label")
        .distinct()
        .collect()
    )

    def build_replacement(dataset: Dataset) -> DataFrame:
        is_affected = F.col(PERIOD).isin(
            [label for name, label in periods if name == dataset.name]
        )
        replaced_files = file_keys.where(F.col("dataset") == dataset.name).select(
            F.col("file_name").alias(SOURCE_FILE)
        )
        retained_df = (
            tables[dataset]
            .read()
            .where(is_affected)
            .join(replaced_files, SOURCE_FILE, "anti")
        )
        return union_all([retained_df, incoming_dfs[dataset]])

    periods_df = create_literal_df(
        raw.spark, periods, "dataset string, period_label string"
    )
    raw.rewrite(
        periods_df,
        manifest,
        {dataset: build_replacement(dataset) for dataset in incoming_dfs},
    )


def _summarize_period_changes(
    files_before: DataFrame, files_after: DataFrame, redelivered_files: DataFrame
) -> DataFrame:
    def sum_redelivered(count_column: str) -> Column:
        return total(F.when(F.col("is_redelivered"), F.col(count_column)))

    return (
        union_all(
            [
                files_before.withColumnRenamed("n_rows", "n_before"),
                files_after.withColumnRenamed("n_rows", "n_after"),
            ]
        )
        .join(
            redelivered_files.withColumn("is_redelivered", F.lit(True)),
            _FILE_KEY,
            "left",
        )
        .groupBy("dataset", F.col("period_label").alias(PERIOD))
        .agg(
            total("n_before").alias("rows_before"),
            sum_redelivered("n_before").alias("rows_removed"),
            sum_redelivered("n_after").alias("rows_added"),
            total("n_after").alias("rows_after"),
        )
        .where(F.col("rows_removed") + F.col("rows_added") > 0)
    )
