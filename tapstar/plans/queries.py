"""Entry points that run each write job on a ``folder`` of input tables and report on the stored result.

Tables are written to ``output``, which defaults to a new location in the session's shared folder.
Rerunning a job with the same ``output`` resumes it.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.functions.aliases import Alias
from tapstar.functions.measures import total_validations
from tapstar.layers import dimensions, facts, views
from tapstar.layers.model import Model
from tapstar.layers.raw_ridership import ADOPTION_LOAD_ID, RawRidership
from tapstar.layers.register import LINES, REFERENCE_STOPS, REGISTER_TABLES
from tapstar.layers.ridership import DATASETS, RAIL_DAILY, Dataset
from tapstar.network.history import build_stop_history
from tapstar.operators.frames import create_literal_df, union_with_label, union_all
from tapstar.plans import (
    backfill,
    place_traffic,
    rebuild,
    redelivery,
    refresh,
    register_history,
    repairs,
    upserts,
)
from tapstar.session import map_concurrently, new_scratch_dir, run_concurrently
from tapstar.sources import folders
from tapstar.sources.inputs import table_path
from tapstar.sources.manifest import ACCEPTED, TEXT_FOLDER
from tapstar.sources.warehouse import GOLD, SILVER, Warehouse
from tapstar.vocabulary import INGESTED_AT, PERIOD, RAIL

# Default cutoff timestamps for the first batch of a backfill.
FIRST_RUN_UNTIL = datetime(2022, 1, 1, tzinfo=UTC)
FIRST_MERGE_UNTIL = datetime(2025, 1, 1, tzinfo=UTC)
# The publisher's latest column name for the rail key. What its values identify is not yet known.
NEW_KEY_ALIAS = Alias("id_lieu", meaning="INCONNU_LIEU")


def ridership_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the quarterly refresh on top of the existing raw tables and return the published monthly view."""
    model = Model(spark, folder)
    warehouse = Warehouse(spark, output)
    run_concurrently(
        spark,
        lambda: _register_raw_tables(warehouse, folder),
        lambda: warehouse.replace(GOLD, dimensions.PLACE_TABLE, model.places()),
    )
    refresh.refresh_ridership(warehouse, model.landing())
    return warehouse.view(GOLD, views.MONTHLY_VIEW)


def reload_redelivered_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replace the rows of files redelivered under the same name and return the periods that changed."""
    warehouse = Warehouse(spark, output)
    _register_raw_tables(warehouse, folder)
    return redelivery.reload_redelivered(warehouse, Model(spark, folder).landing())


def silver_ridership_rebuild(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the four clean ridership tables and return their row counts and null key counts."""
    return rebuild.rebuild_clean_ridership(
        Warehouse(spark, output), Model(spark, folder)
    )


def silver_reference_rebuild(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the six clean register tables and return their raw and stored row counts."""
    model = Model(spark, folder)
    row_counts = rebuild.rebuild_clean_register(Warehouse(spark, output), model)
    table_stats = map_concurrently(
        spark,
        lambda table: (
            table.clean_table,
            model.raw(table).count(),
            row_counts[table.clean_table],
        ),
        REGISTER_TABLES,
    )
    return create_literal_df(
        spark, table_stats, "table_name string, n_raw_rows bigint, n_rows bigint"
    )


def gold_dimensions_publish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Overwrite the five dimension tables and return their row counts and distinct id counts.

    The calendar ends one year after ``run_date``, which defaults to the date of the register's latest load.
    """
    model = Model(spark, folder)
    warehouse = Warehouse(spark, output)
    rebuild.publish_dimensions(warehouse, model, run_date or model.run_date())
    table_stats = {
        table: warehouse.read(GOLD, table).agg(
            F.count("*").alias("n_rows"), F.count_distinct(key).alias("n_ids")
        )
        for table, key in dimensions.DIMENSION_PRIMARY_KEYS.items()
    }
    return union_with_label(table_stats, "table_name")


def gold_facts_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the two fact tables and the three views, and return their row counts by network."""
    model = Model(spark, folder)
    warehouse = Warehouse(spark, output)
    warehouse.replace(GOLD, dimensions.PLACE_TABLE, model.places())
    published = {
        table: warehouse.read(GOLD, table)
        for table in rebuild.publish_facts(warehouse, model)
    }
    published |= {view: warehouse.view(GOLD, view) for view in views.VIEWS}
    published[views.TOP_STOPS_VIEW] = published[views.TOP_STOPS_VIEW].withColumn(
        "mode_reseau", F.lit(RAIL)
    )
    combined_df = union_with_label(
        {name: df.select("mode_reseau") for name, df in published.items()},
        "object_name",
    )
    return combined_df.groupBy("object_name", "mode_reseau").agg(
        F.count("*").alias("n_rows")
    )


def gold_place_traffic_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish day categories and rail traffic by area and zone, and return the monthly view by day category."""
    warehouse = Warehouse(spark, output)
    place_traffic.publish_place_traffic(warehouse, Model(spark, folder))
    return warehouse.view(GOLD, place_traffic.MONTHLY_VIEW)


def register_history_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the history of the four stop levels and return each operator stop's stop, area and zone over time."""
    warehouse = Warehouse(spark, output)
    register_history.publish_register_history(warehouse, Model(spark, folder))
    return warehouse.read(GOLD, register_history.HIERARCHY_TABLE)


def backfill_new_key_alias(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    alias: Alias = NEW_KEY_ALIAS,
) -> DataFrame:
    """Backfill rail keys from a new column name and return the clean table's row count and validations per key.

    If the clean and fact tables do not exist yet, they are first built without the alias.
    """
    model = Model(spark, folder)
    warehouse = Warehouse(spark, output)
    clean_df = model.clean(RAIL_DAILY)
    if not warehouse.has(GOLD, facts.DAILY_TABLE):
        warehouse.replace(SILVER, RAIL_DAILY.clean_table, clean_df, [PERIOD])
        stored_df = warehouse.read(SILVER, RAIL_DAILY.clean_table)
        warehouse.replace(
            GOLD,
            facts.DAILY_TABLE,
            facts.build_rail_daily_fact(stored_df),
            facts.PARTITION_COLUMNS,
        )
    affected_periods = backfill.backfill_rail_key(warehouse, model, alias).periods
    return (
        warehouse.read(SILVER, RAIL_DAILY.clean_table, clean_df.schema)
        # Period labels are never null, but an empty partition value is read back as null.
        .fillna("", PERIOD)
        .groupBy(PERIOD, "id_jointure_type", RAIL_DAILY.key.name)
        .agg(F.count("*").alias("n_rows"), total_validations())
        .withColumn("period_affected", F.col(PERIOD).isin(affected_periods))
    )


def fact_daily(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the daily fact table, partitioned by network, and return it."""
    return _read_fact_table(
        Warehouse(spark, output), facts.DAILY_TABLE, Model(spark, folder).daily()
    )


def fact_hourly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the hourly fact table, partitioned by network, and return it."""
    return _read_fact_table(
        Warehouse(spark, output), facts.HOURLY_TABLE, Model(spark, folder).hourly()
    )


def stop_snapshot_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest snapshot into the current stops table and return each stop with its upsert action.

    If the table does not exist yet, it is first built from the earlier snapshots.
    """
    snapshots = Model(spark, folder).raw(REFERENCE_STOPS)
    latest_ts = F.timestamp_micros(
        F.lit(snapshots.agg(F.max(F.unix_micros(INGESTED_AT))).first()[0]).cast(
            "bigint"
        )
    )
    target_table = Warehouse(spark, output).versioned(SILVER, "arret_reference_courant")
    if target_table.version() is None:
        upserts.upsert_current_records(
            target_table,
            REFERENCE_STOPS,
            snapshots.where(F.col(INGESTED_AT) < latest_ts),
        )
    before_df = target_table.read()
    upserts.upsert_current_records(
        target_table, REFERENCE_STOPS, snapshots.where(F.col(INGESTED_AT) == latest_ts)
    )
    return upserts.classify_upsert_actions(
        REFERENCE_STOPS, before_df, target_table.read(before_df.schema)
    )


def stop_history_scd2(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the SCD2 history table of reference stops and return it."""
    warehouse = Warehouse(spark, output)
    warehouse.replace(
        SILVER,
        "arret_reference_historique",
        build_stop_history(Model(spark, folder).raw(REFERENCE_STOPS)),
    )
    return warehouse.read(SILVER, "arret_reference_historique")


def line_history_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the line snapshots one at a time into the stored line history and return it."""
    path = Warehouse(spark, output).path(SILVER, "ligne_historique")
    return upserts.merge_line_snapshots(path, Model(spark, folder).raw(LINES))


def drop_reloaded_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the four raw tables with only the latest load of each file, and report what was kept and dropped.

    ``output`` can then be used as a folder of input tables.
    """
    model, output = Model(spark, folder), output or new_scratch_dir(spark)
    if folders.qualify_path(spark, output) == folders.qualify_path(spark, folder):
        raise ValueError(
            "The repaired tables must go to another folder than the tables they are made from."
        )

    def repair_dataset(dataset: Dataset) -> tuple[str, DataFrame]:
        repaired_df, file_stats = repairs.keep_latest_loads(model.raw(dataset))
        repaired_df.write.mode("overwrite").parquet(
            table_path(output, dataset.input_table)
        )
        return dataset.input_table, file_stats

    return union_with_label(
        dict(map_concurrently(spark, repair_dataset, DATASETS)), "table_name"
    )


def merge_rail_corrections(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_merge_until: datetime = FIRST_MERGE_UNTIL,
) -> DataFrame:
    """Store the early rail loads, upsert the later ones, and return one count per day, stop code and fare."""
    raw_df = Model(spark, folder).raw(RAIL_DAILY)
    counts = repairs.CorrectedCounts(
        spark, Warehouse(spark, output).path(SILVER, "frequentation_ferre_corrigee")
    )
    counts.merge(raw_df.where(F.col(INGESTED_AT) < first_merge_until))
    counts.merge(raw_df.where(F.col(INGESTED_AT) >= first_merge_until))
    return counts.read()


def _register_raw_tables(warehouse: Warehouse, folder: str) -> None:
    RawRidership(warehouse).adopt(
        {dataset: table_path(folder, dataset.input_table) for dataset in DATASETS}
    )


def _read_fact_table(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    warehouse.replace(GOLD, table, df, facts.PARTITION_COLUMNS)
    return warehouse.read(GOLD, table)
