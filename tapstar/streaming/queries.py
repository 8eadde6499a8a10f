"""Entry points that run a streaming job over all available input in ``folder`` and return its output table.

Tables and checkpoints are written to ``output``, which defaults to a new location in the session's shared
folder. Rerunning a job with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tapstar.layers.facts import daily_fact
from tapstar.layers.model import Model
from tapstar.layers.raw_ridership import RawRidership
from tapstar.layers.register import OPERATOR_STOPS
from tapstar.layers.ridership import RAIL_DAILY, SURFACE_DAILY
from tapstar.layers.views import aggregate_network_monthly
from tapstar.sources.inputs import read_table, stream_table
from tapstar.sources.landing import FILES_SCHEMA
from tapstar.sources.warehouse import GOLD, SILVER, Warehouse
from tapstar.streaming import jobs, schemas
from tapstar.vocabulary import INGESTED_AT


def stream_landing_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each landed ridership file exactly once and return every file's status and row count."""
    warehouse = Warehouse(spark, output)
    files_stream = stream_table(spark, folder, "landing_files", FILES_SCHEMA)
    _run_stream_to_completion(
        warehouse, "landing", jobs.ingest_files(files_stream, warehouse)
    )
    return (
        RawRidership(warehouse)
        .ledger()
        .select("file_path", "status", "dataset", "period_label", "n_rows")
    )


def stream_monthly_kpi(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the monthly validation totals of both networks, including arbitrarily late rows."""
    warehouse = Warehouse(spark, output)
    name = "validations_mensuelles_en_continu"
    daily_stream = daily_fact(
        RAIL_DAILY.clean(
            stream_table(
                spark, folder, RAIL_DAILY.input_table, schemas.RAIL_DAILY_SCHEMA
            )
        ),
        SURFACE_DAILY.clean(
            stream_table(
                spark, folder, SURFACE_DAILY.input_table, schemas.SURFACE_DAILY_SCHEMA
            )
        ),
    )
    target = warehouse.versioned(GOLD, name)
    _run_stream_to_completion(
        warehouse, name, jobs.upsert_monthly_totals(daily_stream, target)
    )
    return target.read(aggregate_network_monthly(daily_stream).schema)


def stream_weekly_networks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the weekly validation totals of each commercial bus and tram network."""
    warehouse = Warehouse(spark, output)
    name = "validations_hebdomadaires_par_reseau"
    surface = SURFACE_DAILY.clean(
        stream_table(
            spark, folder, SURFACE_DAILY.input_table, schemas.SURFACE_DAILY_SCHEMA
        )
    )
    target = warehouse.versioned(GOLD, name)
    lines = Model(spark, folder).administrative_lines()
    _run_stream_to_completion(
        warehouse, name, jobs.upsert_weekly_network_totals(surface, lines, target)
    )
    return target.read(jobs.aggregate_weekly_by_network(surface, lines).schema)


def stream_latest_stops(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the current record of each operator stop, with the timestamp of the latest load that included it."""
    warehouse = Warehouse(spark, output)
    name = "arret_transporteur_courant"
    raw_stream = stream_table(
        spark, folder, OPERATOR_STOPS.input_table, schemas.OPERATOR_STOPS_SCHEMA
    )
    target = warehouse.versioned(SILVER, name)
    _run_stream_to_completion(
        warehouse, name, jobs.upsert_snapshot_stream(raw_stream, OPERATOR_STOPS, target)
    )
    current_df = target.read(
        OPERATOR_STOPS.candidates(
            raw_stream, F.col(INGESTED_AT).alias("last_seen_at")
        ).schema
    )
    return current_df.select(
        "id",
        "version",
        "nom",
        "commune",
        "mode",
        "arret_reference_id",
        "derniere_modification",
        "last_seen_at",
    )


def stream_clean_surface_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append cleaned surface counts incrementally, dropping duplicates from repeated loads."""
    warehouse = Warehouse(spark, output)
    name = "frequentation_surface_en_continu"
    # Also read columns added by schema evolution: rows that differ only in those are not duplicates.
    schema = StructType.fromDDL(schemas.SURFACE_DAILY_SCHEMA)
    extra_fields = (
        read_table(spark, folder, SURFACE_DAILY.input_table).drop(*schema.names).schema
    )
    raw_stream = stream_table(
        spark, folder, SURFACE_DAILY.input_table, StructType([*schema, *extra_fields])
    )
    target = warehouse.appended(SILVER, name)
    _run_stream_to_completion(
        warehouse,
        name,
        jobs.append_deduplicated_rows(raw_stream, SURFACE_DAILY, target),
    )
    return target.read(SURFACE_DAILY.clean(raw_stream).schema).drop(jobs.PERIOD_FOLDER)


def _run_stream_to_completion(
    warehouse: Warehouse, name: str, writer: DataStreamWriter
) -> None:
    jobs.start(writer, warehouse.progress(name)).awaitTermination()
