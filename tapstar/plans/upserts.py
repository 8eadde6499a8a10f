"""Incremental upserts that keep register tables current without reprocessing every snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.layers.register import LINES, RegisterTable
from tapstar.operators.history import create_empty_history, merge_snapshot
from tapstar.session import checkpoint
from tapstar.sources.sinks import AppendOnlyTable, VersionedTable, scratch_table
from tapstar.vocabulary import INGESTED_AT

# A change in any of these columns opens a new row in the line's SCD Type 2 history.
TRACKED_LINE_COLUMNS = ("nom", "transporteur_id", "groupe_lignes_id", "statut")


def upsert_current_records(
    target: VersionedTable,
    table: RegisterTable,
    raw_df: DataFrame,
    version: int | None = None,
) -> None:
    """Upsert raw rows into a target table that has one row per id, with its ``last_seen_at``.

    Stored rows retain their ranking columns and are deduplicated together with the incoming rows. A
    redelivered stale record therefore overwrites nothing, and merges are idempotent and order-independent.
    """
    incoming_df = table.candidates(raw_df, F.col(INGESTED_AT).alias("last_seen_at"))
    candidates_df = incoming_df.unionByName(target.read(incoming_df.schema))
    target.write(
        table.winners(candidates_df, last_seen_at=F.max("last_seen_at")), version
    )


def classify_upsert_actions(
    table: RegisterTable, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return the rows after an upsert, each with an ``action`` of INSERTED, UPDATED or UNCHANGED."""
    row = F.struct(*table.columns)
    action = (
        F.when(F.col("was").isNull(), "INSERTED")
        .when(F.col("was") == row, "UNCHANGED")
        .otherwise("UPDATED")
    )
    joined_df = after_df.join(before_df.select("id", row.alias("was")), "id", "left")
    return joined_df.select(*table.columns, action.alias("action"))


def merge_line_snapshots(path: str, raw_lines: DataFrame) -> DataFrame:
    """Merge pending snapshots into the SCD Type 2 line history at ``path``, oldest first, and return the history.

    Each snapshot appends the rows it closes and overwrites only the open rows, so its cost does not grow
    with the history. Both writes are versioned by snapshot time, and a restart resumes with the first snapshot
    after the open rows' version. The raw table is scanned once, however many snapshots are pending.
    """
    spark = raw_lines.sparkSession
    closed_table = AppendOnlyTable(spark, f"{path}/closed")
    open_table = VersionedTable(spark, f"{path}/open")
    schema = create_empty_history(
        LINES.clean(raw_lines), "id", TRACKED_LINE_COLUMNS
    ).schema
    if (watermark := open_table.version()) is not None:
        raw_lines = raw_lines.where(
            F.col(INGESTED_AT) > F.timestamp_micros(F.lit(watermark))
        )
    columns = "id", *TRACKED_LINE_COLUMNS, F.unix_micros(INGESTED_AT).alias("at")

    with scratch_table(
        LINES.clean_snapshots(raw_lines).select(*columns), ["at"]
    ) as pending_df:
        for (micros,) in sorted(pending_df.select("at").distinct().collect()):
            snapshot_df, snapshot_ts = pending_df.where(
                F.col("at") == micros
            ), F.timestamp_micros(F.lit(micros))
            merged_df = checkpoint(
                merge_snapshot(
                    open_table.read(schema),
                    snapshot_df,
                    snapshot_ts,
                    "id",
                    TRACKED_LINE_COLUMNS,
                )
            )
            closed_table.write(micros, merged_df.where(~F.col("is_current")))
            open_table.write(merged_df.where("is_current"), micros)
    watermark = open_table.version()
    committed_batches = [
        batch_id
        for batch_id in closed_table.batches()
        if watermark is not None and batch_id <= watermark
    ]
    return closed_table.read(schema, committed_batches).unionByName(
        open_table.read(schema)
    )
