"""Data quality checks for the register of stops, lines and operators."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.dates import to_utc_date
from tapstar.layers import register
from tapstar.layers.register import RegisterTable
from tapstar.operators.frames import union_with_label
from tapstar.operators.joins import lookup
from tapstar.vocabulary import INGESTED_AT

# Each relationship in the register, as (child table, foreign key column, parent table).
FOREIGN_KEYS = {
    "OPERATOR_STOP": (
        register.OPERATOR_STOPS,
        "arret_reference_id",
        register.REFERENCE_STOPS,
    ),
    "STOP": (register.REFERENCE_STOPS, "zone_arrets_id", register.STOP_AREAS),
    "AREA": (register.STOP_AREAS, "zone_correspondance_id", register.INTERCHANGE_ZONES),
    "LINE": (register.LINES, "transporteur_id", register.OPERATORS),
}


def check_freshness(raw_dfs: Mapping[RegisterTable, DataFrame]) -> DataFrame:
    """Return the row count, latest ingestion time and snapshot count of each raw table."""

    def summarize(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("nb_lignes"),
            F.max(INGESTED_AT).alias("derniere_ingestion"),
            F.count_distinct(INGESTED_AT).alias("n_snapshots"),
        )

    return union_with_label(
        {table.input_table: summarize(df) for table, df in raw_dfs.items()},
        "table_name",
    )


def summarize_snapshots(raw_dfs: Mapping[RegisterTable, DataFrame]) -> DataFrame:
    """Count each snapshot's rows, ids, ids with conflicting records and days since the previous snapshot."""

    def aggregate_by_id(table: RegisterTable, df: DataFrame) -> DataFrame:
        keyed_df = df.select(
            INGESTED_AT,
            F.col(table.columns["id"].column).alias("id"),
            F.struct("*").alias("row"),
        )
        return (
            keyed_df.groupBy(INGESTED_AT, "id")
            .agg(
                F.count("*").alias("n_rows"),
                (F.min("row") != F.max("row")).alias("differs"),
            )
            .select(
                INGESTED_AT,
                F.col("id").isNotNull().alias("has_id"),
                "n_rows",
                "differs",
            )
        )

    snapshot_date = to_utc_date(INGESTED_AT)
    previous_date = F.lag(snapshot_date).over(
        Window.partitionBy("table_name").orderBy(INGESTED_AT)
    )
    return (
        union_with_label(
            {
                table.input_table: aggregate_by_id(table, df)
                for table, df in raw_dfs.items()
            },
            "table_name",
        )
        .groupBy("table_name", INGESTED_AT)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if("has_id").alias("n_ids"),
            F.count_if(F.col("has_id") & F.col("differs")).alias("n_conflicting_ids"),
        )
        .withColumn("days_since_previous", F.datediff(snapshot_date, previous_date))
    )


def find_orphans(current_dfs: Mapping[RegisterTable, DataFrame]) -> DataFrame:
    """Find current records whose foreign key is ``MISSING`` (null) or ``UNKNOWN`` (no matching parent)."""

    def find_unmatched_children(
        child: RegisterTable, fk_column: str, parent: RegisterTable
    ) -> DataFrame:
        child_df = current_dfs[child].select(
            F.col("id").alias("child_id"), F.col(fk_column).alias("parent_id")
        )
        return lookup(
            child_df, "parent_id", current_dfs[parent].select("id"), "id", "anti"
        )

    orphans_df = union_with_label(
        {name: find_unmatched_children(*fk) for name, fk in FOREIGN_KEYS.items()},
        "link",
    )
    return orphans_df.withColumn(
        "problem", F.when(F.col("parent_id").isNull(), "MISSING").otherwise("UNKNOWN")
    )
