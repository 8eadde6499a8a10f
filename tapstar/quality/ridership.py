"""Data quality checks for the clean ridership tables and the daily fact table."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.dates import period_bounds
from tapstar.functions.measures import (
    point_id,
    share_of_group,
    total,
    total_validations,
)
from tapstar.layers.facts import DAILY_TABLE, HOURLY_TABLE
from tapstar.layers.ridership import Dataset
from tapstar.operators.frames import union_with_label, union_all
from tapstar.operators.grouping import aggregate_non_null_keys
from tapstar.sources.warehouse import GOLD, SILVER, Warehouse
from tapstar.vocabulary import (
    FARES,
    PERIOD,
    RAIL,
    HOURLY_SLOTS,
    SOURCE_FILE,
    STOP,
    SURFACE,
    UNKNOWN_SLOT,
    ZONE,
)

# A day's slots should sum to 100 percent, with some tolerance for rounding.
_PERCENT_RANGE = (99, 101)
_LAYER_COUNTS = ("raw_rows", "clean_rows", "fact_rows")
# Target number of fact rows per task in the duplicate check; each task holds its rows in memory.
ROWS_PER_TASK = 400_000


def null_key_aggregates(dataset: Dataset) -> list[Column]:
    """Return the aggregate expressions that count a clean table's rows with a null stop or line key."""
    null_count = F.count("*") - F.count(dataset.key.name)
    return [
        F.lit(dataset.clean_table).alias("table_name"),
        F.lit(dataset.key.name).alias("key_column"),
        F.count("*").alias("n_rows"),
        null_count.alias("nb_null"),
        F.when(null_count == 0, "OK").otherwise("A INVESTIGUER").alias("statut"),
    ]


def count_null_keys(clean_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Apply :func:`null_key_aggregates` to each clean table."""
    return union_all(
        df.agg(*null_key_aggregates(dataset)) for dataset, df in clean_dfs.items()
    )


def reconcile_layer_counts(
    raw_dfs: Mapping[Dataset, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Compare each dataset's raw row count with the clean and fact row counts in the warehouse.

    No step drops rows, so a mismatch means a stale layer. A table that was never fully written gets a null
    count, which is also reported as inconsistent.
    """

    def count_rows_by_layer(dataset: Dataset) -> DataFrame:
        layer_dfs = {"raw_rows": raw_dfs[dataset]}
        fact_table = DAILY_TABLE if dataset.is_daily else HOURLY_TABLE
        if warehouse.has(SILVER, dataset.clean_table):
            layer_dfs["clean_rows"] = warehouse.read(SILVER, dataset.clean_table)
        if warehouse.has(GOLD, fact_table):
            layer_dfs["fact_rows"] = warehouse.read(GOLD, fact_table).where(
                F.col("mode_reseau") == dataset.network
            )
        return union_with_label(
            {name: df.groupBy().count() for name, df in layer_dfs.items()}, "layer"
        )

    counts = {
        name: F.sum(F.when(F.col("layer") == name, F.col("count")))
        for name in _LAYER_COUNTS
    }
    raw_count, clean_count, fact_count = counts.values()
    is_consistent = raw_count.eqNullSafe(clean_count) & raw_count.eqNullSafe(fact_count)
    return (
        union_with_label(
            {dataset.name: count_rows_by_layer(dataset) for dataset in raw_dfs},
            "dataset",
        )
        .groupBy("dataset")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            is_consistent.alias("is_consistent"),
        )
    )


def count_out_of_period_rows(rail_df: DataFrame, surface_df: DataFrame) -> DataFrame:
    """Count each daily file's rows that have a null date or fall before or after the period in the file name."""
    period_start, period_end = period_bounds(F.col(PERIOD))
    day = F.col("jour")

    def count_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return (
        union_all([rail_df, surface_df])
        .groupBy("mode_reseau", SOURCE_FILE, PERIOD, day)
        .count()
        .groupBy("mode_reseau", SOURCE_FILE, PERIOD)
        .agg(
            count_where(period_start.isNotNull()).alias("n_rows"),
            count_where(day < period_start).alias("n_before"),
            count_where(day > period_end).alias("n_after"),
            count_where(day.isNull()).alias("n_undated"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .where(F.col("n_rows") > 0)
    )


def find_incomplete_profiles(rail_df: DataFrame, surface_df: DataFrame) -> DataFrame:
    """Find hourly profiles whose percentages do not sum to about 100; a file loaded twice gives about 200.

    Standard slots are tracked in a bitmask, so a profile is shuffled as one row rather than one per slot.
    """
    profile_keys = [
        "mode_reseau",
        SOURCE_FILE,
        "transporteur_id",
        "reseau_id",
        "code",
        "cat_jour",
    ]
    slot = F.col("tranche_horaire")
    slot_number = F.col("slot_number")
    hourly_df = union_all(
        [
            rail_df.withColumnRenamed("arret_code_stif", "code"),
            surface_df.withColumnRenamed("ligne_code_stif", "code"),
        ]
    )
    return (
        hourly_df.withColumn(
            "slot_number",
            F.find_in_set(slot, F.lit(",".join([*HOURLY_SLOTS, UNKNOWN_SLOT]))),
        )
        .groupBy(*profile_keys, F.when(slot_number == 0, slot).alias("other_slot"))
        .agg(
            F.sum("pourcentage_validations").alias("percent"),
            F.count("*").alias("n_rows"),
            F.expr("bit_or(if(slot_number > 0, shiftleft(1, slot_number), 0))").alias(
                "usual_slots"
            ),
        )
        .groupBy(profile_keys)
        .agg(
            F.round(F.sum("percent"), 2).alias("total_percent"),
            F.sum("n_rows").alias("n_rows"),
            (F.bit_count(F.bit_or("usual_slots")) + F.count("other_slot")).alias(
                "n_slots"
            ),
        )
        .where(
            F.col("total_percent").isNull()
            | ~F.col("total_percent").between(*_PERCENT_RANGE)
        )
    )


def find_grain_duplicates(daily_df: DataFrame) -> DataFrame:
    """Find combinations of network, day, stop or line, and fare that have several rows in the daily fact table.

    Most keys are unique, so map-side aggregation would hold a whole input split in memory for little gain.
    Rows are repartitioned first, with the task count scaled to the row count. A separate first stage aggregates
    equal validation counts, which spreads a skewed key across tasks and reduces it to one row per distinct count.
    """
    keys = ["mode_reseau", "jour", "point_id"]
    validations = F.col("nb_validations")
    grain = [*keys, "categorie_titre"]
    n_tasks = max(
        math.ceil(daily_df.count() / ROWS_PER_TASK),
        daily_df.sparkSession.sparkContext.defaultParallelism,
    )
    distinct_counts = (
        daily_df.select("*", point_id())
        # After a header change, whole files read as nulls and would all be shuffled to one task.
        .where(F.col("point_id").isNotNull())
        .repartition(n_tasks, *grain, validations)
        .groupBy(*grain, validations)
        .agg(F.count("*").alias("n_copies"))
    )
    return aggregate_non_null_keys(
        distinct_counts.repartition(n_tasks, *grain),
        keys,
        F.sum("n_copies").alias("n_rows"),
        F.count(validations).alias("n_distinct_counts"),
        total_validations(validations * F.col("n_copies")),
        nullable=["categorie_titre"],
    ).where(F.col("n_rows") > 1)


def find_missing_days(totals_df: DataFrame) -> DataFrame:
    """Find the date gaps between consecutive reported days of each stop or line."""
    previous_day = F.lag("jour").over(
        Window.partitionBy("point_type", "point_id").orderBy("jour")
    )
    gaps_df = totals_df.select(
        "point_type",
        "point_id",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("jour", 1).alias("gap_end"),
        (F.datediff("jour", previous_day) - 1).alias("n_days"),
    )
    return gaps_df.where(F.col("n_days") > 0)


def find_unmatched_keys(
    daily_df: DataFrame, places_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Find the daily fact table's stop, line and fare keys that match no dimension row, with their traffic.

    The fact table is scanned once and aggregated to one row per key before it is joined to the dimensions.
    """
    point_dimension = F.when(F.col("mode_reseau") == SURFACE, "LINE").otherwise("STOP")
    fare = F.col("categorie_titre")
    key_stats = (
        daily_df.groupBy(point_dimension.alias("network"), point_id(), fare)
        .agg(
            F.count("*").alias("n"),
            total_validations(),
            F.min("jour").alias("first"),
            F.max("jour").alias("last"),
        )
        .select(
            F.stack(F.lit(2), "network", "point_id", F.lit("FARE"), fare).alias(
                "dimension", "key_value"
            ),
            "*",
        )
        .groupBy("dimension", "key_value")
        .agg(
            F.sum("n").alias("n_rows"),
            total_validations("total_validations"),
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
        )
    )
    dimension_keys = union_with_label(
        {
            "STOP": places_df.select("id").toDF("key_value"),
            "LINE": lines_df.select("id_groupe_lignes").toDF("key_value"),
        },
        "dimension",
    )
    is_known_fare = (F.col("dimension") == "FARE") & F.col("key_value").isin(*FARES)
    return key_stats.where(~is_known_fare.eqNullSafe(True)).join(
        dimension_keys, ["dimension", "key_value"], "anti"
    )


def measure_key_ambiguity(daily_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Measure how much traffic of each rail join key type matches a stop, a zone, both or neither."""
    is_stop, is_zone = (
        F.bool_or(F.col("granularite") == granularity) for granularity in (STOP, ZONE)
    )
    match_types = places_df.groupBy(F.col("id").alias("id_point")).agg(
        F.when(is_stop & is_zone, "BOTH")
        .when(is_stop, "STOP_ONLY")
        .otherwise("ZONE_ONLY")
        .alias("found_as")
    )
    return (
        daily_df.where(F.col("mode_reseau") == RAIL)
        .groupBy("id_jointure_type", "id_point")
        .agg(F.count("id_point").alias("n_rows"), total_validations())
        .where(F.col("n_rows") > 0)
        .join(match_types, "id_point", "left")
        .fillna("NEITHER", "found_as")
        .groupBy("id_jointure_type", "found_as")
        .agg(
            F.count("*").alias("n_keys"),
            F.sum("n_rows").alias("n_rows"),
            total_validations("total_validations"),
        )
        .withColumn("share", share_of_group("total_validations", "id_jointure_type"))
    )
