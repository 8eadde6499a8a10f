"""Change history of the stop register: SCD Type 2 tables and snapshot diffs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapstar.layers.register import REFERENCE_STOPS, RegisterTable
from tapstar.operators.history import build_validity_intervals, temporal_join
from tapstar.operators.joins import broadcast_if_small
from tapstar.session import checkpoint
from tapstar.vocabulary import INGESTED_AT

# A change in any of these columns starts a new version of a reference stop.
TRACKED_STOP_COLUMNS = (
    "nom",
    "commune",
    "mode",
    "zone_tarifaire",
    "zone_arrets_id",
    "x_lambert93",
    "y_lambert93",
)


def extract_stop_changes(
    raw_stops: DataFrame, level: RegisterTable = REFERENCE_STOPS
) -> DataFrame:
    """Return one cleaned row per id and modification time for a stop level, dropping rows without a timestamp."""
    timestamped = level.candidates(raw_stops).dropna(subset="derniere_modification")
    return level.winners(timestamped, within=["derniere_modification"])


def build_stop_history(raw_stops: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each reference stop from the register's modification timestamps."""
    return build_validity_intervals(
        extract_stop_changes(raw_stops),
        "id",
        "derniere_modification",
        TRACKED_STOP_COLUMNS,
    )


def build_level_history(level: RegisterTable, raw: DataFrame) -> DataFrame:
    """Like :func:`build_stop_history`, but for any of the four stop levels and tracking every cleaned attribute."""
    tracked_columns = [
        name
        for name in level.columns
        if name not in ("id", "version", "derniere_modification")
    ]
    return build_validity_intervals(
        extract_stop_changes(raw, level), "id", "derniere_modification", tracked_columns
    )


def build_hierarchy_history(
    operator_stops: DataFrame, stops: DataFrame, areas: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build the history of each operator stop's parent stop, area and zone.

    The inputs are the :func:`build_level_history` results for the four levels. A new version starts whenever a name
    or parent reference in the hierarchy changes. A parent does not match before its first version becomes valid.
    """
    levels = {
        "stop": (stops, F.col("zone_arrets_id")),
        "area": (areas, F.col("zone_correspondance_id")),
        "zone": (zones, F.lit(None).cast("string")),
    }
    paths = operator_stops.select(
        "id", "nom", "arret_reference_id", "valid_from", "valid_to"
    )
    paths = paths.toDF(
        "operator_stop_id", "operator_stop_name", "up", "valid_from", "valid_to"
    )
    for level, (versions, parent_id) in levels.items():
        # Merge versions that differ only in other attributes first, to avoid fan-out across a parent's many children.
        level_columns = {
            f"{level}_id": F.col("id"),
            f"{level}_name": F.col("nom"),
            "next_up": parent_id,
        }
        parents = build_validity_intervals(
            versions.withColumns({**level_columns, "up": F.col("id")}),
            "up",
            "valid_from",
            list(level_columns),
        )
        paths = (
            temporal_join(paths, parents, "up")
            .drop("up")
            .withColumnRenamed("next_up", "up")
        )
    levels_found = sum(F.col(f"{level}_id").isNotNull().cast("int") for level in levels)
    tracked_columns = [
        "operator_stop_name",
        *(f"{level}_{suffix}" for level in levels for suffix in ("id", "name")),
        "levels_found",
    ]
    return build_validity_intervals(
        paths.withColumn("levels_found", levels_found),
        "operator_stop_id",
        "valid_from",
        tracked_columns,
    )


def diff_snapshots(table: RegisterTable, raw: DataFrame) -> DataFrame:
    """Return the records ADDED, REMOVED or CHANGED in each snapshot, with the columns that changed.

    Each id has at most one row per snapshot, so the number of snapshots bounds every window partition.
    """
    snapshot_at = F.col(INGESTED_AT)
    # An unpartitioned window is safe here: it holds one row per snapshot, regardless of the register's size.
    snapshot_window = Window.orderBy(snapshot_at)
    adjacent_snapshots = {
        "previous": F.lag(snapshot_at).over(snapshot_window),
        "next": F.lead(snapshot_at).over(snapshot_window),
    }
    snapshots = broadcast_if_small(
        checkpoint(raw.select(snapshot_at).distinct().withColumns(adjacent_snapshots))
    )

    id_window = Window.partitionBy("id").orderBy(snapshot_at)
    previous_row = F.when(
        F.lag(snapshot_at).over(id_window) == F.col("previous"),
        F.lag("row").over(id_window),
    )
    rows = (
        table.clean_snapshots(raw)
        .select(snapshot_at, "id", F.struct(*table.columns).alias("row"))
        .join(snapshots, INGESTED_AT)
        .withColumns(
            {
                "was": previous_row,
                "stays": F.lead(snapshot_at).over(id_window).eqNullSafe(F.col("next")),
            }
        )
    )

    changed_columns = [
        F.when(~F.col("row")[name].eqNullSafe(F.col("was")[name]), name)
        for name in sorted(table.columns)
    ]
    is_changed = F.col("was") != F.col("row")
    is_added = F.col("was").isNull() & F.col("previous").isNotNull()
    upsert_event = F.struct(
        snapshot_at.alias("snapshot_at"),
        F.when(is_changed, "CHANGED").when(is_added, "ADDED").alias("change"),
        F.when(is_changed, F.concat_ws(",", *changed_columns)).alias("changed_columns"),
    )
    delete_event = F.struct(
        F.col("next").alias("snapshot_at"),
        F.when(~F.col("stays"), "REMOVED").alias("change"),
        F.lit(None).alias("changed_columns"),
    )
    events = rows.select("id", F.inline(F.array(upsert_event, delete_event))).dropna(
        subset="change"
    )
    return events.select("snapshot_at", "id", "change", "changed_columns")
