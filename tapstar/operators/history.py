"""Type 2 slowly changing dimensions (SCD2): the versions of each entity with their validity intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive duplicate observations of a key are first collapsed within time buckets of this length.
_TIME_BUCKET_SECONDS = 7 * 86_400


def build_validity_intervals(
    observations: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert observations, one per key and timestamp, into SCD2 versions with no overlaps or gaps.

    A version starts whenever any of ``tracked_cols`` differs from the previous observation, using
    null-safe equality. To avoid sorting a hot key in a single task, each week is collapsed
    separately, and only its first and last versions are compared across weeks.
    """
    bucketed_df = observations.select(
        key,
        F.col(time_col).alias("valid_from"),
        F.floor(F.unix_seconds(time_col) / _TIME_BUCKET_SECONDS).alias("week"),
        F.struct(*tracked_cols).alias("state"),
    )
    week_window = Window.partitionBy(key, "week").orderBy("valid_from")
    weekly_versions = (
        bucketed_df.withColumn("before", F.lag("state").over(week_window))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(week_window))
    )
    is_week_boundary = F.col("before").isNull() | F.col("valid_to").isNull()

    key_window = Window.partitionBy(key).orderBy("valid_from")
    is_change = F.col("before").isNotNull() | ~F.col("state").eqNullSafe(
        F.lag("state").over(key_window)
    )
    next_change = F.when(F.col("is_change"), F.col("valid_from")).otherwise(
        F.col("valid_to")
    )
    later_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("valid_from"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_versions = (
        weekly_versions.where(is_week_boundary)
        .withColumn("is_change", is_change)
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.min(next_change).over(later_window))
        )
        .where("is_change")
        .drop("is_change")
    )
    return _to_scd2_rows(
        weekly_versions.where(~is_week_boundary).unionByName(boundary_versions), key
    )


def temporal_join(intervals: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Split ``intervals`` at each version change of their key in a gapless ``history`` and add the tracked columns.

    The tracked columns are null before a key's first version, and for keys with no history.
    """
    tracked_cols = history.drop(key, "valid_from", "valid_to", "is_current").columns
    versions = history.select(
        key,
        F.col("valid_from").alias("since"),
        F.col("valid_to").alias("until"),
        *tracked_cols,
    )
    leading_gaps = history.groupBy(key).agg(F.min("valid_from").alias("until"))
    timeline = versions.unionByName(
        leading_gaps, allowMissingColumns=True
    ).withColumnRenamed(key, "_key")
    start = F.greatest("valid_from", "since")
    end = F.least("valid_to", "until")
    joined_df = intervals.join(
        timeline, (F.col(key) == F.col("_key")) & (end.isNull() | (start < end)), "left"
    )
    return joined_df.withColumns({"valid_from": start, "valid_to": end}).select(
        *intervals.columns, *tracked_cols
    )


def create_empty_history(
    snapshot: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return an empty history with the schema that :func:`merge_snapshot` expects."""
    null_ts = F.lit(None).cast("timestamp")
    return _to_scd2_rows(
        snapshot.limit(0).withColumns(
            {
                "valid_from": null_ts,
                "valid_to": null_ts,
                "state": F.struct(*tracked_cols),
            }
        ),
        key,
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    snapshot_time: Column,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge a full snapshot with one row per key into an SCD2 history.

    Updated and deleted keys have their current row closed, and updated and inserted keys get a new
    row. The merge is idempotent.
    """
    target_df = history.select(
        key, "valid_from", "valid_to", F.struct(*tracked_cols).alias("state")
    )
    source_df = snapshot.select(key, F.struct(*tracked_cols).alias("arrived"))
    is_changed = ~F.col("state").eqNullSafe(F.col("arrived"))
    existing_row = F.struct(
        "valid_from", F.when(is_changed, snapshot_time).alias("valid_to"), "state"
    )
    new_row = F.struct(
        snapshot_time.alias("valid_from"),
        "valid_to",
        F.when(is_changed, F.col("arrived")).alias("state"),
    )
    merged_df = (
        target_df.where(F.col("valid_to").isNull())
        .join(source_df, key, "full")
        .select(key, F.inline(F.array(existing_row, new_row)))
        .where(F.col("state").isNotNull())
    )
    return _to_scd2_rows(
        target_df.where(F.col("valid_to").isNotNull()).unionByName(merged_df), key
    )


def _to_scd2_rows(versions: DataFrame, key: str) -> DataFrame:
    return versions.select(
        key,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "state.*",
    )
