"""Joins for keys that may be very unevenly used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapstar.operators.frames import union_all

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a materialised table of short rows for broadcast if it counts few enough; else it is shuffled."""
    return F.broadcast(table) if table.count() <= max_rows else table


def lookup(
    rows: DataFrame, key: str, table: DataFrame, table_key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has one row per text key, where one key may dominate ``rows``.

    Adaptive execution broadcasts the table if it measures it as small, and otherwise splits the
    partitions of a hot key. It can only split a join that reads both sides straight from a shuffle,
    which a table that was just grouped by its key would skip. Matching on the keys' bytes gives that
    side a shuffle of its own.
    """
    renamed = table.withColumnRenamed(table_key, "_table_key")
    joined = rows.join(
        renamed, F.col(key).cast("binary") == F.col("_table_key").cast("binary"), how
    )
    return (
        joined.drop("_table_key")
        if table_key == key
        else joined.withColumnRenamed("_table_key", table_key)
    )


def as_of_join(
    days: DataFrame, states: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Give each row of ``days`` the last state of its key that starts on or before its day.

    Both sides have at most one row per key and ``day``, so the calendar bounds what one key can put
    in a task, and no day is ever paired with more than one state. A state with a null day has
    always held. Rows without a state get nulls.
    """
    values = [name for name in states.columns if name not in (*keys, day)]
    timeline = union_all(
        [
            days.withColumn("_is_day", F.lit(True)),
            states.select(*keys, day, F.struct(*values).alias("_state")),
        ]
    )
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(day, "_is_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "_state", F.last("_state", ignorenulls=True).over(so_far)
    )
    return filled.where("_is_day").select(*days.columns, "_state.*")
