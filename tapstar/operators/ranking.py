"""Per-group deduplication and ranking. Each operator reduces its rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep one row per key: the greatest when ordered by the ``precedence`` columns, with nulls lowest.

    The result has the keys, the ``precedence`` columns of the selected row, and the aggregates named
    in ``extra_aggs``. Every column taken from that row is part of the ordering, so ties cannot depend
    on partitioning, and applying the operator to partial results selects the same row.
    """
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence)).alias("_winner"), *aliased_aggs
    )
    return deduplicated_df.select(*keys, "_winner.*", *extra_aggs)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle, so
    each task shuffles at most ``limit`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def weighted_mode(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the non-null value with the highest total weight per key, breaking ties by the smallest value."""
    totals = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg((-F.sum(weight_col)).alias("_lightness"))
    )
    return totals.groupBy(*keys).agg(
        F.min(F.struct("_lightness", value_col))[value_col].alias(value_col)
    )
