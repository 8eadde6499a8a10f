"""Key and aggregate expressions shared by the indicators."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tapstar.vocabulary import LINE, RAIL

# 2^14 registers give a standard error of 0.8%, and negligible error at low cardinality.
_HLL_LG_CONFIG_K = 14


def total(count: Column | str = "nb_validations") -> Column:
    """Sum a count column, treating masked and other null counts as 0."""
    return F.coalesce(F.sum(count), F.lit(0))


def total_validations(count: Column | str = "nb_validations") -> Column:
    """Return :func:`total` aliased to ``total_validations``, the column name used in reports."""
    return total(count).alias("total_validations")


def share_of_group(measure: str, *group_cols: str) -> Column:
    """Return an aggregated row's share of its group total; null if that total is 0."""
    return F.try_divide(measure, F.sum(measure).over(Window.partitionBy(*group_cols)))


def binned_median(log_ratio: Column) -> Column:
    """Compute the median of a log ratio. Rounding to three decimals bounds the histogram size for any row count."""
    return F.median(F.rint(log_ratio * 1000)) / 1000


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values, hashed first so that empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )


def point_type() -> Column:
    """Return a fact row's key type: one of the rail key types, or a line."""
    return (
        F.when(F.col("mode_reseau") == RAIL, F.col("id_jointure_type"))
        .otherwise(LINE)
        .alias("point_type")
    )


def point_id() -> Column:
    """Return a fact row's key: the stop or zone id on the rail network, the line id on the surface network."""
    key = F.when(F.col("mode_reseau") == RAIL, F.col("id_point")).otherwise(
        F.col("id_groupe_lignes")
    )
    return key.alias("point_id")
