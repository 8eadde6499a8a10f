"""Grouping by keys that are expensive to compute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_non_null_keys(
    frame: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    nullable: Sequence[str] = ()
) -> DataFrame:
    """Group by ``keys`` and ``nullable``, leaving out the groups that have a null among ``keys``.

    The test is made on the groups rather than on the rows. A filter on a cleaned column is pushed
    below the cleaning, which then runs twice for every row in order to drop next to none.
    """
    n_complete = F.call_function("count", *keys).alias("_n_complete")
    groups = frame.groupBy(*keys, *nullable).agg(*aggregates, n_complete)
    return groups.where(F.col("_n_complete") > 0).drop("_n_complete")
