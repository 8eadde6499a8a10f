"""Compute the exact median of a column without collecting its values into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, column: str, accuracy: int = 100_000) -> float | None:
    """Return the median of the non-null values (the mean of the middle two), or None if there are none.

    Spark's ``median`` keeps every distinct value in one buffer. To limit its size, the column is first
    clamped to two approximate percentiles guaranteed to bracket the median. This preserves the median
    and leaves only about ``6 / accuracy`` of the values distinct. ``df`` is read twice.
    """
    margin = 3 / accuracy
    bounds = df.agg(
        F.percentile_approx(column, [0.5 - margin, 0.5 + margin], accuracy)
    ).first()[0]
    if bounds is None:
        return None
    low, high = bounds
    clamped = F.least(F.greatest(column, F.lit(low)), F.lit(high))
    return df.dropna(subset=column).agg(F.median(clamped)).first()[0]
