"""Checksums for testing whether two deliveries contain the same rows without a row-by-row comparison."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapstar.functions.sql_text import quoted


def rows_digest(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum of the row count, column names and values."""
    hash_inputs = [
        expr for name in sorted(columns) for expr in (F.lit(name), F.col(quoted(name)))
    ]
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28)"))
    )
