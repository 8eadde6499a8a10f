"""Helpers for materialising intermediate tables in shared storage and filtering documents by key."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tapstar.functions.measures import total
from tapstar.functions.sql_text import quoted
from tapstar.operators.joins import MAX_BROADCAST_ROWS
from tapstar.session import new_scratch_dir

MAX_BROADCAST_BYTES = 32 << 20


class MaterialisedTable(NamedTuple):
    """A table that survives executor loss, with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    size: int
    n_bytes: int

    def for_join(self) -> DataFrame:
        """Return the rows hinted as the build side of a join: broadcast if small enough, otherwise shuffle hash."""
        is_small = (
            self.size <= MAX_BROADCAST_ROWS and self.n_bytes <= MAX_BROADCAST_BYTES
        )
        return F.broadcast(self.rows) if is_small else self.rows.hint("shuffle_hash")


def materialise(df: DataFrame) -> MaterialisedTable:
    """Write ``df`` to shared scratch storage, collecting its row count and estimated size in the same pass.

    Unlike a checkpoint, a Parquet table uses columnar compression and resets the optimiser's size estimates,
    which would otherwise compound with every iteration of a loop.
    """
    spark = df.sparkSession
    observation = Observation()
    scratch_dir = new_scratch_dir(spark)
    n_bytes = sum(
        _estimate_value_bytes(F.col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    df.observe(
        observation, F.count("*").alias("size"), total(n_bytes).alias("n_bytes")
    ).write.parquet(scratch_dir)
    return MaterialisedTable(
        spark.read.schema(df.schema).parquet(scratch_dir), **observation.get
    )


def document_key(documents: DataFrame) -> Column:
    """Build a compact join key from ``doc_id`` and a text hash, which works even with null or duplicate ids."""
    return F.struct(
        documents["doc_id"].alias("doc_id"),
        F.xxhash64(documents["text"]).alias("digest"),
    )


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose :func:`document_key` is not in ``excluded.document``, with all their columns."""
    excluded_keys = materialise(excluded.select("document")).for_join()
    return documents.join(
        excluded_keys, document_key(documents) == excluded_keys["document"], "left_anti"
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            ),
            word_size,
        )
    return (
        word_size + F.zeroifnull(F.octet_length(value))
        if isinstance(data_type, StringType | BinaryType)
        else word_size
    )
