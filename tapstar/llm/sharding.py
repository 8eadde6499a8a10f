"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A row's address is the hash of its key, and a bucket contains all addresses that start with its prefix. A bucket is
split on the next bit only if it exceeds the byte limit. As the corpus grows, shards that stay within the limit
therefore keep their names and rows, and the directory maps a key to its shard by direct lookup.

The directory is a table with one row per bucket. It is planned from row sizes alone, so full rows are shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapstar.functions.sql_text import quoted
from tapstar.llm.tables import materialise
from tapstar.llm.text import null_to_empty
from tapstar.operators.frames import union_all

MAX_SHARD_BYTES = 64 << 20
ADDRESS_BITS = 60
# Fixed per-row overhead, so that a shard cannot accumulate an unbounded number of empty texts.
ROW_BYTES = 8
_BITS_PER_PASS = 12


def plan_shards(
    documents: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Build the directory: ``shard``, ``depth``, ``prefix``, ``n_rows``, ``n_bytes`` and ``oversized`` per bucket.

    The buckets cover the whole address space, so some may be empty; empty input produces one empty bucket. A row's
    size is the UTF-8 byte length of its text (zero if null) plus ``ROW_BYTES``. Null keys are hashed like any other
    value. A single row, or a group of rows with identical ``keys``, cannot be split: if it exceeds the limit, it
    gets its own shard, flagged as ``oversized``. If a key is heavily skewed, add more columns to ``keys``.
    """
    sizes_df = materialise(
        documents.select(
            _hash_address(keys).alias("address"), row_bytes().alias("n_bytes")
        )
    ).rows
    must_split = (F.col("n_bytes") > max_bytes) & (F.col("lowest") < F.col("highest"))
    buckets = materialise(
        sizes_df.agg(*_bucket_aggregates()).select(
            F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"), "*"
        )
    )
    leaf_dfs = [buckets.rows.where(~must_split)]
    for depth in range(0, ADDRESS_BITS, _BITS_PER_PASS):
        oversized = materialise(
            buckets.rows.where(must_split & (F.col("depth") == depth)).select("prefix")
        )
        if not oversized.size:
            break
        to_split_df = sizes_df.join(
            oversized.for_join(),
            _address_prefix(F.col("address"), depth) == F.col("prefix"),
            "left_semi",
        )
        buckets = materialise(_split_oversized_buckets(to_split_df, depth, max_bytes))
        leaf_dfs.append(buckets.rows.where(~must_split))

    prefix_bits = F.substring(
        F.bin(
            F.col("prefix")
            + F.call_function("shiftleft", F.lit(1).cast("long"), "depth")
        ),
        2,
        64,
    )
    return union_all(leaf_dfs).select(
        F.concat(F.lit("b"), prefix_bits).alias("shard"),
        *("depth", "prefix", "n_rows", "n_bytes"),
        (F.col("n_bytes") > max_bytes).alias("oversized"),
    )


def assign_shards(
    df: DataFrame, directory_df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a ``shard`` column based on each row's ``keys``, replacing any existing one and keeping all other columns."""
    min_depth = directory_df.agg(F.min("depth")).first()[0]
    slot = F.call_function("shiftright", "prefix", F.col("depth") - min_depth).alias(
        "slot"
    )
    # Addresses are uniformly distributed, so buckets have similar depths and each slot contains only a few.
    slots = materialise(
        directory_df.groupBy(slot).agg(
            F.collect_list(F.struct("depth", "prefix", "shard")).alias("buckets")
        )
    )
    row_struct = F.struct(
        *(F.col(quoted(name)) for name in df.columns if name.lower() != "shard")
    )
    address = F.col("address")
    hashed_df = df.select(_hash_address(keys).alias("address"), row_struct.alias("row"))
    joined_df = hashed_df.join(
        slots.for_join(), _address_prefix(address, min_depth) == F.col("slot"), "left"
    )
    matching_bucket = F.filter(
        "buckets",
        lambda bucket: _address_prefix(address, bucket["depth"]) == bucket["prefix"],
    )[0]
    return joined_df.withColumn("own", matching_bucket).select("row.*", "own.shard")


def write_shards(
    documents: DataFrame,
    path: str,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write one Parquet file per shard under ``path/shards``, then write ``path/directory`` and return that table.

    The path must be new, as existing data is never overwritten. A missing directory table means an incomplete write.
    """
    directory = materialise(plan_shards(documents, max_bytes, keys))
    sharded_df = assign_shards(documents, directory.rows, keys)
    # Partition by the leading bits of the shard prefix, so each task gets an equal share of the address space.
    n_bits = min(
        directory.size,
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    ).bit_length()
    partition_id = F.conv(
        F.rpad(F.substring("shard", 2, n_bits), n_bits, "0"), 2, 10
    ).cast("int")
    writer = sharded_df.repartitionById(1 << n_bits, partition_id).write.partitionBy(
        "shard"
    )
    writer.parquet(f"{path}/shards", compression="zstd")
    directory.rows.write.parquet(f"{path}/directory")
    return documents.sparkSession.read.parquet(f"{path}/directory")


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_shards` using the source table's ``schema`` plus the ``shard`` column."""
    fields = [field for field in schema if field.name.lower() != "shard"]
    return spark.read.schema(StructType(fields).add("shard", "string")).parquet(
        f"{path}/shards"
    )


def row_bytes() -> Column:
    """Return the number of bytes that a document counts towards the shard size limit."""
    return F.octet_length(null_to_empty("text")).cast("long") + ROW_BYTES


def _hash_address(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - ADDRESS_BITS)


def _address_prefix(address: Column, depth: Column | int) -> Column:
    return F.call_function("shiftright", address, F.lit(ADDRESS_BITS) - depth)


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n_bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    ]


def _split_oversized_buckets(
    sizes_df: DataFrame, depth: int, max_bytes: int
) -> DataFrame:
    """Return both children of every bucket that must split, for ``_BITS_PER_PASS`` levels starting at ``depth``.

    If a bucket must split, so must all its ancestors, so a single histogram determines the splits at every level.
    """
    histogram_df = sizes_df.groupBy(
        _address_prefix(F.col("address"), depth + _BITS_PER_PASS)
    ).agg(*_bucket_aggregates())
    exploded_df = histogram_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(depth + 1), F.lit(depth + _BITS_PER_PASS)))
    )
    prefixed_df = exploded_df.withColumn(
        "prefix", _address_prefix(F.col("lowest"), F.col("depth"))
    )

    def aggregate_child(bit: int) -> Column:
        def child_col(name: str) -> Column:
            return F.when(F.col("prefix") % 2 == bit, F.col(name))

        sums = [
            F.coalesce(F.sum(child_col(name)), F.lit(0)).alias(name)
            for name in ("n_rows", "n_bytes")
        ]
        address_bounds = F.min(child_col("lowest")).alias("lowest"), F.max(
            child_col("highest")
        ).alias("highest")
        return F.struct(
            (F.col("parent") * 2 + bit).alias("prefix"), *sums, *address_bounds
        )

    must_split = (F.sum("n_bytes") > max_bytes) & (F.min("lowest") < F.max("highest"))
    grouped_by_parent = prefixed_df.withColumn(
        "parent", F.shiftright("prefix", 1)
    ).groupBy("depth", "parent")
    parents_df = grouped_by_parent.agg(
        F.array(aggregate_child(0), aggregate_child(1)).alias("halves"),
        must_split.alias("must_split"),
    )
    return parents_df.where("must_split").select("depth", F.inline("halves"))
