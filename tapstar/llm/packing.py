"""Pack pieces into few sequences without splitting them, using hierarchical best-fit-decreasing bin packing.

Each partition packs its own pieces, longest first, and finalises the bins that are nearly full. Underfull bins
become items at the next level, where they are repacked with those from other partitions until a single packer
handles all that remain. Only bin sizes are shuffled; tokens are written once, in the partition that read them.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapstar.llm.pieces import MAX_SEQUENCE_TOKENS, DocumentChunker
from tapstar.llm.tables import MaterialisedTable, materialise

MIN_FILL_RATIO = 0.99
MAX_PACKER_ITEMS = 16_384
# Each packer promotes at most packer_items // FAN_IN bins, emptiest first, so every level shrinks.
FAN_IN = 32
_MAX_PACKER_BYTES = 32 << 20
_PARTITION_SHIFT = 33
_PLACEMENT_SCHEMA = "bin long, offset long, residual long, item long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    packer_items: int = MAX_PACKER_ITEMS,
) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and its ``offset`` within that sequence.

    Sequences have no gaps and a total length of at most ``capacity``. No unique key is required: duplicate rows
    are placed separately, and length ties follow the row order within the partition. A null length counts as 0,
    and a length above ``capacity`` raises an error. Existing ``sequence_id`` and ``offset`` columns are replaced
    and all others are preserved. Empty input produces no rows.
    """

    def unwrap_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.RecordBatch.from_struct_array(batch["row"]) for batch in batches)

    df = pieces.drop("sequence_id", "offset")
    return _pack_partitions(
        df.select(F.struct("*").alias("row")),
        unwrap_rows,
        df.schema,
        capacity,
        packer_items,
    )


def pack_documents(documents: DataFrame, chunker: DocumentChunker) -> DataFrame:
    """Chunk documents and pack them like :func:`pack_pieces` in the same task, so token ids are serialised once."""
    return _pack_partitions(
        chunker.texts(documents),
        chunker.cut,
        chunker.schema,
        chunker.max_tokens,
        MAX_PACKER_ITEMS,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``length``, ``ids`` and ``pieces`` with their offsets."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped_df = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, largest first, in the bin where it leaves the least free space.

    Returns each item's bin, identified by the index of the bin's first item, and its offset within that bin.
    """
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(
            f"Lengths must be from 0 to {capacity}; cut longer pieces first."
        )
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    open_bins = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, item)
        )
        bins[item], offsets[item] = bin_id, capacity - free_space
        insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _pack_partitions(
    source: DataFrame,
    to_pieces: Callable,
    schema: StructType,
    capacity: int,
    packer_items: int,
) -> DataFrame:
    """Apply ``to_pieces`` to each partition's batches and pack the resulting pieces, which must match ``schema``."""
    if packer_items < FAN_IN:
        raise ValueError(f"A packer must take at least {FAN_IN} items.")
    packer = partial(_pack_batches, capacity=capacity, packer_items=packer_items)
    leaf_schema = StructType.fromDDL(_PLACEMENT_SCHEMA).add("row", schema)
    levels = [
        materialise(
            source.mapInArrow(
                lambda batches: packer(_to_item_batches(to_pieces(batches))),
                leaf_schema,
            )
        )
    ]
    is_root = False
    while not is_root:
        residuals = levels[-1].rows.where(
            F.col("residual").isNotNull() & (F.col("item") == F.col("bin"))
        )
        # Target half of each packer's item limit, because hash partitioning distributes the bins unevenly.
        n_packers = math.ceil(2 * max(residuals.count(), 1) / packer_items)
        partitioned_df = residuals.select(
            "item", F.col("residual").alias("size")
        ).repartitionById(
            n_packers, F.pmod(F.hash("item", F.lit(len(levels))), F.lit(n_packers))
        )
        levels.append(
            materialise(
                partitioned_df.sortWithinPartitions("item").mapInArrow(
                    packer, _PLACEMENT_SCHEMA
                )
            )
        )
        is_root = n_packers == 1

    moves = levels.pop()
    while len(levels) > 1:
        moves = materialise(_apply_bin_moves(levels.pop().rows, moves))
    placements = levels[0].rows
    moved_df = _apply_bin_moves(placements.where(F.col("residual").isNotNull()), moves)
    packed_df = placements.where(F.col("residual").isNull()).unionByName(moved_df)
    return packed_df.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def _to_item_batches(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrap each piece in a ``row`` struct, adding its ``size`` and an ``item`` id that is unique across partitions."""
    next_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
    for batch in pieces:
        item_ids = np.arange(next_id, next_id + batch.num_rows)
        sizes = batch["length"].cast(pa.int64()).fill_null(0)
        next_id += batch.num_rows
        yield pa.record_batch(
            {"item": item_ids, "size": sizes, "row": batch.to_struct_array()}
        )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], capacity: int, packer_items: int
) -> Iterator[pa.RecordBatch]:
    """Assign each item a ``bin`` and ``offset``. ``residual`` is the bin's total size if promoted, otherwise null."""
    for items in _chunk_batches(batches, packer_items):
        sizes = items["size"].to_numpy()
        bins, offsets = best_fit_decreasing(sizes, capacity)
        bin_sizes = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
        underfull = np.flatnonzero(
            (bins == np.arange(len(bins))) & (bin_sizes < MIN_FILL_RATIO * capacity)
        )
        promoted = underfull[
            np.argsort(bin_sizes[underfull], kind="stable")[: packer_items // FAN_IN]
        ]
        residuals = pa.array(bin_sizes[bins], mask=~np.isin(bins, promoted))
        passthrough = items.drop_columns("size")
        columns = [items["item"].take(bins), offsets, residuals, *passthrough.columns]
        yield from pa.table(
            columns, names=["bin", "offset", "residual", *passthrough.column_names]
        ).to_batches()


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables sized to a packer's row and byte limits."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        while batch.num_rows:
            chunk = batch[: max_rows - n_rows]
            batch = batch[max_rows - n_rows :]
            buffer = [*buffer, chunk]
            n_rows = n_rows + chunk.num_rows
            n_bytes = n_bytes + chunk.nbytes
            if n_rows == max_rows or n_bytes >= _MAX_PACKER_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _apply_bin_moves(placements: DataFrame, moves: MaterialisedTable) -> DataFrame:
    """Update ``bin`` and ``offset`` for rows whose bin was packed into a parent bin at the next level."""
    parent_bins = moves.for_join().select(
        F.col("item").alias("bin"), F.struct("bin", "offset").alias("above")
    )
    updates = {
        "bin": F.coalesce("above.bin", "bin"),
        "offset": F.col("offset") + F.coalesce("above.offset", F.lit(0)),
    }
    return (
        placements.join(parent_bins, "bin", "left").withColumns(updates).drop("above")
    )
