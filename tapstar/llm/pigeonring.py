"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, VLDB 2019).

The bits are split into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits, there is a
starting segment from which every chain of ``l`` consecutive segments contains fewer than ``l`` differing bits.

A chain of one segment must match exactly, so fingerprints are bucketed on each segment. Within a bucket,
progressively longer chains prune the candidate pairs, and only the remaining pairs get the full Hamming check.

Oversized buckets are split by the same principle. A chain of ``l`` segments allows ``l - 1`` differences, so if its
non-key bits are divided into ``l`` parts, at least one part matches exactly and can be added to the bucket key.
Buckets that are still oversized after the last split are hashed into slices, and each pair of slices becomes a
bucket. Neither step introduces false negatives.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.llm.batches import slice_by_size, flatten_lists
from tapstar.llm.tables import materialise
from tapstar.operators.frames import union_all

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 2048
# A fifth split would replicate each fingerprint in a bucket 720 times; pairing slices is cheaper at that point.
_MAX_SPLITS = 4
_NEIGHBOUR_WINDOW = 32
_MAX_BATCH_MEMBERS = 1 << 17
_MAX_BUFFERED_EDGES = 1 << 20


class Chain(NamedTuple):
    """``length`` consecutive segments beginning at ``start``, and the subset of their bits used as the bucket key."""

    start: int
    length: int
    key_bits: frozenset[int]


class Ring:
    """Segment layout and chain generation for a given maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < FINGERPRINT_BITS:
            raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}.")
        self.size = max_distance + 1

    def bits(self, start: int, length: int) -> list[int]:
        """Return the bit positions of ``length`` consecutive segments beginning at ``start``."""
        return [
            bit % FINGERPRINT_BITS
            for bit in range(
                start * FINGERPRINT_BITS // self.size,
                (start + length) * FINGERPRINT_BITS // self.size,
            )
        ]

    def longer(self, chain: Chain) -> list[Chain]:
        """Extend the chain by one segment, returning one variant for each part of its non-key bits that could match."""
        length = chain.length + 1
        non_key_bits = [
            bit for bit in self.bits(chain.start, length) if bit not in chain.key_bits
        ]
        return [
            Chain(chain.start, length, chain.key_bits.union(non_key_bits[part::length]))
            for part in range(length)
        ]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that preserve the connected components of all pairs within ``max_distance``.

    The vertices are the values of the ``fingerprint`` column. Each task emits a spanning forest of its buckets, so
    a dense cluster produces one row per member rather than one per pair.
    """
    ring = Ring(max_distance)
    bucketed_df = _buckets(
        materialise(fingerprints.select("fingerprint").distinct()).rows,
        ring,
        max_bucket_size,
    )
    members_df = bucketed_df.groupBy("start", "bucket").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    candidates_df = members_df.where(F.size("members") > 1).select("start", "members")
    return materialise(
        candidates_df.mapInArrow(partial(_link_buckets, ring=ring), "a long, b long")
    ).rows


def _buckets(fingerprints: DataFrame, ring: Ring, max_size: int) -> DataFrame:
    """Assign fingerprints to size-bounded buckets, returning ``fingerprint``, ``start`` and ``bucket``.

    Hash collisions only merge buckets and do not affect correctness.
    """
    chains = [Chain(start, 0, frozenset()) for start in range(ring.size)]
    exploded_df = fingerprints.withColumn(
        "start", F.explode(F.lit(list(range(ring.size))))
    )
    completed_dfs = []
    pending_df = exploded_df.withColumn("chain", F.col("start"))
    for length in range(1, min(ring.size, _MAX_SPLITS + 1) + 1):
        chains = [extended for chain in chains for extended in ring.longer(chain)]
        keyed_df = _assign_bucket_keys(pending_df, chains, length)
        oversized = materialise(
            keyed_df.groupBy("bucket").count().where(F.col("count") > max_size)
        )
        if not oversized.size:
            return union_all([*completed_dfs, keyed_df])
        completed_dfs.append(keyed_df.join(oversized.for_join(), "bucket", "left_anti"))
        pending_df = materialise(keyed_df.join(oversized.for_join(), "bucket")).rows
    return union_all([*completed_dfs, _pair_bucket_slices(pending_df, max_size)])


def _assign_bucket_keys(
    members: DataFrame, chains: list[Chain], length: int
) -> DataFrame:
    """Explode each member into the ``length`` extensions of its chain, indexed as in ``chains``, and add ``bucket``."""
    first_chain_id = F.col("chain") * length
    extended_df = members.select(
        "fingerprint",
        "start",
        F.explode(F.sequence(first_chain_id, first_chain_id + length - 1)).alias(
            "chain"
        ),
    )
    masks = F.lit(
        np.array([_bitmask(chain.key_bits) for chain in chains]).view(np.int64)
    )
    key = F.col("fingerprint").bitwiseAND(masks[F.col("chain")])
    return extended_df.withColumn("bucket", F.xxhash64(F.lit(length), "chain", key))


def _pair_bucket_slices(members: DataFrame, max_size: int) -> DataFrame:
    n_slices = F.ceil(2 * F.col("count") / max_size)
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    paired_df = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_slices - 1))
    ).where(F.col("other") != slice_id)
    bucket = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return paired_df.select("fingerprint", "start", bucket.alias("bucket"))


def _bitmask(bits) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(ring.size):
            buckets = batch["members"].filter(batch["start"].to_numpy() == start)
            for chunk in slice_by_size(
                buckets.value_lengths().to_numpy(), _MAX_BATCH_MEMBERS
            ):
                members, offsets = flatten_lists(buckets[chunk])
                roots = _find_bucket_components(
                    members.view(np.uint64), offsets, ring, start
                )
                is_non_root = members != members[roots]
                yield pa.record_batch(
                    [members[roots][is_non_root], members[is_non_root]],
                    names=["a", "b"],
                )


def _find_bucket_components(
    members: np.ndarray, offsets: np.ndarray, ring: Ring, start: int
) -> np.ndarray:
    """Return, for each member, the smallest index in its connected component within its bucket.

    Neighbours in the list are compared first. This merges most of a dense cluster, so the second pass only needs
    to compare members that are still in different components.
    """
    indices = np.arange(len(members))
    sizes = np.diff(offsets)
    bucket_ends = np.repeat(offsets[1:], sizes)
    neighbour_pairs = _find_close_pairs(
        members,
        indices + 1,
        np.minimum(indices + 1 + _NEIGHBOUR_WINDOW, bucket_ends),
        ring,
        start,
    )
    roots = _union_edge_batches(indices, neighbour_pairs)

    pending_indices = np.flatnonzero(np.repeat(sizes > _NEIGHBOUR_WINDOW + 1, sizes))
    order = pending_indices[np.argsort(roots[pending_indices], kind="stable")]
    component_ends = np.searchsorted(roots[order], roots[order], side="right")
    remaining_pairs = _find_close_pairs(
        members[order],
        component_ends,
        np.searchsorted(pending_indices, bucket_ends[order]),
        ring,
        start,
    )
    return _union_edge_batches(roots, (order[pairs] for pairs in remaining_pairs))


def _find_close_pairs(
    members: np.ndarray,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
    ring: Ring,
    start: int,
) -> Iterator:
    """Yield the indices of close pairs, comparing member ``i`` with ``members[range_starts[i]:range_ends[i]]``."""
    chain_filters = [
        (_bitmask(ring.bits(start, length)), length) for length in range(2, ring.size)
    ]
    active = np.arange(len(members))
    counts = range_ends - range_starts
    for step in range(counts.max(initial=0)):
        active = active[counts[active] > step]
        candidates = active
        diff_bits = members[active] ^ members[range_starts[active] + step]
        for mask, threshold in chain_filters:
            below_threshold = np.bitwise_count(diff_bits & mask) < threshold
            candidates = candidates[below_threshold]
            diff_bits = diff_bits[below_threshold]
        matched = candidates[np.bitwise_count(diff_bits) < ring.size]
        yield np.stack([matched, range_starts[matched] + step])


def _union_edge_batches(
    roots: np.ndarray, edge_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Return each member's union-find root (smallest connected index) after merging edges through a bounded buffer."""
    roots, buffer, n_buffered = roots.copy(), [], 0
    for pairs in edge_batches:
        buffer.append(pairs)
        n_buffered += pairs.shape[1]
        if n_buffered > _MAX_BUFFERED_EDGES:
            roots = _union_pairs(roots, np.hstack(buffer))
            buffer = []
            n_buffered = 0
    return _union_pairs(roots, np.hstack(buffer)) if buffer else roots


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
