"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration draws a new random ranking, maps every node to the lowest-ranked node it is found to
be connected to (its representative), and rewrites the edges between representatives. The graph
shrinks by a constant factor per iteration, so even a long path needs only a logarithmic number of
iterations, and no component or adjacency list is ever collected into a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.operators.joins import lookup
from tapstar.session import checkpoint

# Pickle the mapInArrow function by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column that two rows share if and only if ``edges`` connect their nodes.

    ``edges`` has two string columns. Each component is labelled with an arbitrary one of its nodes.
    """
    remaining_edges = edges.toDF("a", "b")
    mappings = []
    while True:
        remaining_edges = checkpoint(
            remaining_edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if remaining_edges.isEmpty():
            break
        mappings.append(
            checkpoint(_compute_representatives(remaining_edges, seed=len(mappings)))
        )
        remaining_edges = _replace_with_representatives(
            _replace_with_representatives(remaining_edges, "a", mappings[-1]),
            "b",
            mappings[-1],
        )

    labelled_df = df.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled_df
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = _replace_with_representatives(
            mappings.pop(), "leader", composed_mapping
        )
    return _replace_with_representatives(labelled_df, "component", composed_mapping)


def _compute_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = edges.select(
        "a", "b", *(F.xxhash64(F.lit(seed), end).alias(f"rank_{end}") for end in "ab")
    )
    candidates = ranked_edges.mapInArrow(
        _find_local_representatives, "node string, leader string, rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _replace_with_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = lookup(df, column, representatives.toDF(column, "_leader"), column)
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it within the same batch of edges."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), np.int64)
        rank[indices] = np.concatenate([batch["rank_a"], batch["rank_b"]])
        rank_order = np.argsort(rank)
        edges = np.argsort(rank_order)[indices].reshape(2, -1)

        parent = np.arange(len(rank))
        while (parent[edges[0]] != parent[edges[1]]).any():
            np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]

        roots = rank_order[parent]
        columns = [
            endpoints.dictionary.take(rank_order),
            endpoints.dictionary.take(roots),
            rank[roots],
        ]
        yield pa.record_batch(columns, names=["node", "leader", "rank"])
