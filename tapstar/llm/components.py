"""Connected components by local contraction (Łącki et al., 2018), using only joins and aggregations.

Each iteration re-ranks the nodes by hash. Every node picks the lowest-ranked node in the closed neighbourhood of
its lowest-ranked neighbour as its representative, and edges are relabelled to connect representatives. A star
contracts in one iteration and a chain in O(log n). High-degree nodes only go through partial aggregations and
joins that Spark can split, so no neighbourhood or component is collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.llm.tables import MaterialisedTable, materialise


def connected_components(edges: DataFrame) -> MaterialisedTable:
    """Return ``node`` and ``component`` for every node connected to another node.

    ``edges`` must have two columns of the same type. Each component is identified by one of its nodes. Self-loops,
    duplicate edges and edges with a null endpoint are ignored.
    """
    remaining = materialise(_normalise_edges(edges.toDF("a", "b")))
    mappings = []
    while remaining.size:
        mappings.append(_select_representatives(remaining.rows, seed=len(mappings)))
        remaining = materialise(
            _normalise_edges(
                relabel(relabel(remaining.rows, "a", mappings[-1]), "b", mappings[-1])
            )
        )
    if not mappings:
        return remaining._replace(rows=remaining.rows.toDF("node", "component"))
    components = mappings.pop()
    while mappings:
        components = materialise(relabel(mappings.pop().rows, "component", components))
    return components


def relabel(df: DataFrame, column: str, labels: MaterialisedTable) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving nodes missing from ``labels`` unchanged."""
    labels_df = labels.for_join().toDF("_node", "_component")
    joined_df = df.join(labels_df, F.col(column) == F.col("_node"), "left")
    return joined_df.withColumn(column, F.coalesce("_component", column)).drop(
        "_node", "_component"
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.where(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> MaterialisedTable:
    def with_rank(column: str):
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )

    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    neighbours = edges.select(F.inline(F.array(*directions)))
    min_neighbours = materialise(
        neighbours.groupBy("node").agg(
            F.min(with_rank("other"))["node"].alias("component")
        )
    )
    local_minima = min_neighbours.rows.select(
        "node", F.least(with_rank("node"), with_rank("component"))["node"]
    )
    return materialise(
        relabel(
            min_neighbours.rows, "component", min_neighbours._replace(rows=local_minima)
        )
    )
