"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct, when

from wattledger.llm.skew import salted_join
from wattledger.llm.storage import checkpoint_to_parquet


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list, with the smallest node of its component as `root`.

    Each input edge connects a `high` node to a `low` one. Edges are rewritten until every component
    is a star around its root, which takes O(log^2 n) steps and never increases the edge count.
    Neighbours are only aggregated, never collected, and each step is checkpointed.
    """
    edges = checkpoint_to_parquet(input_edges.select("high", "low"))
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(
            _small_star(checkpoint_to_parquet(_large_star(edges)))
        )
    leaves = edges.select(col("high").alias("node"), col("low").alias("root"))
    return leaves.union(edges.select("low", "low").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in (("high", "low"), ("low", "high"))
    ]
    return edges.select(inline(array(*directed_edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(F.min("other").alias("least"), count("*").alias("n"))
    return node_stats.where("least < node AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = salted_join(edges, min_neighbours, ["low"], ["high"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, min_neighbours, ["high"], ["low"])
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()
