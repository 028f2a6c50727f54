"""Connected components of graphs with integer node IDs, computed locally in a task or across a DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into the union-find array `roots` (node -> smallest connected node). For use on executors."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`high` > `low`) until each node points directly to the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which never increase the edge count and
    roughly halve path lengths in each iteration.
    """
    while True:
        edges = edges.distinct().checkpoint()
        unconverged_nodes = (
            edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("lowest"), F.count("*").alias("degree"))
            .filter((F.col("lowest") < F.col("node")) & (F.col("degree") > 1))
            .checkpoint()
        )
        if unconverged_nodes.isEmpty():
            return edges
        large_star_edges = edges.join(
            unconverged_nodes, F.col("low") == F.col("node"), "left"
        ).select("high", F.coalesce("lowest", "low").alias("low"))
        min_neighbours = large_star_edges.groupBy("high").agg(
            F.min("low").alias("lowest")
        )
        edges = (
            large_star_edges.join(min_neighbours, "high")
            .select(
                F.explode(F.array("high", "low")).alias("high"),
                F.col("lowest").alias("low"),
            )
            .filter(F.col("high") != F.col("low"))
        )
