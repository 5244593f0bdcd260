"""Connected components, computed on Spark for a whole graph or locally for the edges in a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.joins import LookupTable
from tallyweave.plans.workspace import checkpoint


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node (`root`), given edges from `node` to a smaller `parent`.

    Roots have no output row. Each iteration attaches a node and all its parents to the smallest of them, then to that
    node's smallest parent, as in the star contraction of Kiveris et al. 2014, which halves long paths. The edge count
    never grows, and a node's neighbors are only aggregated to a minimum, never collected into a list.
    """
    while True:
        edges_df = checkpoint(edges_df.distinct())
        min_parents = LookupTable(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")), ["node"]
        )
        reparented_df = min_parents.join(edges_df).selectExpr(
            "if(parent = least, node, parent) AS child",
            "least AS node",
            "parent != least AS moved",
        )
        with_grandparents_df = checkpoint(min_parents.join(reparented_df, "left"))
        if with_grandparents_df.where("moved OR least IS NOT NULL").count() == 0:
            return edges_df.withColumnRenamed("parent", "root")
        edges_df = with_grandparents_df.selectExpr(
            "child AS node", "coalesce(least, node) AS parent"
        )


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]
