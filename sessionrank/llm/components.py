"""Connected components, using union-find within a task and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from sessionrank.llm.groups import with_group_aggregates
from sessionrank.sources.scratch import materialize, release


class DisjointSets:
    """Vectorised union-find over ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        roots = self._parent[members]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[roots] = self._parent[parents]
            roots = self._parent[roots]
        self._parent[members] = roots
        return roots

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = (
                np.maximum(left, right)[disjoint],
                np.minimum(left, right)[disjoint],
            )
            np.minimum.at(self._parent, left, right)


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return with_group_aggregates(
        links, ["node"], ["other"], smallest=F.min(least("node", "other"))
    )


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(links)).where(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "smallest AS other").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = _with_min_neighbour(links)
    return edges_with_min.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    nodes = (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("other").alias("smallest"))
    )
    return nodes.where("smallest < node AND links > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``links`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until each component is a star; even a long chain converges in a logarithmic number of steps. No step increases
    the edge count or collects a node's edges in one task, and each is materialized to the shared folder.
    """
    oriented_edges = links.select(
        greatest(*links.columns).alias("node"), least(*links.columns).alias("other")
    )
    links = materialize(oriented_edges.where("node != other").distinct())
    steps = [_large_star, _small_star]
    while not _is_star_forest(links):
        previous_links = links
        links = materialize(steps[0](links))
        release(previous_links)
        steps.reverse()
    return links.withColumnRenamed("other", "root")
