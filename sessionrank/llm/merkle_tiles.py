"""Build multiple Merkle trees and their inclusion proofs as DataFrames.

Conditional aggregates pivot each parent's children into one column per slot. The parent's digest is the hash of
those columns concatenated, and a child's siblings are the other slots. A *tile* is a subtree of a few levels.
Nodes are shuffled once per *tier* of tiles rather than once per level, and a tree of any size can be distributed
over as many tasks as it has tiles.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    sha2,
    struct,
    when,
)

from sessionrank.operators.skew import lookup
from sessionrank.operators.windows import collect_ordered_list

PROOF_TYPE = "array<struct<before: string, after: string>>"


def sha256_concat(*cols: Column | str) -> Column:
    """Return the SHA-256 of the concatenated columns as lowercase hex. Nulls are skipped."""
    return sha2(concat_ws("", *cols), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from only a leaf and its inclusion proof. Return null if either is null."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


class Tiling(NamedTuple):
    """A tile layout with ``height`` levels per tile and up to ``fanout`` children per node.

    Each node is a row with its ``tree``, its ``index`` within its level, that level's ``width`` and its ``digest``.
    """

    fanout: int
    height: int

    @property
    def span(self) -> int:
        """The number of nodes in the bottom level of a full tile."""
        return self.fanout**self.height

    def tier(self, nodes: DataFrame) -> DataFrame:
        """Compute the nodes ``height`` levels up, each with its tile in ``below``. Root digests are not rehashed."""
        slots = [f"slot_{slot}" for slot in range(self.fanout)]
        pivot_aggs = [
            F.max(when(col("index") % self.fanout == slot, col("digest"))).alias(name)
            for slot, name in enumerate(slots)
        ]
        nodes = nodes.select(
            "tree", "index", "width", "digest", self._tile()
        ).repartition("tree", "tile")
        levels = [f"level_{depth}" for depth in range(self.height)]
        for depth, level in enumerate(levels):
            level_aggs = [
                flatten(collect_ordered_list(col(name), "index")).alias(name)
                for name in levels[:depth]
            ]
            parents = nodes.groupBy(
                "tree", "tile", "width", expr(f"index DIV {self.fanout} AS parent")
            )
            digest = when(
                col("width") > self.fanout**depth, sha256_concat(*slots)
            ).otherwise(col(slots[0]))
            nodes = parents.agg(*pivot_aggs, *level_aggs).withColumns(
                {"index": col("parent"), "digest": digest, level: array(struct(*slots))}
            )
        width = expr(f"(width + {self.span - 1}) DIV {self.span} AS width")
        return nodes.select(
            "tree",
            "index",
            width,
            "digest",
            struct("tree", "tile", "width", *levels).alias("below"),
        )

    def prove(
        self, nodes: DataFrame, tier: DataFrame, *inherited_cols: str
    ) -> DataFrame:
        """Add each node's ``proof``: the steps within its tile, followed by the tile's own ``proof``.

        Each step holds the sibling digests ``before`` and ``after`` the node's slot. ``inherited_cols`` are copied
        from the tile to its nodes.
        """
        tiles = tier.select(
            "below.tree",
            "below.tile",
            struct("below", "proof", *inherited_cols).alias("above"),
        )
        joined = lookup(nodes.select("*", self._tile()), tiles, ["tree", "tile"])
        tile = col("above.below")
        steps = []
        for depth in range(self.height):
            siblings = tile[f"level_{depth}"][
                expr(f"int(index % {self.span} DIV {self.fanout ** (depth + 1)})")
            ]
            node_slot = expr(f"index DIV {self.fanout**depth} % {self.fanout}")
            before = [
                when(node_slot > slot, siblings[f"slot_{slot}"])
                for slot in range(self.fanout - 1)
            ]
            after = [
                when(node_slot < slot, siblings[f"slot_{slot}"])
                for slot in range(1, self.fanout)
            ]
            steps.append(
                struct(
                    concat_ws("", *before).alias("before"),
                    concat_ws("", *after).alias("after"),
                )
            )
        step_count = sum(
            (tile["width"] > self.fanout**depth).cast("int")
            for depth in range(self.height)
        )
        proof = concat(F.slice(array(*steps), 1, step_count), "above.proof").alias(
            "proof"
        )
        return joined.select(
            *nodes.columns, proof, *[f"above.{name}" for name in inherited_cols]
        )

    def _tile(self) -> Column:
        return expr(f"index DIV {self.span} AS tile")
