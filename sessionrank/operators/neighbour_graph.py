"""Approximate nearest neighbour search using an iteratively refined k-NN graph.

Distinct property sets are sorted by signature within each MinHash band, and each is compared with a small window of
preceding sets. These share the most hashes with it regardless of local density (Bawa, Condie and Ganesan, "LSH Forest",
2005). Each set is then compared with its two-hop neighbours (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph
Construction", 2011). Both steps bound the comparisons per set, so the cost is linear in the catalogue size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    desc,
    expr,
    inline,
    lit,
    stack,
    struct,
    xxhash64,
)

from sessionrank.config import DEFAULT_BANDING, BandingConfig
from sessionrank.functions import arrow
from sessionrank.functions.frames import union_non_null
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.similarity import (
    NEIGHBOUR_COLUMNS,
    SET_COLUMNS,
    close_pairs,
    comparable_items,
    cosine_threshold,
    neighbour_lists,
    representatives,
)
from sessionrank.operators.skew import lookup, repartition_if_small
from sessionrank.operators.windows import top_n_per_group, with_lagged_values
from sessionrank.sources.scratch import materialize

_SEED = 1234
# Sets are compared only if this many leading hashes of a band match.
_BUCKET_HASHES = 2
# Keep edges down to this fraction of the cosine threshold, since they can lead to closer neighbours.
_THRESHOLD_RELAXATION = Fraction(9, 10)
# Stop refining when the fraction of new edges is at or below this value.
_CONVERGENCE_THRESHOLD = 0.01


def _signatures(
    property_sets: DataFrame, vocab_size: int, banding: BandingConfig
) -> DataFrame:
    """Compute one row per set and band, with its MinHash signature (``hashes``) and prefix hash (``bucket``)."""

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        permutations = (
            np.random.default_rng(_SEED)
            .random((banding.bands, vocab_size, banding.band_length))
            .argsort(axis=1)
        )
        for batch in batches:
            indices = arrow.flatten_values(batch["property_indices"])
            sizes = batch["size"].to_numpy()
            for band, band_permutations in enumerate(permutations.astype(np.int32)):
                minhashes = np.minimum.reduceat(
                    band_permutations[indices], np.cumsum(sizes) - sizes
                )
                hashes = arrow.to_list_array(
                    np.insert(minhashes, 0, band, 1).ravel(),
                    np.full(len(sizes), minhashes.shape[1] + 1),
                )
                yield batch.select(SET_COLUMNS).append_column("hashes", hashes)

    signatures = repartition_if_small(property_sets).mapInArrow(
        compute_minhashes,
        "item_id bigint, size int, bits array<bigint>, hashes array<int>",
    )
    return materialize(
        signatures.withColumn(
            "bucket", xxhash64(F.slice("hashes", 1, 1 + _BUCKET_HASHES))
        )
    )


def _adjacent_pairs(signatures: DataFrame, window_size: int) -> DataFrame:
    """Pair each set with the preceding ``window_size`` sets in each bucket. Large buckets are split across tasks."""
    neighbour = struct(
        *[
            col(column).alias(alias)
            for column, alias in zip(SET_COLUMNS, NEIGHBOUR_COLUMNS)
        ]
    )
    with_tiebreaker = signatures.withColumn("lot", xxhash64("bucket", "item_id"))
    lagged = with_lagged_values(
        with_tiebreaker, ["bucket"], ["hashes", "lot"], neighbour, window_size, "before"
    )
    return lagged.select(*SET_COLUMNS, inline("before"))


def _two_hop_pairs(graph: DataFrame) -> DataFrame:
    """Return the endpoints of all two-hop paths that contain at least one new edge."""
    first_hop = graph.selectExpr(
        *SET_COLUMNS, "neighbour_id AS via", "is_new AS first_is_new"
    )
    second_hop = graph.selectExpr("item_id AS via", *NEIGHBOUR_COLUMNS, "is_new")
    paths = lookup(first_hop, second_hop, "via", "inner").where(
        "(first_is_new OR is_new) AND item_id != neighbour_id"
    )
    return paths.select(*SET_COLUMNS, *NEIGHBOUR_COLUMNS)


def _update_neighbours(
    graph: DataFrame | None, pairs: DataFrame, max_degree: int
) -> DataFrame:
    """Add ``pairs`` as edges in both directions and keep the top ``max_degree`` per set. ``is_new`` flags new edges."""
    columns = [*SET_COLUMNS, *NEIGHBOUR_COLUMNS]
    bidirectional = stack(lit(2), *columns, *NEIGHBOUR_COLUMNS, *SET_COLUMNS)
    candidate_edges = pairs.select(bidirectional, "shared_count", lit(True)).toDF(
        *columns, "shared_count", "is_new"
    )
    edges = union_non_null(
        candidate_edges,
        None if graph is None else graph.withColumn("is_new", lit(False)),
    )
    edges = edges.groupBy(*columns, "shared_count").agg(
        bool_and("is_new").alias("is_new")
    )
    similarity_order = [
        desc(expr("pow(shared_count, 2) / neighbour_size")),
        "neighbour_id",
    ]
    return materialize(
        top_n_per_group(edges, ["item_id"], similarity_order, max_degree).drop("rank")
    )


def approximate_neighbours(
    catalogue: Catalogue,
    k: int = 10,
    min_cosine: float = 0.8,
    banding: BandingConfig = DEFAULT_BANDING,
) -> DataFrame:
    """Find up to ``k`` neighbours per item with a cosine similarity of at least ``min_cosine``.

    Similarities are exact and items with identical property sets always match, but some neighbours may be missed.
    Misses are most likely for pairs just above ``min_cosine`` with no common neighbour; more ``bands`` improve recall.
    """
    threshold = cosine_threshold(min_cosine)
    vocab_size = catalogue.vocabulary.size
    items = comparable_items(catalogue)
    members = representatives(items, k)
    property_sets = members.where("member = 1")

    candidate_pairs = _adjacent_pairs(
        _signatures(property_sets, vocab_size, banding), banding.window
    )
    graph = _update_neighbours(
        None,
        close_pairs(candidate_pairs, vocab_size, _THRESHOLD_RELAXATION * threshold),
        2 * k,
    )
    for _ in range(banding.refinements):
        graph = _update_neighbours(
            graph,
            close_pairs(
                _two_hop_pairs(graph), vocab_size, _THRESHOLD_RELAXATION * threshold
            ),
            2 * k,
        )
        if (
            graph.agg(avg(col("is_new").cast("int"))).first()[0] or 0
        ) <= _CONVERGENCE_THRESHOLD:
            break

    self_pairs = property_sets.selectExpr(*SET_COLUMNS, "bits AS neighbour_bits")
    neighbour_items = members.select(*SET_COLUMNS).toDF(*NEIGHBOUR_COLUMNS)
    pairs = lookup(
        graph.select(*self_pairs.columns).unionByName(self_pairs),
        neighbour_items,
        "neighbour_bits",
        "inner",
    )
    return neighbour_lists(
        items,
        property_sets,
        close_pairs(pairs, vocab_size, threshold).drop("bits", "neighbour_bits"),
        k,
    )
