"""Exact cosine similarity self-join of property sets, using partition signatures and cost-based probe selection.

Two matching sets have a Hamming distance of at most ``slack``, which depends on the smaller set's size. The
vocabulary is partitioned into parts, and the larger set allocates a budget of ``slack + 1`` units across them:
one unit probes for sets that match exactly on a part, and a second for sets that differ there by one property.
Any allocation finds every match, so each set selects the probes with the smallest buckets (Deng, Li, Wen and Feng,
"An Efficient Partition Based Method for Exact Set Similarity Joins", 2015).
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from sessionrank.functions.frames import evaluate_once, literal
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.similarity import (
    NEIGHBOUR_COLUMNS,
    SET_COLUMNS,
    close_pairs,
    comparable_items,
    cosine,
    cosine_threshold,
)
from sessionrank.operators.skew import lookup, repartition_if_small
from sessionrank.sources.scratch import materialize

_BUCKET_ROWS = 400

# 1-deletion signatures: a part's signature is the XOR of its property hashes, so another XOR removes a property.
_LESS_ONE = "transform(hashes, hash -> whole ^ hash)"


def _reindex_by_frequency(sets: DataFrame, width: int) -> DataFrame:
    """Reindex properties by descending frequency, so round-robin assignment gives parts of similar selectivity."""
    frequencies = dict(
        sets.select(explode("property_indices").alias("code"))
        .groupBy("code")
        .count()
        .collect()
    )
    frequency_order = np.argsort(
        [-frequencies.get(index, 0) for index in range(width)], kind="stable"
    )
    ranks = literal(np.argsort(frequency_order).tolist(), "array<int>")
    return repartition_if_small(sets).withColumn(
        "places", transform("property_indices", lambda index: ranks[index])
    )


def _max_hamming_distance(size: str, threshold: Fraction) -> str:
    """Return SQL for the maximum Hamming distance between a set of ``size`` and a match at least as large."""
    numerator, denominator = (threshold**2).as_integer_ratio()
    return f"({size} * {denominator - numerator}L DIV {numerator})"


def _parts(sets: DataFrame) -> DataFrame:
    """Explode sets with a ``slack`` column into one row per ``part``, with its ``hashes`` and ``whole`` signature."""
    part_properties_sql = "filter(places, place -> place % (slack DIV 2 + 1) = part)"
    exploded = sets.selectExpr("*", "explode(sequence(0L, slack DIV 2)) AS part")
    hashed = evaluate_once(
        exploded,
        hashes=expr(f"transform({part_properties_sql}, place -> xxhash64(place))"),
    )
    return evaluate_once(
        hashed,
        whole=expr(
            "aggregate(hashes, xxhash64(slack, part), (sum, hash) -> sum ^ hash)"
        ),
    )


def _build_index_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set under one ``bucket`` per part signature and per bitwise-inverted 1-deletion signature."""
    parts = _parts(
        sets.withColumn("slack", expr(_max_hamming_distance("size", threshold)))
    )
    return parts.selectExpr(
        *SET_COLUMNS,
        f"explode(array_append(transform({_LESS_ONE}, less -> ~less), whole)) bucket",
    )


def _build_probe_requests(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's budget (``points``) and candidate buckets for every ``slack`` a smaller match can have."""
    numerator, denominator = (threshold**2).as_integer_ratio()
    sizes_sql = (
        f"sequence((size * {numerator}L + {denominator - 1}) DIV {denominator}, size)"
    )
    slack_sql = _max_hamming_distance("other", threshold)
    distance_sql = (
        f"size + other - 2 * ceil({float(threshold)}D * sqrt(size * other) - 1e-9)"
    )
    budget_sql = f"1 + array_max(transform(filter({sizes_sql}, other -> {slack_sql} = slack), other -> {distance_sql}))"
    probe_sets = sets.selectExpr(
        "*",
        f"explode(array_distinct(transform({sizes_sql}, other -> {slack_sql}))) AS slack",
    )
    parts = _parts(evaluate_once(probe_sets, points=expr(budget_sql)))
    buckets_sql = (
        f"posexplode(concat(array(whole, ~whole), {_LESS_ONE})) AS (kind, bucket)"
    )
    return parts.selectExpr("item_id", "slack", "points", "part", buckets_sql)


def _select_cheapest_probes(requests: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Select each set's lowest-cost probes within budget, returning each non-empty ``bucket`` and its ``count``."""
    keys = ["item_id", "slack", "points", "part"]
    bucket = struct("bucket", "count")
    request_costs = lookup(requests, bucket_sizes, "bucket").fillna({"count": 0})
    parts = request_costs.repartition("item_id").groupBy(*keys)
    parts = parts.agg(
        *[
            F.sum(when(expr(predicate), col("count")))
            for predicate in ("kind = 0", "kind > 0")
        ],
        *[
            collect_list(when(expr(f"{predicate} AND count > 0"), bucket))
            for predicate in ("kind = 0", "kind > 0")
        ],
    ).toDF(*keys, "equal_cost", "near_cost", "equal", "near")
    # A part's near-match probe costs at least as much as its exact-match probe, so it is never selected without it.
    options_sql = "stack(2, 1, equal_cost, equal, 2, greatest(equal_cost, near_cost), near) AS (point, cost, buckets)"
    options = parts.selectExpr(*keys, options_sql)
    cost_rank = row_number().over(
        Window.partitionBy("item_id", "slack").orderBy("cost", "point", "part")
    )
    return (
        options.withColumn("turn", cost_rank)
        .where("turn <= points")
        .select("item_id", inline("buckets"))
    )


def _join_probes_to_index(
    probes: DataFrame, entries: DataFrame, bucket_sizes: DataFrame
) -> DataFrame:
    """Join probes to index entries by bucket, salting oversized buckets and replicating their probes per salt."""
    n_salts = coalesce(ceil(col("count") / _BUCKET_ROWS), lit(1))
    entries = lookup(
        entries, materialize(bucket_sizes.where(col("count") > _BUCKET_ROWS)), "bucket"
    )
    entries = entries.select(*SET_COLUMNS, "bucket", pmod(xxhash64("item_id"), n_salts))
    probes = probes.select(
        *SET_COLUMNS, "bucket", explode(sequence(lit(0), n_salts - 1)).alias("slice")
    )
    return probes.join(
        entries.toDF(*NEIGHBOUR_COLUMNS, "bucket", "slice").hint("merge"),
        ["bucket", "slice"],
    )


def similar_sets(catalogue: Catalogue, min_cosine: float = 0.9) -> DataFrame:
    """Find all pairs of distinct property sets with cosine >= ``min_cosine``, each identified by its smallest item ID."""
    threshold = cosine_threshold(min_cosine)
    width = catalogue.vocabulary.size
    groups = comparable_items(catalogue).groupBy("property_indices", "bits", "size")
    sets = materialize(
        groups.agg(F.min("item_id").alias("item_id"), count("*").alias("members"))
    )
    reindexed = _reindex_by_frequency(sets, width)
    entries = materialize(_build_index_entries(reindexed, threshold))
    bucket_sizes = materialize(entries.groupBy("bucket").count())
    probes = lookup(
        _select_cheapest_probes(
            _build_probe_requests(reindexed, threshold), bucket_sizes
        ),
        sets,
        "item_id",
    )
    pairs = close_pairs(
        _join_probes_to_index(probes, entries, bucket_sizes), width, threshold
    )
    pairs = pairs.where(
        "size > neighbour_size OR size = neighbour_size AND item_id > neighbour_id"
    ).select(
        least("item_id", "neighbour_id").alias("item_a"),
        greatest("item_id", "neighbour_id").alias("item_b"),
        "shared_count",
        cosine(col("shared_count"), col("size"), col("neighbour_size")).alias("cosine"),
    )
    pairs = pairs.distinct()
    for side in "ab":
        pairs = lookup(
            pairs,
            sets.selectExpr(f"item_id AS item_{side}", f"members AS members_{side}"),
            f"item_{side}",
        )
    return pairs.select(
        "item_a", "item_b", "members_a", "members_b", "shared_count", "cosine"
    )
