"""Sample how many rows each partition sends to each shard in a uniform shuffle, using only SQL functions.

Given the partition and shard sizes, the counts follow a multivariate hypergeometric distribution. Partitions
are bisected recursively, and each half samples its share of every shard by bisecting the shards in turn
(Gustedt, "Efficient Sampling of Random Permutations", 2008). No task ever holds the whole matrix.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sessionrank.llm.expressions import create_literal_table, let
from sessionrank.llm.groups import get_shuffle_partitions

# By Bernstein's inequality, outcomes further than this from the mean have a total probability below 2 ** -53.
_DEVIATIONS, _SLACK = 9, 28
_BISECTIONS_PER_STAGE = 6


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement. Deterministic for a given ``seed``.

    Uses weighted reservoir sampling: each outcome in turn replaces the sample with probability equal to its share
    of the cumulative mass. This only needs ratios of consecutive probabilities, so large counts do not overflow.
    """

    def draw_sample(params: Column) -> Column:
        successes = params["marked"]
        failures = params["others"]
        draws = params["draws"]
        total = greatest(successes + failures, lit(2)).cast("double")
        mean = draws * (successes / total)
        max_deviation = (
            _DEVIATIONS * sqrt(mean * failures / total * (total - draws) / (total - 1))
            + _SLACK
        )
        lower = greatest(lit(0), draws - failures, floor(mean - max_deviation))

        def update_state(state: Column, outcome: Column) -> Column:
            pmf_ratio = (
                (successes - outcome)
                / (outcome + 1)
                * (draws - outcome)
                / (failures - draws + outcome + 1)
            )
            chosen = when(
                uniform(params["key"], outcome) < state["share"], outcome
            ).otherwise(state["chosen"])
            return struct(
                chosen.alias("chosen"),
                (1 - 1 / (1 + pmf_ratio * state["share"])).alias("share"),
            )

        outcomes = sequence(lower, least(successes, draws, ceil(mean + max_deviation)))
        return aggregate(
            outcomes,
            struct(lower.alias("chosen"), lit(1.0).alias("share")),
            update_state,
        )["chosen"]

    fields = {"marked": successes, "others": failures, "draws": draws, "key": seed}
    return let(
        struct(*[value.cast("long").alias(name) for name, value in fields.items()]),
        draw_sample,
    )


def bisection_strides(num_shards: int) -> list[int]:
    """Return the strides for bisecting the shards: descending powers of two, ending at 1."""
    return [2**power for power in reversed(range(max(num_shards - 1, 1).bit_length()))]


def _sample_from_shards(
    offsets: Column, draws: Column, seed: Column, strides: Sequence[int]
) -> Column:
    """Sample the number of rows drawn from each shard. ``offsets`` and the result are both prefix sums from 0."""

    def bisect(sampled: Column, stride: Column) -> Column:
        def with_midpoint(start: Column, index: Column) -> Column:
            low, middle, high = (
                offsets[(2 * index + step) * stride] for step in range(3)
            )
            split_seed = xxhash64(seed, stride, index)
            left_draws = sample_hypergeometric(
                middle - low, high - middle, sampled[index + 1] - start, split_seed
            )
            return when(
                index + 1 < F.size(sampled), array(start, start + left_draws)
            ).otherwise(array(start))

        return flatten(transform(sampled, with_midpoint))

    return aggregate(
        lit(list(strides)), array(lit(0), draws).cast("array<long>"), bisect
    )


def sample_communication_matrix(
    spark: SparkSession,
    sender_sizes: Sequence[int],
    shard_sizes: Sequence[int],
    seed: int,
) -> DataFrame:
    """Return one row per ``sender``, which sends ``cuts[s + 1] - cuts[s]`` rows to shard ``s``.

    ``cuts`` is padded with empty shards to a power of two. ``sender_sizes`` and ``shard_sizes`` must have equal sums.
    """
    if sum(sender_sizes) != sum(shard_sizes):
        raise ValueError("the shards must take exactly the rows that are sent")
    strides = bisection_strides(len(shard_sizes))
    offsets = list(
        accumulate(
            [*shard_sizes, *[0] * (2 * strides[0] - len(shard_sizes))], initial=0
        )
    )
    root_group = {"sender": 0, "sizes": list(sender_sizes), "cuts": offsets}
    groups = create_literal_table(
        spark, [root_group], "sender: int, sizes: array<long>, cuts: array<long>"
    )

    count = F.size("sizes")
    half = shiftright(F.size("sizes"), 1)
    left_sizes = F.slice("sizes", 1, half)
    right_sizes = F.slice("sizes", half + 1, count)

    def bisect(left_offsets: Column) -> Column:
        right_offsets = zip_with(
            "cuts", left_offsets, lambda total, sampled: total - sampled
        )
        halves = [
            (col("sender"), left_sizes, left_offsets),
            (col("sender") + half, right_sizes, right_offsets),
        ]
        return array(
            *[
                struct(*[value.alias(name) for name, value in zip(root_group, group)])
                for group in halves
            ]
        )

    draws = aggregate(left_sizes, lit(0).cast("long"), lambda acc, size: acc + size)
    split = let(
        _sample_from_shards(
            col("cuts"), draws, xxhash64(lit(seed), "sender", count), strides
        ),
        bisect,
    )
    for depth in range(max(len(sender_sizes) - 1, 0).bit_length()):
        if depth and depth % _BISECTIONS_PER_STAGE == 0:
            groups = groups.repartition(
                min(2**depth, get_shuffle_partitions(spark)), "sender"
            )
        groups = groups.select(inline(split)).where(count > 0)
    return groups.where(count > 0).select("sender", "cuts")
