"""Sample a corpus to target mixture weights over a tree of domains, languages and sources.

The token budget is allocated top-down. A node's shortfall is redistributed to its siblings, and moves to an
ancestor's siblings only when the whole subtree is at capacity. Each leaf is then sampled in seeded epochs
until its budget is met. Only counts are shuffled; texts are filtered map-side.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    xxhash64,
)

from sessionrank.functions.frames import (
    collect_at_most,
    literal,
    create_local_dataframe,
)
from sessionrank.llm.texts import WORD, text_or_empty, make_temp_column_names
from sessionrank.sources.scratch import materialize, release

Path = tuple[str | None, ...]

# Search for a partial epoch's cutoff using the top 8 bits of the sort key, then the top 16, then all 64.
_SEARCH_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and weights of a mixture. Weights are relative to the siblings present; 0 excludes a node.

    Attributes:
        domain_of_source: Mapping from source to domain. Unlisted sources use ``default_domain``.
        domain_weights, language_weights, source_weights: Weights keyed by name or by full path, such as
            ``("web", "en")``. Paths take precedence. Unlisted values, including null, use ``default_weight``.
        tokens: Total token budget; ``None`` to use ``corpus_share`` of the corpus.
        max_epochs: Maximum number of passes over a leaf. Any budget beyond this cap is left unmet.
        seed: Seed for the document order in each epoch.
        max_leaves: Maximum number of (language, source) pairs. More is an error, as planning runs in driver memory.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str | Path, float] = field(default_factory=dict)
    language_weights: Mapping[str | Path, float] = field(default_factory=dict)
    source_weights: Mapping[str | Path, float] = field(default_factory=dict)
    default_domain: str = "web"
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 1234
    max_leaves: int = 100_000

    def __post_init__(self) -> None:
        weights = [
            *self.domain_weights.values(),
            *self.language_weights.values(),
            *self.source_weights.values(),
        ]
        if (
            min(
                *weights,
                self.default_weight,
                self.tokens or 0,
                self.corpus_share,
                self.max_epochs,
            )
            < 0
        ):
            raise ValueError("weights, sizes and epochs must not be negative")

    def domain(self) -> Column:
        """Return an expression that maps ``source`` to its domain."""
        domain_map = literal(dict(self.domain_of_source), "map<string, string>")
        return coalesce(
            domain_map[col("source").cast("string")], lit(self.default_domain)
        )

    def path(self, language: str | None, source: str | None) -> Path:
        return self.domain_of_source.get(source, self.default_domain), language, source

    def weight(self, path: Path) -> Fraction:
        weights = (self.domain_weights, self.language_weights, self.source_weights)[
            len(path) - 1
        ]
        return Fraction(
            str(weights.get(path, weights.get(path[-1], self.default_weight)))
        )


class _LeafPlan(NamedTuple):
    """A leaf's sampling plan: ``epochs`` full passes, then a partial epoch cut off between ``low`` and ``high``."""

    leaf: list[str | None]
    epochs: int
    missing: int
    low: int = -(2**63)
    high: int = 2**63 - 1


_LEAF_SCHEMA = "leaf array<string>, epochs int, missing long, low long, high long"


def distribute_budget(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Split a budget in proportion to positive weights, redistributing any excess over capacity by weight."""
    shares = [0] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        range(len(weights)), key=lambda index: capacities[index] / weights[index]
    ):
        shares[index] = min(
            capacities[index], math.ceil(budget * weights[index] / remaining_weight)
        )
        budget = budget - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def allocate_token_budgets(
    available: Mapping[Path, int], config: MixtureConfig
) -> dict[Path, int]:
    """Allocate a token budget to each leaf, given its available tokens."""
    budgets = dict.fromkeys(available, 0)

    def allocate_subtree(leaves: list[Path], budget: int, depth: int) -> None:
        children = defaultdict(list)
        for leaf in leaves:
            children[leaf[:depth]].append(leaf)
        capacities = [
            sum(int(available[leaf] * config.max_epochs) for leaf in group)
            for group in children.values()
        ]
        shares = distribute_budget(budget, [*map(config.weight, children)], capacities)
        for (child, group), share in zip(children.items(), shares):
            if child in budgets:
                budgets[child] = share
            else:
                allocate_subtree(group, share, depth + 1)

    included_leaves = [
        leaf
        for leaf in available
        if all(config.weight(leaf[:depth]) for depth in (1, 2, 3))
    ]
    total_budget = (
        int(config.corpus_share * sum(available.values()))
        if config.tokens is None
        else config.tokens
    )
    allocate_subtree(sorted(included_leaves, key=repr), total_budget, 1)
    return budgets


def word_count() -> Column:
    """Count the words in ``text``, as a proxy for the token count before tokenization."""
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def _leaf_key() -> Column:
    return array(col("lang").cast("string"), col("source").cast("string"))


def _epoch_sort_key(seed: int, epoch_column: str) -> Column:
    return xxhash64(lit(seed), epoch_column, "doc_id")


def _narrow_cutoff_ranges(
    sizes: DataFrame, plans: list[_LeafPlan], seed: int, shift: int
) -> list[_LeafPlan]:
    """Narrow each leaf's cutoff range to the bucket where the cumulative token count reaches the remaining budget."""
    df = sizes.join(
        broadcast(create_local_dataframe(sizes.sparkSession, plans, _LEAF_SCHEMA)),
        "leaf",
    )
    df = df.withColumn("place", _epoch_sort_key(seed, "epochs")).where(
        "place BETWEEN low AND high"
    )
    buckets = df.groupBy(
        "leaf", "epochs", "missing", shiftright("place", shift).alias("bucket")
    )
    totals = buckets.agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = expr(
        "sum(tokens) OVER (PARTITION BY leaf ORDER BY bucket) - tokens"
    )
    cutoffs = totals.withColumn("missing", col("missing") - preceding_tokens).where(
        "missing BETWEEN 1 AND tokens"
    )
    return [
        _LeafPlan(
            row.leaf,
            row.epochs,
            row.missing,
            row.bucket << shift,
            (row.bucket + 1 << shift) - 1,
        )
        for row in cutoffs.collect()
    ]


def _plan_mixture(sizes: DataFrame, config: MixtureConfig) -> list[_LeafPlan]:
    totals = collect_at_most(
        sizes.groupBy("leaf").sum("tokens"),
        config.max_leaves,
        "pairs of language and source",
    )
    available = {config.path(*leaf): tokens for leaf, tokens in totals if tokens}
    budgets = allocate_token_budgets(available, config)
    plans = [
        _LeafPlan(list(path[1:]), *divmod(budget, available[path]))
        for path, budget in budgets.items()
    ]
    partial_plans = [plan for plan in plans if plan.missing]
    for shift in _SEARCH_SHIFTS:
        partial_plans = _narrow_cutoff_ranges(sizes, partial_plans, config.seed, shift)
    return partial_plans + [plan for plan in plans if not plan.missing]


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    *,
    tokens: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Sample rows by ``lang`` and ``source``, emitting each row with all its columns once per epoch that includes it.

    A leaf's last epoch is the shortest prefix of a seeded ordering that meets its budget, so it overshoots
    by less than one document. Rows with the same id share a sort key and are selected together. A null
    language or source is treated as a regular value, and a null or negative token count as 0. Leaves with
    no tokens produce no rows, and neither does an empty input.

    Args:
        tokens: Expression for a row's token count; defaults to ``word_count``.
        epoch_column: Output column for the zero-based epoch, overwritten if it exists; ``None`` to omit it.
    """
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    sizes = materialize(
        docs.select("doc_id", _leaf_key().alias("leaf"), token_count.alias("tokens"))
    )
    plan = create_local_dataframe(
        docs.sparkSession, _plan_mixture(sizes, config), _LEAF_SCHEMA
    )
    release(sizes)
    leaf, epochs, missing, low, high, epoch, copy = temp_cols = make_temp_column_names(
        docs, *plan.columns, "epoch", "copy"
    )
    joined = docs.join(
        broadcast(plan.toDF(leaf, epochs, missing, low, high)), _leaf_key() == col(leaf)
    )
    in_partial_epoch = (col(missing) > 0) & (
        _epoch_sort_key(config.seed, epochs) <= col(high)
    )
    copies = array_repeat(lit(True), col(epochs) + in_partial_epoch.cast("int"))
    sampled = joined.select("*", posexplode(copies).alias(epoch, copy))
    return (
        sampled.withColumn(epoch_column, col(epoch)) if epoch_column else sampled
    ).drop(*temp_cols)
