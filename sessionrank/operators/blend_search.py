"""Evaluate multiple blend weight vectors in one pass and search for the best one."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    posexplode,
    when,
)

from sessionrank.functions.frames import literal
from sessionrank.functions.numbers import nine_decimals
from sessionrank.operators.blending import filter_blendable_rows, row_shares
from sessionrank.operators.evaluation import Targets, join_targets
from sessionrank.operators.predictions import filter_well_formed
from sessionrank.operators.skew import lookup
from sessionrank.schemas import EVENT_KEY
from sessionrank.sources.scratch import materialize

WEIGHT_CHOICES = (0.25, 0.5, 1.0, 2.0, 4.0)

_MIN_GAIN = 5e-10

Weights = tuple[float, ...]


@dataclass(frozen=True)
class BlendMetrics:
    """The number of targets a blend ranks, and its mean reciprocal rank over all labelled queries."""

    hit_count: int = 0
    mrr_all: float = 0.0


@dataclass(frozen=True)
class BlendTrials:
    """Each candidate's normalized score (share) per file, joined with those of its query's target.

    A target's rank is one plus the number of items that outrank it, so a weight vector can be
    evaluated with a count instead of a sort.
    """

    contests: DataFrame
    files: Sequence[str]
    labelled: int

    @classmethod
    def of(
        cls, predictions: DataFrame, files: Sequence[str], targets: Targets
    ) -> "BlendTrials":
        df = predictions.where(col("file_name").isin(*files))
        df = join_targets(df, targets.queries.dropna(subset=["target"]))
        file_shares = [
            F.sum(when(col("file_name") == name, col("share"))) for name in files
        ]
        items = row_shares(filter_blendable_rows(filter_well_formed(df))).groupBy(
            *EVENT_KEY, "target", "item_id"
        )
        items = materialize(
            items.agg(array(*file_shares).cast("array<double>").alias("shares"))
        )
        matched_targets = items.where("item_id = target").select(
            *EVENT_KEY,
            monotonically_increasing_id().alias("query"),
            col("shares").alias("target_shares"),
        )
        pairs = lookup(items, materialize(matched_targets), EVENT_KEY, "inner")
        pairs = pairs.selectExpr(
            "query", "shares", "target_shares", "item_id > target AS wins_ties"
        )
        return cls(materialize(pairs), files, targets.labelled)

    def measure(self, weight_vectors: Sequence[Weights]) -> list[BlendMetrics]:
        """Return the metrics for each weight vector. A weight of 0 excludes a file and its items."""
        trials = posexplode(literal(weight_vectors, "array<array<double>>")).alias(
            "trial", "weights"
        )
        score_diff = self._score("shares") - self._score("target_shares")
        outranks_target = (score_diff > 0) | ((score_diff == 0) & col("wins_ties"))
        ranks = (
            self.contests.select("*", trials)
            .where(self._is_listed("shares") & self._is_listed("target_shares"))
            .groupBy("query", "trial")
            .agg((count_if(outranks_target) + 1).alias("rank"))
        )
        totals = (
            ranks.groupBy("trial").agg(count("*"), F.sum(1 / col("rank"))).collect()
        )
        metrics = {
            trial: BlendMetrics(hits, reciprocal_sum / self.labelled)
            for trial, hits, reciprocal_sum in totals
        }
        return [
            metrics.get(trial, BlendMetrics()) for trial in range(len(weight_vectors))
        ]

    def tune(
        self, choices: Sequence[float] = WEIGHT_CHOICES
    ) -> tuple[Weights, BlendMetrics, BlendMetrics]:
        """Hill-climb from equal weights, applying the best single-weight change until MRR stops improving.

        Returns the tuned weights, the initial metrics and the final metrics. Each iteration takes one pass.
        """
        weights = (1.0,) * len(self.files)
        initial_weights = weights
        metrics: dict[Weights, BlendMetrics] = {}
        while True:
            changes = product(range(len(weights)), choices)
            neighbours = [
                (*weights[:i], choice, *weights[i + 1 :]) for i, choice in changes
            ]
            pending = [
                trial
                for trial in dict.fromkeys([weights, *neighbours])
                if trial not in metrics
            ]
            metrics.update(zip(pending, self.measure(pending)))
            best = max(
                [weights, *neighbours],
                key=lambda trial: round(metrics[trial].mrr_all, 12),
            )
            if metrics[best].mrr_all <= metrics[weights].mrr_all + _MIN_GAIN:
                return weights, metrics[initial_weights], metrics[weights]
            weights = best

    def _is_listed(self, shares_column: str) -> Column:
        conditions = [
            f"weights[{i}] > 0 AND {shares_column}[{i}] IS NOT NULL"
            for i in range(len(self.files))
        ]
        return expr(" OR ".join(conditions) or "false")

    def _score(self, shares_column: str) -> Column:
        terms = [
            f"weights[{i}] * coalesce({shares_column}[{i}], 0)"
            for i in range(len(self.files))
        ]
        return nine_decimals(expr(" + ".join(terms) or "0"))
