"""Rule-based quality filtering with a statistical guarantee on the false rejection rate.

Labelled documents are split by id hash into a proposal set and a holdout set. The proposal set yields an
ordered list of cutoffs, each of which makes the filter stricter. The holdout set determines how many of them
to apply in each stratum. Each prefix of the list is certified by an exact binomial test on its cumulative
false rejections. Prefixes are tested in order until one fails (fixed-sequence testing), and the significance
level is split equally across strata (Bonferroni correction), so all certificates hold simultaneously.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from sessionrank.functions.frames import collect_at_most, create_local_dataframe
from sessionrank.llm.labels import mean_quality_by_document
from sessionrank.llm.text_statistics import SIGNALS, compute_text_statistics
from sessionrank.llm.texts import text_or_empty
from sessionrank.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Candidate cutoffs lie on a fixed geometric grid, about 4% apart.
_GRID_START = 2.0**-10
_GRID_STEPS_PER_DOUBLING = 16
_GRID_SIZE = 400
# Cost of a false rejection relative to a false acceptance, lowered in turn to propose stricter cutoffs.
_FALSE_REJECTION_COSTS = (100, 10, 1)


@dataclass(frozen=True)
class RiskConfig:
    """Risk control settings for cutoff calibration.

    Attributes:
        max_false_rejection: Maximum false rejection rate per stratum, measured over the good documents
            that pass the base rules.
        error_level: Family-wise error rate, i.e. the probability that the bound is violated in any stratum.
        proposal_share: Fraction of labels used to propose cutoffs; the rest form the holdout set.
        max_strata: Maximum number of labelled strata. Exceeding it is an error, since each is tested separately.
    """

    max_false_rejection: float = 0.05
    error_level: float = 0.05
    proposal_share: float = 0.25
    max_strata: int = 10_000


class Cutoff(NamedTuple):
    """Threshold rule that rejects signal values above a grid point, or at or below it if ``above`` is false."""

    signal: str
    above: bool
    grid_point: int

    def __str__(self) -> str:
        threshold = _GRID_START * 2 ** (self.grid_point / _GRID_STEPS_PER_DOUBLING)
        return f"{self.signal} {'>' if self.above else '<='} {threshold:.4g}"

    def rejects(self) -> Column:
        return (_grid_point(self.signal) > self.grid_point) == lit(self.above)


class Certificate(NamedTuple):
    """Number of cutoffs to apply in a stratum (``rungs``), with the supporting holdout statistics."""

    stratum: str | None
    rungs: int
    good_documents: int
    false_rejections: int
    risk_bound: float


class QualityRules(NamedTuple):
    """Ordered cutoffs (``ladder``) and the certificates that specify how many apply in each stratum."""

    ladder: list[Cutoff]
    certificates: list[Certificate]


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the exact binomial probability ``P(X <= failures)``. Requires ``0 < rate < 1``."""
    steps = np.arange(failures)
    log_ratios = np.log((trials - steps) / (steps + 1)) + math.log(rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return min(1.0, float(np.exp(np.logaddexp.reduce(log_terms))))


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Compute the one-sided Clopper-Pearson upper confidence bound on the failure rate by bisection."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(failures, trials, mid) > alpha else (low, mid)
        )
    return high


def _grid_point(signal: str) -> Column:
    """Return the index of the first grid point at or above the document's signal value."""
    numerator, denominator = SIGNALS[signal]
    log2_expr = (
        f"log2(greatest({numerator} / greatest({denominator}, 1) / {_GRID_START}D, 1))"
    )
    return expr(
        f"int(least(ceil({log2_expr} * {_GRID_STEPS_PER_DOUBLING}), {_GRID_SIZE - 1}))"
    )


def _first_rejecting_cutoff(cutoffs: list[Cutoff]) -> Column:
    """Return the index of the first cutoff that rejects a document, or ``len(cutoffs)`` if none does."""
    return coalesce(
        *[when(cutoff.rejects(), index) for index, cutoff in enumerate(cutoffs)],
        lit(len(cutoffs)),
    )


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Materialize each row's ``doc_id``, ``stratum``, text statistics and ``base_failed`` flag."""
    doc_stats = compute_text_statistics(
        docs.select(
            "doc_id", col(stratum).cast("string").alias("stratum"), text_or_empty()
        )
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return materialize(doc_stats.withColumn("base_failed", base_failed))


def propose_cutoffs(labelled_docs: DataFrame) -> list[Cutoff]:
    """Propose cutoffs from most to least conservative, then by descending gain, using the median of tied grid points."""
    points = labelled_docs.select(
        "good", posexplode(array(*map(_grid_point, SIGNALS))).alias("signal", "point")
    )
    counts = np.zeros((len(SIGNALS), 2, _GRID_SIZE), np.int64)
    for signal, good, point, count in (
        points.groupBy("signal", "good", "point").count().collect()
    ):
        counts[signal, int(good), point] = count
    cumulative_counts = counts.cumsum(axis=2)
    rejection_counts = {
        True: cumulative_counts[:, :, -1:] - cumulative_counts,
        False: cumulative_counts,
    }
    cutoffs: list[Cutoff] = []
    for cost in _FALSE_REJECTION_COSTS:
        gains = {}
        for above, counts_by_signal in rejection_counts.items():
            for signal, (bad, good) in zip(SIGNALS, counts_by_signal):
                gain = bad - cost * good
                best_points = np.flatnonzero(gain == gain.max())
                gains[
                    Cutoff(signal, above, int(best_points[len(best_points) // 2]))
                ] = gain.max()
        new_cutoffs = [
            cutoff
            for cutoff, gain in gains.items()
            if gain > 0 and cutoff not in cutoffs
        ]
        cutoffs += sorted(new_cutoffs, key=gains.get, reverse=True)
    return cutoffs


def certify_cutoffs(
    holdout: DataFrame, cutoffs: list[Cutoff], config: RiskConfig
) -> list[Certificate]:
    """Select the certified prefix of ``cutoffs`` with the fewest errors per stratum, preferring the shortest on ties."""
    histogram = holdout.groupBy(
        "stratum", "good", _first_rejecting_cutoff(cutoffs).alias("rung")
    ).count()
    strata = histogram.groupBy("stratum").agg(
        collect_list(struct("good", "rung", "count"))
    )
    counts = defaultdict(lambda: np.zeros((2, len(cutoffs) + 2), np.int64))
    for stratum, stratum_counts in collect_at_most(
        strata, config.max_strata, "labelled strata"
    ):
        for is_good, cutoff_index, count in stratum_counts:
            counts[stratum][int(is_good), cutoff_index + 1] = count
    alpha = config.error_level / max(len(counts), 1)

    def certify_stratum(stratum: str | None) -> Certificate:
        true_rejections, false_rejections = counts[stratum].cumsum(axis=1).tolist()
        trials = false_rejections[-1]
        certified_lengths = takewhile(
            lambda n: binomial_cdf(
                false_rejections[n], trials, config.max_false_rejection
            )
            <= alpha,
            range(1, len(cutoffs) + 1),
        )
        num_cutoffs = min(
            [0, *certified_lengths],
            key=lambda n: false_rejections[n] - true_rejections[n],
        )
        risk_bound = (
            clopper_pearson_upper_bound(false_rejections[num_cutoffs], trials, alpha)
            if num_cutoffs
            else 0.0
        )
        return Certificate(
            stratum, num_cutoffs, trials, false_rejections[num_cutoffs], risk_bound
        )

    return [
        certify_stratum(stratum)
        for stratum in sorted(counts, key=lambda name: (name is not None, name))
    ]


def calibrate_rules(
    doc_stats: DataFrame, labels: DataFrame, config: RiskConfig = RiskConfig()
) -> QualityRules:
    """Calibrate cutoffs on all labelled documents that pass the base rules, deduplicated by id."""
    passing_docs = doc_stats.where("NOT base_failed").join(
        mean_quality_by_document(labels), "doc_id"
    )
    deduplicated = (
        passing_docs.groupBy("doc_id")
        .agg(F.min(struct(*passing_docs.columns)).alias("row"))
        .select("row.*")
    )
    in_proposal_set = (
        pmod(xxhash64("doc_id", lit("proposal")), lit(1000))
        < 1000 * config.proposal_share
    )
    labelled_docs = materialize(
        deduplicated.withColumns(
            {"good": col("quality") >= 0.5, "proposes": in_proposal_set}
        )
    )
    cutoffs = propose_cutoffs(labelled_docs.where("proposes"))
    return QualityRules(
        cutoffs, certify_cutoffs(labelled_docs.where("NOT proposes"), cutoffs, config)
    )


def apply_rules(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Apply the quality rules to each row returned by ``measure``. See ``check_quality`` for the output columns."""
    certificate_rows = [
        (cert.stratum, cert.rungs, cert.risk_bound) for cert in rules.certificates
    ]
    strata = create_local_dataframe(
        doc_stats.sparkSession,
        certificate_rows,
        "certified string, rungs int, risk_bound double",
    )
    joined = doc_stats.join(
        broadcast(strata), col("stratum").eqNullSafe(col("certified")), "left"
    )
    joined = joined.withColumn("rung", _first_rejecting_cutoff(rules.ladder)).fillna(
        {"rungs": 0, "risk_bound": 0.0}
    )
    rule_names = array(*[lit(str(cutoff)) for cutoff in rules.ladder]).cast(
        "array<string>"
    )
    failed_rule = when(col("base_failed"), "base").when(
        expr("rung < rungs"), get(rule_names, col("rung"))
    )
    result_cols = [failed_rule.isNull().alias("kept"), failed_rule.alias("failed_rule")]
    return joined.select(
        "doc_id", *BASE_COUNTS, "base_failed", *result_cols, "stratum", "risk_bound"
    )


def check_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    config: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Evaluate every row against the base rules and cutoffs calibrated on ``labels.quality``.

    A row fails the base rules if it has fewer than 10 words (including null and empty text) or if over 20% of
    its words are in repeated 5-grams. Null is treated as its own stratum. Strata with too few labels to
    certify a cutoff use only the base rules. Duplicate rows get identical results, other columns are not
    read, and empty input returns no rows. Texts over a megabyte are processed individually in segments,
    using a few times their size in memory.

    Returns:
        ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept``, ``failed_rule``, ``stratum`` and
        ``risk_bound``, the upper confidence bound on the false rejection rate of the stratum's cutoffs.
    """
    doc_stats = measure(docs, stratum)
    return apply_rules(doc_stats, calibrate_rules(doc_stats, labels, config))
