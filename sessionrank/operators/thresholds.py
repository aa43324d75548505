"""Tune the confidence threshold above which a scorer's ranking replaces the displayed order.

Mean reciprocal rank (MRR) changes only at thresholds where a pool stops passing. A single cumulative sum
over those breakpoints therefore evaluates every possible threshold, regardless of the scale of the scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from sessionrank.functions.frames import create_local_dataframe
from sessionrank.functions.lists import split_pipe_non_empty
from sessionrank.functions.numbers import nine_decimals
from sessionrank.operators.evaluation import total
from sessionrank.operators.skew import lookup
from sessionrank.operators.windows import with_prior_totals
from sessionrank.schemas import EVENT_KEY, POOL_KEY
from sessionrank.sources.scratch import materialize

# Maps each rule to the pool statistic it uses as the confidence score.
RULES = {"by_max": "best_score", "by_mass": "total_score"}

_RULE_KEY = ["file_name", "rule"]
_STEPS_PER_UNIT = 1000
# At or above this value, the gap between adjacent doubles exceeds one threshold step.
_STEP_PRECISION_LIMIT = 2.0**43
_MRR_TOLERANCE = 1e-9


def _first_failed_threshold(confidence: Column) -> Column:
    """Return the smallest non-negative multiple of 0.001 that is >= ``confidence``, compared at nine decimals."""
    steps = nine_decimals(greatest(confidence, lit(0.0))) / (1e9 / _STEPS_PER_UNIT)
    return when(
        confidence < _STEP_PRECISION_LIMIT, ceil(steps) / _STEPS_PER_UNIT
    ).otherwise(confidence)


def _explode_rules(pools: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per pool and ``rule``, with its ``fails_at`` threshold and ``passes_at_start`` flag."""
    rule_structs = [
        struct(
            lit(rule).alias("rule"),
            _first_failed_threshold(col(confidence_col)).alias("fails_at"),
            col(rule).alias("passes_at_start"),
        )
        for rule, confidence_col in RULES.items()
    ]
    return pools.select(*keep_cols, inline(array(*rule_structs)))


def find_best_thresholds(
    pools: DataFrame, values: DataFrame, queries: DataFrame, files: Sequence[str]
) -> DataFrame:
    """Return the lowest ``threshold`` that maximises MRR for each file and rule, with the count of passing queries.

    MRR is computed over all ``queries``: those that pass use the file's ranking, and the rest fall back to
    the displayed order. ``start_mrr`` is the MRR at the initial thresholds used to compute the pools' flags,
    and ``tuned_mrr`` is the MRR at the selected threshold. Both are 0 if there are no queries.

    Args:
        pools: Output of ``summarise_pools`` for the files.
        values: Output of ``query_values`` for the files.
        queries: The event key, non-null ``target`` and ``impressions`` of each query.
        files: File names to report on, including any that have no pools.
    """
    baseline_rr = try_divide(
        lit(1), array_position(split_pipe_non_empty("impressions"), col("target"))
    )
    queries = materialize(
        queries.select(*EVENT_KEY, coalesce(baseline_rr, lit(0.0)).alias("displayed"))
    )
    query_count, baseline_rr_sum = queries.agg(count("*"), total("displayed")).first()

    def compute_mrr(gain: Column) -> Column:
        return (gain + baseline_rr_sum) / max(query_count, 1)

    gains = lookup(values, queries, EVENT_KEY, "inner").selectExpr(
        *POOL_KEY, "value - displayed AS gain"
    )
    rule_gains = _explode_rules(
        lookup(pools, gains, POOL_KEY, "inner"), "file_name", "gain"
    )
    zero_rows = [(name, rule, 0.0) for name in files for rule in RULES]
    zero_thresholds = create_local_dataframe(
        pools.sparkSession, zero_rows, "file_name string, rule string, fails_at double"
    )
    breakpoints = materialize(
        rule_gains.unionByName(zero_thresholds, allowMissingColumns=True)
        .groupBy(*_RULE_KEY, col("fails_at").alias("threshold"))
        .agg(
            count("gain").alias("failing"),
            total("gain").alias("gain"),
            total(when(col("passes_at_start"), col("gain"))).alias("start_gain"),
        )
    )
    curve = with_prior_totals(
        breakpoints,
        _RULE_KEY,
        [desc("threshold")],
        passed_count="failing",
        passed_gain="gain",
    )
    curve = materialize(curve.withColumn("tuned_mrr", compute_mrr(col("passed_gain"))))
    mrr_stats = curve.groupBy(*_RULE_KEY).agg(
        F.max("tuned_mrr").alias("peak"),
        compute_mrr(F.sum("start_gain")).alias("start_mrr"),
    )
    optimal = lookup(curve, mrr_stats, _RULE_KEY).where(
        col("tuned_mrr") >= col("peak") - _MRR_TOLERANCE
    )
    min_threshold = F.min(struct("threshold", "passed_count", "start_mrr", "tuned_mrr"))
    return (
        optimal.groupBy(*_RULE_KEY)
        .agg(min_threshold.alias("choice"))
        .select(*_RULE_KEY, "choice.*")
    )


def passing_pools(pools: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each pool key and ``rule`` for which the pool's confidence exceeds its file's threshold."""
    joined = lookup(
        _explode_rules(pools, *POOL_KEY),
        thresholds.select(*_RULE_KEY, "threshold"),
        _RULE_KEY,
        "inner",
    )
    return joined.where("fails_at > threshold").select(*POOL_KEY, "rule")
