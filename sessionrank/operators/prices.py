"""Impression price statistics: per-item means, quantile edges and binning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    expr,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from sessionrank.config import PRICE_SPLITS
from sessionrank.functions.events import is_clickout
from sessionrank.functions.numbers import nine_decimals
from sessionrank.operators.candidates import explode_prices
from sessionrank.operators.ordering import exact_quantiles
from sessionrank.operators.skew import repartition_if_small
from sessionrank.sources.scratch import materialize

_MEDIAN = Fraction(1, 2)

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 4_000


def edge_fractions(n_splits: int = PRICE_SPLITS) -> list[Fraction]:
    """Return the quantile levels of the bin edges: ``n_splits`` evenly spaced from 0 to 1, plus the median."""
    if n_splits < 2:
        raise ValueError("n_splits must be at least 2")
    return sorted({_MEDIAN, *(Fraction(i, n_splits - 1) for i in range(n_splits))})


def priced_impressions(log: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Return one row per impression with a valid price, including the ``keep`` columns of its clickout."""
    clickouts = repartition_if_small(
        log.where(is_clickout()).select(*keep, "impressions", "prices")
    )
    return explode_prices(clickouts).dropna(subset=["price"])


def mean_item_price(impressions: DataFrame) -> DataFrame:
    """Compute the impression count and mean, min and max price per item. Supports batch and streaming input."""
    return impressions.groupBy("item_id").agg(
        F.count("*").alias("impression_count"),
        avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def histogram(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value`` of a column with its ``count``."""
    return df.groupBy(col(column).alias("value")).count()


def estimated_edges(column: str, n_splits: int = PRICE_SPLITS) -> Column:
    """Build an aggregate expression for approximate bin edges from a mergeable sketch, with exact min and max."""
    inner_levels = [float(fraction) for fraction in edge_fractions(n_splits)[1:-1]]
    inner_edges = percentile_approx(column, inner_levels, _SKETCH_ACCURACY)
    return concat(array(F.min(column)), inner_edges, array(F.max(column)))


def price_bin(column: str, edges: Sequence[float], rounded: bool = True) -> Column:
    """Count the edges strictly below a price, rounding to nine decimals by default. A zero price gives null."""
    maybe_round = nine_decimals if rounded else (lambda value: value)
    price = maybe_round(col(column))
    bin_index = sum(
        ((maybe_round(lit(edge)) < price).cast("int") for edge in edges), lit(0)
    )
    return when(col(column) != 0, bin_index)


def bin_item_prices(
    log: DataFrame, n_splits: int = PRICE_SPLITS, estimate: bool = False
) -> DataFrame:
    """Compute each item's mean price and its quantile bin across items, using exact or approximate edges."""
    means = mean_item_price(priced_impressions(log))
    means = materialize(means.select("item_id", "impression_count", "mean_price"))
    if estimate:
        edges = means.agg(estimated_edges("mean_price", n_splits)).first()[0] or []
    else:
        edges = exact_quantiles(
            histogram(means, "mean_price"), edge_fractions(n_splits)
        )
    return means.withColumn(
        "price_bin", price_bin("mean_price", edges, rounded=not estimate)
    )


def bin_impression_prices(
    impressions: DataFrame, n_splits: int = PRICE_SPLITS
) -> DataFrame:
    """Add ``price_bin`` to the output of ``priced_impressions``, using quantiles over all of its rows."""
    edges = exact_quantiles(histogram(impressions, "price"), edge_fractions(n_splits))
    return impressions.withColumn("price_bin", price_bin("price", edges))


def click_rates(log: DataFrame, n_splits: int = PRICE_SPLITS) -> DataFrame:
    """Compute impressions, clicks and click-through rate by position and price bin in one scan of the log.

    Masked clickouts and zero prices contribute to the bin edges but are excluded from the counts.
    """
    clicked = (col("item_id") == col("reference")).alias("clicked")
    counts = materialize(
        priced_impressions(log, ["reference"])
        .groupBy("position", "price", clicked)
        .count()
    )
    price_histogram = counts.groupBy(col("price").alias("value")).agg(
        F.sum("count").alias("count")
    )
    edges = exact_quantiles(price_histogram, edge_fractions(n_splits))
    return (
        counts.where("price != 0 AND clicked IS NOT NULL")
        .groupBy("position", price_bin("price", edges).alias("price_bin"))
        .agg(
            F.sum("count").alias("impression_count"),
            expr("sum(if(clicked, count, 0))").alias("click_count"),
        )
        .withColumn("click_rate", col("click_count") / col("impression_count"))
    )


def price_summary(
    df: DataFrame, column: str, n_splits: int = PRICE_SPLITS
) -> DataFrame:
    """Return a column's count, mean, sample standard deviation and exact quantiles as ``statistic``/``value`` rows."""
    value_counts = materialize(histogram(df, column))
    n_intervals = n_splits - 1
    levels = {"min": Fraction(0), "median": _MEDIAN, "max": Fraction(1)}
    levels |= {f"q{i}": Fraction(i, n_intervals) for i in range(1, n_intervals)}
    quantiles = dict(zip(levels, exact_quantiles(value_counts, list(levels.values()))))

    # Compute moments about the median to avoid catastrophic cancellation in the variance.
    median = quantiles.get("median", 0.0)
    offset = col("value") - median
    weight = col("count")
    count = F.sum(weight)
    sum_offsets = F.sum(weight * offset)
    sum_squares = F.sum(weight * offset * offset)
    statistics = {
        "count": coalesce(count, lit(0)),
        "mean": median + sum_offsets / count,
        "stddev": sqrt(
            try_divide(sum_squares - sum_offsets * sum_offsets / count, count - 1)
        ),
        **{name: lit(quantiles.get(name)) for name in levels},
    }
    summary = value_counts.agg(
        *[value.cast("double").alias(name) for name, value in statistics.items()]
    )
    return summary.unpivot([], list(statistics), "statistic", "value")
