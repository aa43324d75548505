"""Skew-aware window functions.

A standard window sorts each group in a single task. These functions split skewed groups into chunks, apply
the window to each chunk, and carry a summary of the preceding chunks forward.

Detecting hot keys requires an extra pass. ``sized_by`` can supply a cheaper DataFrame for that pass, whose
groups must be at least as large; otherwise a large computed input is materialized to avoid recomputation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    isnotnull,
    last,
    lit,
    max_by,
    reverse,
    sort_array,
    struct,
    when,
)

from sessionrank.operators.skew import (
    CHUNK,
    SkewSplit,
    Order,
    Rows,
    Step,
    assign_chunks,
    split_by_hot_keys,
    find_hot_keys,
    lookup,
    materialize_if_large,
    split_groups,
    estimate_explode_partitions,
)

# An (aggregate function, input column) pair. The function must be able to merge its partial results, like sum or max.
Aggregate = tuple[Callable[[Column | str], Column], Column]


def _measure_and_split(
    rows: Rows,
    keys: Sequence[str],
    order_by: Order,
    prepare: Step | None,
    sized_by: DataFrame | None,
    weight: Column | None = None,
) -> SkewSplit:
    if sized_by is None:
        rows = sized_by = materialize_if_large(rows)
    return split_groups(
        rows,
        keys,
        order_by,
        find_hot_keys(sized_by, keys, weight),
        prepare,
        estimate_explode_partitions(sized_by, weight),
    )


def group_rank(
    rows: Rows,
    keys: Sequence[str],
    order_by: Order,
    output_col: str = "rank",
    *,
    prepare: Step | None = None,
    weight: Column | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``.

    ``prepare`` is applied to the groups first; ``weight`` is the number of rows it produces per input row.
    """

    def row_number_over(*partition_cols: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )

    regular, skewed = _measure_and_split(
        rows, keys, order_by, prepare, sized_by, weight
    )
    ranked = regular.withColumn(output_col, row_number_over(*keys))
    if skewed is None:
        return ranked
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(CHUNK))
    chunk_sizes = skewed.groupBy(*keys, CHUNK).count()
    offsets = chunk_sizes.select(
        *keys, CHUNK, (running_count - col("count")).alias("_offset")
    )
    skewed = lookup(skewed, offsets, [*keys, CHUNK])
    skewed = skewed.withColumn(
        output_col, (row_number_over(*keys, CHUNK) + col("_offset")).cast("int")
    )
    return ranked.unionByName(skewed.drop(CHUNK, "_offset"))


def with_prior_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Order, **sources: str
) -> DataFrame:
    """Add running totals over the preceding rows of each group, or 0 if there are none.

    ``sources`` maps each output column name to the column to sum.
    """

    def sum_prior(
        source: str, partition_cols: Sequence[str], sort_cols: Order
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(source).over(window), lit(0))

    regular, skewed = _measure_and_split(rows, keys, order_by, None, None)
    with_totals = regular.withColumns(
        {name: sum_prior(source, keys, order_by) for name, source in sources.items()}
    )
    if skewed is None:
        return with_totals
    chunk_totals = skewed.groupBy(*keys, CHUNK).agg(
        *[F.sum(source).alias(name) for name, source in sources.items()]
    )
    offsets = chunk_totals.select(
        *keys, CHUNK, *[sum_prior(name, keys, [CHUNK]).alias(name) for name in sources]
    )
    totals = {
        name: col(name) + sum_prior(source, [*keys, CHUNK], order_by)
        for name, source in sources.items()
    }
    return with_totals.unionByName(
        lookup(skewed, offsets, [*keys, CHUNK]).withColumns(totals).drop(CHUNK)
    )


def with_prior_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    prepare: Step | None = None,
    weight: Column | None = None,
    sized_by: DataFrame | None = None,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add aggregates over rows in the same group with a strictly earlier integer ``time``; null if there are none.

    Skewed groups are pre-aggregated to one row per ``time`` value, so any number of ties is supported. ``prepare``
    produces ``weight`` rows per input row, and runs after the shuffle on the ``keys`` already present in the input.
    """

    def build_prior_window(partition_cols: Sequence[str], sort_col: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    def merge_aggs(window: WindowSpec | None = None) -> list[Column]:
        exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
        return [
            (expr if window is None else expr.over(window)).alias(name)
            for name, expr in exprs.items()
        ]

    if sized_by is None:
        rows = sized_by = materialize_if_large(rows)
    input_keys = [key for key in keys if key in rows.columns]
    regular, skewed = split_by_hot_keys(
        rows,
        input_keys,
        find_hot_keys(sized_by, input_keys, weight),
        estimate_explode_partitions(sized_by, weight),
    )
    if prepare:
        regular = prepare(regular)
        skewed = None if skewed is None else materialize_if_large(prepare(skewed))
    agg_exprs = {
        name: agg_func(value) for name, (agg_func, value) in aggregates.items()
    }
    with_aggs = regular.withColumns(
        {
            name: expr.over(build_prior_window(keys, time))
            for name, expr in agg_exprs.items()
        }
    )
    if skewed is None:
        return with_aggs
    time_aggs = skewed.groupBy(*keys, time).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    time_aggs = assign_chunks(time_aggs, keys, [time])
    carryover = (
        time_aggs.groupBy(*keys, CHUNK)
        .agg(*merge_aggs())
        .select(*keys, CHUNK, *merge_aggs(build_prior_window(keys, CHUNK)))
    )
    # Carryover rows have a null time, so they sort first within their chunk.
    chunk_window = (
        Window.partitionBy(*keys, CHUNK)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = time_aggs.unionByName(carryover, allowMissingColumns=True).select(
        *keys, time, *merge_aggs(chunk_window)
    )
    return with_aggs.unionByName(lookup(skewed, prior_aggs, [*keys, time]))


def with_lagged_values(
    rows: Rows,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    max_lag: int,
    output_col: str = "history",
    *,
    prepare: Step | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add an array of ``value`` from up to ``max_lag`` preceding rows, most recent first, with nulls removed."""

    def build_lag_array(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return array_compact(
            array(*[F.lag(value, lag).over(window) for lag in range(1, max_lag + 1)])
        )

    regular, skewed = _measure_and_split(rows, keys, order_by, prepare, sized_by)
    lagged = regular.withColumn(output_col, build_lag_array(*keys))
    if skewed is None:
        return lagged
    chunk_tails = collect_last_values(
        skewed, [*keys, CHUNK], order_by, value, max_lag, "_tail"
    )
    prior_chunks_window = (
        Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(-max_lag, -1)
    )
    carryover = reverse(flatten(collect_list("_tail").over(prior_chunks_window)))
    skewed = lookup(
        skewed,
        chunk_tails.select(*keys, CHUNK, carryover.alias("_earlier")),
        [*keys, CHUNK],
    )
    skewed = skewed.withColumn(
        output_col,
        F.slice(concat(build_lag_array(*keys, CHUNK), "_earlier"), 1, max_lag),
    )
    return lagged.unionByName(skewed.drop(CHUNK, "_earlier"))


def with_last_non_null(
    rows: Rows,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
    *,
    prepare: Step | None = None,
    weight: Column | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the last non-null ``input_col`` value from the group's preceding rows, with unbounded lookback."""

    def get_last_non_null(
        source: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(source, ignorenulls=True).over(window)

    regular, skewed = _measure_and_split(
        rows, keys, order_by, prepare, sized_by, weight
    )
    filled = regular.withColumn(
        output_col, get_last_non_null(input_col, keys, order_by)
    )
    if skewed is None:
        return filled
    sort_key = when(isnotnull(input_col), struct(*order_by))
    chunk_tails = skewed.groupBy(*keys, CHUNK).agg(
        max_by(input_col, sort_key).alias("_tail")
    )
    skewed = lookup(
        skewed,
        chunk_tails.select(
            *keys, CHUNK, get_last_non_null("_tail", keys, [CHUNK]).alias("_earlier")
        ),
        [*keys, CHUNK],
    )
    skewed = skewed.withColumn(
        output_col,
        coalesce(get_last_non_null(input_col, [*keys, CHUNK], order_by), "_earlier"),
    )
    return filled.unionByName(skewed.drop(CHUNK, "_earlier"))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based row number.

    Spark applies the limit in each map task before the shuffle (``WindowGroupLimit``), so a skewed
    group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(output_col, row_number).where(col(output_col) <= n)


def collect_ordered_list(value: Column, *order_by: Column | str) -> Column:
    """Aggregate a group's values into an array in ascending ``order_by`` order. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def collect_last_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    n: int,
    output_col: str,
) -> DataFrame:
    """Return one row per group with an array of ``value`` from its last ``n`` rows, earliest first."""
    latest = top_n_per_group(
        rows, keys, [desc(column) for column in order_by], n, "_recency"
    )
    return latest.groupBy(*keys).agg(
        collect_ordered_list(value, -col("_recency")).alias(output_col)
    )
