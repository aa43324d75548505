"""Column expressions for locating spans in text, using only built-in SQL functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    exists,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sessionrank.functions.frames import literal


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an array. Each pass doubles the stride, avoiding quadratic cost on long arrays."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def accumulate(values: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(passes, values, scan_step)

    return let(numbers, accumulate)


def regex_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``start``, ``end`` and ``match`` for each leftmost non-overlapping match that satisfies ``predicate``.

    Offsets are zero-based code point positions, and are only computed for texts with at least one such match.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"), end.alias("end"), match.alias("match")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = F.filter(
            zip_with(matches, ends, build_span), lambda span: predicate(span["match"])
        )
        return when(exists(matches, lambda match: predicate(match)), spans).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def create_literal_table(
    spark: SparkSession, rows: Sequence[dict], fields: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as literals."""
    return spark.range(0, 1, 1, 1).select(
        inline(literal(list(rows), f"array<struct<{fields}>>"))
    )
