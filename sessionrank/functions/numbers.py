"""Numerically stable arithmetic for results that must not depend on floating-point error or row order."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    concat_ws,
    expr,
    least,
    lit,
    rint,
    signum,
    sort_array,
    struct,
    when,
)

# A floating-point sum below this fraction of its terms' magnitude has lost too much precision to be reliable.
_CANCELLATION_THRESHOLD = 1e-3


def exact(fraction: float) -> Fraction:
    """Convert a float to a ``Fraction`` via its decimal representation, so that 5% of 70 is exactly 3.5."""
    return Fraction(str(fraction))


def nine_decimals(value: Column) -> Column:
    """Return a sort key that compares values rounded to nine decimal places."""
    return rint(value * 1e9)


def stable_sum(value: Column) -> Column:
    """Compute a sum that is deterministic regardless of row order and partitioning.

    Each term is split at fixed bit positions, and the parts in each bit range are summed without rounding
    (Demmel and Nguyen, "Fast Reproducible Floating-Point Summation", 2013). Small terms are therefore
    preserved when very large terms cancel.
    """
    rounded = [
        rint(value / 2.0**exponent) * 2.0**exponent for exponent in (20, -20, -60)
    ]
    residuals = [
        finer - coarser for coarser, finer in zip(rounded, [*rounded[1:], value])
    ]
    return sum(map(F.sum, residuals), F.sum(rounded[0]))


def has_catastrophic_cancellation(total: Column, magnitude: Column) -> Column:
    """Check whether cancellation among terms of about ``magnitude`` requires recomputing ``total`` exactly."""
    return F.abs(total) < magnitude * _CANCELLATION_THRESHOLD


def decimal_digits(numbers_col: str) -> Column:
    """Decompose an array of decimal strings into signed digits, each a ``struct<place, digit>``.

    Each struct represents ``digit * 10 ** place``. Digits with the same place can be summed as integers, within
    a row or in a grouped aggregation, which keeps totals exact at any scale.
    """
    return expr(f"""
        flatten(transform({numbers_col}, number -> transform(
            regexp_extract_all(regexp_extract(number, '[0-9.]+', 0), '[0-9]', 0),
            (digit, offset) -> named_struct(
                'place', coalesce(try_cast(regexp_extract(number, '[eE](.+)') AS INT), 0L)
                    + length(regexp_extract(number, '^[+-]?([0-9]*)')) - offset - 1,
                'digit', if(startswith(number, '-'), -1, 1) * cast(digit AS BIGINT)))))
    """)


def leading_exponent(numbers_col: str) -> Column:
    """Return the base-10 exponent of the highest non-zero digit in an array of decimal strings; null if all are 0."""
    return array_max(
        F.filter(decimal_digits(numbers_col), lambda term: term["digit"] != 0)
    )["place"]


def shift_decimal_point(numbers_col: str, exponent_col: str) -> Column:
    """Divide each decimal string in an array by ten to the power of ``exponent_col``."""
    return expr(f"""
        transform({numbers_col}, number -> concat(regexp_extract(number, '^[^eE]*', 0), 'e',
            coalesce(try_cast(regexp_extract(number, '[eE](.+)') AS INT), 0L) - {exponent_col}))
    """)


def _add_digits(digits: Column, finish: Callable[[Column], Column]) -> Column:
    """Sum ``decimal_digits`` into an integer ``value`` and a base-10 exponent ``place``, then apply ``finish``.

    Digits are accumulated from most to least significant. The accumulator remains an exact integer while later
    digits could still cancel it, and stops growing once they are negligible.
    """

    def accumulate(acc: Column, term: Column) -> Column:
        exponent_diff = least(acc["place"] - term["place"], lit(100))
        shifted = acc["value"] * F.pow(10.0, exponent_diff)
        updated = struct(
            (shifted + term["digit"]).alias("value"), term["place"].alias("place")
        )
        return when(F.abs(shifted) > 1e36, acc).otherwise(updated)

    initial_value = expr("named_struct('value', 0D, 'place', 0L)")
    return aggregate(sort_array(digits, asc=False), initial_value, accumulate, finish)


def sum_decimal_digits(digits: Column) -> Column:
    """Return the sum of ``decimal_digits`` as a double, without losing precision to cancellation."""

    def to_double(total: Column) -> Column:
        return concat_ws(
            "e", total["value"].cast("decimal(38,0)"), total["place"]
        ).cast("double")

    return _add_digits(digits, to_double)


def sign_of_digit_sum(digits: Column) -> Column:
    """Return the sign of the sum of ``decimal_digits``, even if the sum would underflow a double."""
    return _add_digits(digits, lambda total: signum(total["value"]))
