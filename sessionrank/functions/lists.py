"""Helpers for pipe-delimited lists in the log and catalogue, and space-delimited lists in prediction files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    sort_array,
    split,
)


def array_or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def split_pipe(text: Column | str) -> Column:
    """Split a pipe-delimited string, keeping empty elements so that indices match display positions."""
    return split(text, r"\|")


def split_pipe_non_empty(text: Column | str) -> Column:
    """Split a pipe-delimited string into its non-empty elements, in order. Null returns an empty array."""
    return array_or_empty(array_remove(split_pipe(text), ""))


def split_pipe_distinct(text: Column | str) -> Column:
    """Split a pipe-delimited string into its distinct non-empty elements, sorted by code point."""
    return sort_array(array_distinct(split_pipe_non_empty(text)))


def split_on_spaces(text: Column | str) -> Column:
    """Split a string on one or more spaces. Null returns an empty array."""
    return array_or_empty(array_remove(split(text, " "), ""))


def join_with_spaces(values: Column) -> Column:
    """Join an array of any element type into a space-delimited string."""
    return array_join(values.cast("array<string>"), " ")
