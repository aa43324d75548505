"""Encode the item catalogue as property sets, property indices and multi-hot flags."""

import math
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    reverse,
    rpad,
    sort_array,
    substring,
    transform,
    try_element_at,
)

from sessionrank.functions.frames import evaluate_once, literal, create_local_dataframe
from sessionrank.functions.lists import split_pipe_non_empty, split_pipe_distinct
from sessionrank.operators.ordering import number_rows
from sessionrank.operators.skew import (
    lookup,
    repartition_if_small,
    estimate_input_bytes,
)
from sessionrank.sources.scratch import materialize
from sessionrank.sources.workspace import Workspace

_VOCABULARY = "property_vocabulary"
_VOCABULARY_TABLE = "property_codes"
_MAX_INLINE_PROPERTIES = 10_000
_MIN_BYTES_TO_MATERIALIZE = 2**20


class Vocabulary(NamedTuple):
    """A mapping from property names to zero-based codes.

    Attributes:
        table: Each ``property`` with its ``code``.
        size: The number of properties.
        names: The property names in code order, if there are few enough to inline in a query plan.
    """

    table: DataFrame
    size: int
    names: Sequence[str] | None = None

    @classmethod
    def of(cls, spark: SparkSession, names: Sequence[str]) -> "Vocabulary":
        rows = [(name, code) for code, name in enumerate(names)]
        return cls(
            create_local_dataframe(spark, rows, "property string, code int"),
            len(names),
            names,
        )

    @classmethod
    def fit(
        cls, items: DataFrame, max_listed: int = _MAX_INLINE_PROPERTIES
    ) -> "Vocabulary":
        """Index the catalogue's distinct properties in code point order."""
        names = items.select(
            explode(split_pipe_non_empty("properties")).alias("property")
        ).distinct()
        head = names.take(max_listed + 1)
        if len(head) <= max_listed:
            return cls.of(items.sparkSession, sorted(row.property for row in head))
        indexed, size = number_rows(names, ["property"], "code")
        return cls(indexed.withColumn("code", (col("code") - 1).cast("int")), size)

    @classmethod
    def load(cls, workspace: Workspace) -> "Vocabulary | None":
        """Load the workspace's vocabulary, or return ``None`` if it does not exist."""
        metadata = workspace.load_document(_VOCABULARY)
        if metadata is None:
            return None
        if metadata["names"] is None:
            return cls(workspace.load(_VOCABULARY_TABLE), metadata["size"])
        return cls.of(workspace.spark, metadata["names"])

    @classmethod
    def staged(cls, workspace: Workspace, items: DataFrame) -> "Vocabulary":
        """Load the workspace's vocabulary, or fit and save one if it does not exist."""
        return cls.load(workspace) or cls.fit(items).save(workspace)

    def save(self, workspace: Workspace) -> "Vocabulary":
        if self.names is None:
            workspace.save(_VOCABULARY_TABLE, self.table)
        workspace.save_document(_VOCABULARY, {"size": self.size, "names": self.names})
        return self


class Catalogue(NamedTuple):
    """Encoded items, ready to be joined to a log: a string ``item_id`` and its ``property_indices``."""

    items: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def encode(
        cls, items: DataFrame, vocabulary: Vocabulary | None = None
    ) -> "Catalogue":
        """Encode items with ``vocabulary``, fitting one on the items if none is given."""
        vocabulary = vocabulary or Vocabulary.fit(items)
        should_materialize = estimate_input_bytes(items) > _MIN_BYTES_TO_MATERIALIZE
        encoded = multi_hot(
            repartition_if_small(items) if should_materialize else items, vocabulary
        )
        encoded = encoded.selectExpr("cast(item_id AS STRING)", "property_indices")
        return cls(materialize(encoded) if should_materialize else encoded, vocabulary)

    @classmethod
    def staged(cls, workspace: Workspace, items: DataFrame) -> "Catalogue":
        """Encode items with the vocabulary saved alongside the workspace's models."""
        return cls.encode(items, Vocabulary.staged(workspace, items))

    @classmethod
    def from_wide(cls, wide_df: DataFrame) -> "Catalogue":
        """Build a catalogue from the output of ``to_wide``. Column order determines the property indices."""
        indices_expr = (
            "array_compact(transform(flags, (flag, code) -> if(flag = 1, code, NULL)))"
        )
        encoded = flag_arrays(wide_df).selectExpr(
            "cast(item_id AS STRING)", f"{indices_expr} AS property_indices"
        )
        return cls(
            materialize(encoded),
            Vocabulary.of(wide_df.sparkSession, wide_df.columns[1:]),
        )


def item_properties(items: DataFrame) -> DataFrame:
    """Return each item's ID, cast to string to match the logs, and its distinct properties in code point order."""
    return items.select(
        col("item_id").cast("string"),
        split_pipe_distinct("properties").alias("properties"),
    )


def attach_item_features(
    df: DataFrame,
    features: DataFrame,
    on: str,
    how: str = "left",
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Join ``features``, keyed by a string ``item_id``, to ``df`` using ``on`` as the join key."""
    return join(df, features.withColumnRenamed("item_id", on), on, how)


def _lookup_code(name: Column, names: Sequence[str]) -> Column:
    """Look up the index of ``name``. Spark map lookups are linear, so ``names`` is hash-bucketed into small maps."""
    buckets: list[dict[str, int]] = [{} for _ in range(len(names) + 1)]
    for code, property_name in enumerate(names):
        buckets[zlib.crc32(property_name.encode()) % len(buckets)][property_name] = code
    bucket = get(
        literal(buckets, "array<map<string,int>>"),
        (crc32(name) % len(buckets)).cast("int"),
    )
    return try_element_at(bucket, name)


def multi_hot(items: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add sorted ``property_indices`` and ``unseen_count``, the number of out-of-vocabulary properties."""
    properties = array_distinct(split_pipe_non_empty("properties"))
    if vocabulary.names is None:
        entries = lookup(
            items.withColumn("property", explode_outer(properties)),
            vocabulary.table,
            "property",
        )
        encoded = entries.groupBy(*items.columns).agg(
            sort_array(collect_list("code")).alias("property_indices")
        )
    else:
        codes = transform(properties, lambda name: _lookup_code(name, vocabulary.names))
        encoded = items.withColumn("property_indices", sort_array(array_compact(codes)))
    return encoded.withColumn(
        "unseen_count", F.size(properties) - F.size("property_indices")
    )


def word_count(size: int) -> int:
    """Return the number of 64-bit words needed for a bitset of ``size`` properties."""
    return max(1, math.ceil(size / 64))


def property_bits(size: int) -> Column:
    """Pack ``property_indices`` into a bitset of 64-bit words, least significant bit first."""
    return expr(f"""
        transform(sequence(0, {word_count(size) - 1}), word -> aggregate(property_indices, 0L,
            (bits, code) -> if(shiftright(code, 6) = word, bits | shiftleft(1L, code), bits)))
    """)


def item_sets(catalogue: Catalogue) -> DataFrame:
    """Return the items with their property bitset (``bits``) and property count (``size``)."""
    bits = property_bits(catalogue.vocabulary.size)
    return repartition_if_small(catalogue.items).withColumns(
        {"bits": bits, "size": F.size("property_indices")}
    )


def bits_or_zeros(size: int) -> Column:
    """Return the ``bits`` joined from ``item_sets``, or all zeros for items missing from the catalogue."""
    return coalesce("bits", array_repeat(lit(0).cast("bigint"), word_count(size)))


def sum_property_weights(catalogue: Catalogue, weights: Sequence[float]) -> DataFrame:
    """Sum the ``weights`` of each item's properties into ``item_term``."""
    weight_array = literal(list(weights), "array<double>")
    term = aggregate(
        "property_indices", lit(0.0), lambda acc, code: acc + get(weight_array, code)
    )
    return catalogue.items.select("item_id", term.alias("item_term"))


def property_bitstring(size: int) -> Column:
    """Encode ``property_indices`` as one character per property: ``1`` if the item has it, else ``0``."""
    words = transform(
        property_bits(size), lambda bits: rpad(reverse(F.bin(bits)), 64, "0")
    )
    return substring(array_join(words, ""), 1, size)


def to_wide(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    keys: Sequence[str] = ("item_id",),
    prefix: str = "",
) -> DataFrame:
    """Select ``keys`` and expand ``property_indices`` into one 0/1 column per property, named ``prefix + name``."""
    if vocabulary.names is None:
        raise ValueError(f"{vocabulary.size} properties are too many to use as columns")
    packed = evaluate_once(encoded, bits=property_bits(vocabulary.size))
    flags = [
        f"coalesce(getbit(bits[{code // 64}], {code % 64}), 0)"
        for code in range(vocabulary.size)
    ]
    return packed.selectExpr(*keys, *flags).toDF(
        *keys, *[prefix + name for name in vocabulary.names]
    )


def flag_arrays(wide_df: DataFrame) -> DataFrame:
    """Convert a wide catalogue to ``item_id`` and a ``flags`` array, reading columns by position."""
    columns = [f"flag_{code}" for code in range(len(wide_df.columns) - 1)]
    flags_expr = f"cast(array({', '.join(columns)}) AS ARRAY<INT>) AS flags"
    return wide_df.toDF("item_id", *columns).selectExpr("item_id", flags_expr)
