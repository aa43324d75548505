"""Join clickouts to values seen earlier in the same session, for sessions of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, struct, xxhash64

from sessionrank.operators.skew import lookup
from sessionrank.schemas import SESSION_ORDER
from sessionrank.sources.scratch import materialize

_TILE_ROWS = 256


def event_order_key() -> Column:
    """Return a comparable struct that orders events within a session."""
    return struct(*SESSION_ORDER)


def with_earlier_values(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per anchor and distinct combination of ``value_columns`` seen earlier in its session.

    Events are deduplicated to the first occurrence of each combination before the join, so repeated values
    add no join cost. Skewed sessions, with many combinations or many anchors, are salted into tiles that
    run in parallel. ``keys`` identify a session.
    """
    anchors = materialize(anchors)
    first_seen = materialize(
        events.groupBy(*keys, *value_columns).agg(
            F.min(event_order_key()).alias("_first")
        )
    )
    sides = {"_down": (anchors, SESSION_ORDER), "_across": (first_seen, value_columns)}
    tagged = anchors.select(*keys, lit(1).alias("_down"))
    tagged = tagged.unionByName(
        first_seen.select(*keys, lit(1).alias("_across")), allowMissingColumns=True
    )
    salt_counts = tagged.groupBy(*keys).agg(
        *[ceil(count(side) / _TILE_ROWS).alias(side) for side in sides]
    )
    skewed_sessions = materialize(salt_counts.where("_down * _across > 1"))

    def salt_and_replicate(salt_column: str, replica_column: str) -> DataFrame:
        df, hash_columns = sides[salt_column]
        df = lookup(df, skewed_sessions, keys).fillna(dict.fromkeys(sides, 1))
        df = df.withColumn(salt_column, pmod(xxhash64(*hash_columns), salt_column))
        return df.withColumn(
            replica_column, expr(f"explode(sequence(0L, {replica_column} - 1))")
        )

    pairs = salt_and_replicate("_down", "_across").join(
        salt_and_replicate("_across", "_down").hint("merge"), [*keys, *sides]
    )
    return pairs.where(col("_first") < event_order_key()).select(
        *anchors.columns, *value_columns
    )
