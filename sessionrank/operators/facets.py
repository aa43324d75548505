"""Facet features: the properties of the items a session interacted with, aggregated per action type.

A clickout's facets are running totals over all preceding events. In SQL this would need a window over one
row per event and property. Instead, Spark shuffles and sorts one row per event, and each task accumulates
the totals in a vector as it iterates over the sorted rows.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    rank,
    size,
    struct,
    when,
)

from sessionrank.functions import arrow
from sessionrank.functions.frames import literal, union_non_null
from sessionrank.functions.lists import array_or_empty
from sessionrank.operators.candidates import explode_impressions
from sessionrank.operators.catalogue import Catalogue, attach_item_features
from sessionrank.operators.sessions import filter_actions
from sessionrank.operators.skew import (
    CHUNK,
    Step,
    assign_chunks,
    split_by_hot_keys,
    drop_copies,
    find_hot_keys,
    lookup,
    materialize_if_large,
)
from sessionrank.schemas import FACET_ACTIONS, SESSION_KEY, SESSION_ORDER
from sessionrank.sources.session_layout import (
    get_layout_or_log,
    has_layout,
    union_layouts,
    transform_within_sessions,
)

FEATURES = "features"


class Facet(NamedTuple):
    """An action type with an optional user-defined preprocessing step for its events.

    ``prepare`` receives the action's deduplicated events with all log columns, and returns the events to aggregate,
    including their keys. Features are the properties of the item in ``reference``, which ``prepare`` may overwrite. For
    ``custom_facets.facet_features`` it may instead add a ``features`` column that maps names to numeric values.
    """

    action: str | None
    prepare: Step | None = None

    @classmethod
    def of(cls, facet: "Facet | str | None") -> "Facet":
        return facet if isinstance(facet, cls) else cls(facet)

    def __repr__(self) -> str:
        """Return a representation that is stable across processes, since it determines a job's output directory."""
        return f"Facet({self.action!r}, {getattr(self.prepare, '__qualname__', type(self.prepare).__name__)})"

    def events(self, log: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Select this facet's events from the log. Rows are deduplicated only if ``prepare`` is set."""
        events = log if self.action is None else filter_actions(log, [self.action])
        return (
            self.prepare(events.dropDuplicates([*keys, *SESSION_ORDER]))
            if self.prepare
            else events
        )


# Facets keyed by name. A bare action is shorthand for a facet without ``prepare``; ``None`` matches all events.
Facets = Mapping[str, Facet | str | None]

# Batches of anchor rows, each with its event count matrix (anchors x facets) and share matrix (anchors x features).
ProfileBatches = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]

# Each row adds its ``_weights`` (1 by default) to the totals at indices ``_offset + _cells``.
_ACCUMULATOR_COLUMNS = ["_is_event", "_offset", "_cells", "_weights"]
_ORDER = [*SESSION_ORDER, "_is_event", "_offset"]


def prepared_facet_names(facets: Facets) -> list[str]:
    """Return the names of facets with a ``prepare`` step, which may read any column and operate across sessions."""
    return [name for name, facet in facets.items() if Facet.of(facet).prepare]


class _KeyChangeDetector:
    """Flags sorted rows whose key columns differ from the previous row, keeping state across batches."""

    def __init__(self, columns: Sequence[str]):
        self.columns, self.last = columns, None

    def within(self, batch: pa.RecordBatch) -> np.ndarray:
        columns = [batch[name] for name in self.columns]
        changed = np.zeros(batch.num_rows, bool)
        changed[0] = [column[0].as_py() for column in columns] != self.last
        for column in columns:
            changed[1:] |= (
                pc.not_equal(column[1:], column[:-1])
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
        self.last = [column[-1].as_py() for column in columns]
        return changed


def _iter_prior_totals(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield anchor rows with the running totals of the preceding rows in their group. Input must be sorted."""
    group_detector = _KeyChangeDetector(keys)
    carryover = np.zeros(width)
    for batch in arrow.split_batches_by_cells(batches, width):
        is_group_start = group_detector.within(batch)
        is_anchor = ~batch["_is_event"].to_numpy(zero_copy_only=False)

        # Keep a group boundary only if the group has an anchor or may continue into the next batch.
        group_ids = np.cumsum(is_group_start)
        is_group_start &= np.isin(
            group_ids, np.append(group_ids[is_anchor], group_ids[-1])
        )

        # Sum rows by segment, starting a new one at each remaining boundary and each anchor. Segment 0 continues
        # the previous batch's last group, and ``prefix_sums[s]`` is the total of all segments before ``s``.
        segment_ids = np.cumsum(is_group_start | is_anchor)
        row_indices = arrow.parent_row_indices(batch["_cells"])
        weights = np.ones(len(row_indices))
        weights[arrow.list_lengths(batch["_weights"])[row_indices] > 0] = (
            arrow.flatten_values(batch["_weights"])
        )
        row_offsets = (segment_ids + 1) * width + batch["_offset"].fill_null(
            0
        ).to_numpy()
        flat_indices = row_offsets[row_indices] + arrow.flatten_values(batch["_cells"])
        prefix_sums = (
            np.bincount(flat_indices, weights, (segment_ids[-1] + 2) * width)
            .astype(float, copy=False)
            .reshape(-1, width)
        )
        prefix_sums[1] += carryover
        # Accumulate row by row: ``np.cumsum`` would traverse one column at a time and cause cache misses.
        for previous, current in pairwise(prefix_sums):
            current += previous

        start_segments = np.maximum.accumulate(np.where(is_group_start, segment_ids, 0))
        carryover = prefix_sums[-1] - prefix_sums[start_segments[-1]]
        if is_anchor.any():
            anchors = batch.drop_columns(_ACCUMULATOR_COLUMNS).filter(is_anchor)
            yield anchors, prefix_sums[segment_ids[is_anchor]] - prefix_sums[
                start_segments[is_anchor]
            ]


def _chunk_carryover_rows(
    hot_df: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Build one carryover row per chunk of a skewed session, holding the totals of all preceding chunks."""

    def compute_carryover(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks, totals in _iter_prior_totals(batches, keys, width):
            indices, weights = arrow.to_sparse(totals.astype(np.int64))
            yield chunks.append_column("_cells", indices).append_column(
                "_weights", weights
            )

    exploded = hot_df.select(
        *keys, CHUNK, "_offset", explode_outer("_cells").alias("cell")
    )
    counts = exploded.groupBy(*keys, CHUNK, expr("_offset + cell AS cell")).count()
    entry = when(isnotnull("cell"), struct("cell", "count"))
    chunks = counts.groupBy(*keys, CHUNK).agg(collect_list(entry).alias("own"))
    chunks = chunks.selectExpr(
        *keys,
        CHUNK,
        "false AS _is_event",
        "0 AS _offset",
        "own.cell AS _cells",
        "own.count AS _weights",
    )
    schema = f"{hot_df.select(*keys, CHUNK).schema.toDDL()}, _cells array<int>, _weights array<bigint>"
    sorted_chunks = chunks.repartition(*keys).sortWithinPartitions(*keys, CHUNK)
    return sorted_chunks.mapInArrow(compute_carryover, schema).withColumn(
        "_is_event", lit(True)
    )


def _facet_interactions(
    log: DataFrame, keys: Sequence[str], facets: Facets
) -> DataFrame:
    """Select the ``reference`` and facet index of each facet event. Plain action facets share a single scan."""
    index_by_action = {}
    dfs = []
    columns = [*keys, *SESSION_ORDER, "reference"]
    for facet_index, facet in enumerate(map(Facet.of, facets.values())):
        if facet.action is None or facet.prepare:
            if FEATURES in (events := facet.events(log, keys)).columns:
                raise ValueError(
                    "a facet that names its own features has no place among the catalogue's properties"
                )
            dfs.append(events.select(*columns, lit(facet_index).alias("facet")))
        elif index_by_action.setdefault(facet.action, facet_index) != facet_index:
            raise ValueError("each facet needs an action of its own, or a preparation")
    if index_by_action:
        facet_index = literal(index_by_action, "map<string, int>")[col("action_type")]
        dfs.append(
            filter_actions(log, index_by_action).select(
                *columns, facet_index.alias("facet")
            )
        )
    return union_non_null(*dfs)


def _ensure_session_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition a union of bucketed inputs by session, shuffling only if the bucketing has been lost.

    Spark uses a bucketed scan only for operators that require a clustered distribution, such as this window. It
    recognizes the sides of a union as co-partitioned only if the keys are aliased away from the table's column names.
    """
    session_window = Window.partitionBy(*[f"_{key}" for key in keys]).orderBy(*_ORDER)
    ranked = df.withColumnsRenamed({key: f"_{key}" for key in keys}).withColumn(
        "_place", rank().over(session_window)
    )
    return ranked.withColumnsRenamed({f"_{key}": key for key in keys})


def _union_anchors_and_events(
    log: DataFrame,
    anchors: DataFrame,
    catalogue: Catalogue,
    keys: Sequence[str],
    facets: Facets,
) -> tuple[DataFrame, DataFrame | None]:
    """Union anchors with per-event increments, split as in ``split_by_hot_keys``. Bucketed input avoids the shuffle."""
    vocab_size = catalogue.vocabulary.size
    indices_type = "array<smallint>" if vocab_size < 2**15 else "array<int>"

    def to_increments(interactions: DataFrame) -> DataFrame:
        return attach_item_features(
            interactions, catalogue.items, "reference", "inner"
        ).select(
            *keys,
            *SESSION_ORDER,
            lit(True).alias("_is_event"),
            (col("facet") * (vocab_size + 1)).cast("int").alias("_offset"),
            array_append("property_indices", vocab_size)
            .cast(indices_type)
            .alias("_cells"),
            lit(None).cast("array<bigint>").alias("_weights"),
        )

    def mark_anchors(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "false AS _is_event", "0 AS _offset")

    if has_layout(log) and not prepared_facet_names(facets):
        events = transform_within_sessions(
            log, lambda df: to_increments(_facet_interactions(df, keys, facets))
        )
        if layout := union_layouts(
            transform_within_sessions(anchors, mark_anchors), events
        ):
            return _ensure_session_partitioning(layout.short, keys), layout.long
    interactions = _facet_interactions(log, keys, facets)
    hot_keys = find_hot_keys(
        get_layout_or_log(log) if has_layout(log) else interactions, keys
    )
    marked_anchors = mark_anchors(
        anchors if hot_keys is None else materialize_if_large(anchors)
    )
    return split_by_hot_keys(
        marked_anchors.unionByName(
            to_increments(interactions), allowMissingColumns=True
        ),
        keys,
        hot_keys,
    )


def map_facets(
    log: DataFrame,
    anchors: DataFrame,
    catalogue: Catalogue,
    map_func: Callable[[ProfileBatches], Iterator[pa.RecordBatch]],
    schema: str,
    keys: Sequence[str] = SESSION_KEY,
    facets: Facets = FACET_ACTIONS,
) -> DataFrame:
    """Apply ``map_func`` to each partition's anchors and their facet features, passed as dense matrices.

    ``anchors`` are clickouts from ``log`` with the session ``keys``, the rest of the event key, and any other
    columns. Only preceding events on catalogue items are counted. Feature ``f * P + p`` is the fraction of facet
    ``f``'s events whose item has property ``p``, or 0 if the facet has no events.
    """
    vocab_size = catalogue.vocabulary.size
    width = len(facets) * (vocab_size + 1)

    def iter_profiles(
        batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
    ) -> ProfileBatches:
        change_detector = _KeyChangeDetector([*group_cols, *_ORDER])
        deduplicated = (
            batch.filter(change_detector.within(batch)) for batch in batches
        )
        for batch, totals in _iter_prior_totals(deduplicated, group_cols, width):
            facet_totals = totals.reshape(len(totals), len(facets), vocab_size + 1)
            counts = facet_totals[:, :, vocab_size]
            shares = facet_totals[:, :, :vocab_size] / np.maximum(counts, 1)[:, :, None]
            yield batch.select(anchor_cols), counts, shares.reshape(
                len(totals), len(facets) * vocab_size
            )

    def sort_and_map(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*group_cols, *_ORDER)
        return sorted_df.mapInArrow(
            lambda batches: map_func(iter_profiles(batches, group_cols)), schema
        )

    anchor_cols = anchors.columns
    regular_df, hot_df = _union_anchors_and_events(
        log, anchors, catalogue, keys, facets
    )
    if hot_df is None:
        return sort_and_map(regular_df, keys)
    hot_df = assign_chunks(drop_copies(hot_df), keys, _ORDER)
    # Carryover rows have a null step, so they sort before the events in their chunk.
    hot_df = hot_df.unionByName(
        _chunk_carryover_rows(hot_df, keys, width), allowMissingColumns=True
    )
    return sort_and_map(regular_df, keys).unionByName(
        sort_and_map(hot_df.repartition(*keys, CHUNK), [*keys, CHUNK])
    )


def session_facets(
    log: DataFrame,
    anchors: DataFrame,
    catalogue: Catalogue,
    keys: Sequence[str] = SESSION_KEY,
    facets: Facets = FACET_ACTIONS,
) -> DataFrame:
    """Add ``facet_counts`` and a sparse vector (``facet_indices``, ``facet_shares``) to each anchor."""

    def to_sparse_batches(profiles: ProfileBatches) -> Iterator[pa.RecordBatch]:
        for batch, counts, shares in profiles:
            facet_counts = arrow.to_list_array(
                counts.astype(np.int64).ravel(), np.full(len(counts), len(facets))
            )
            columns = [*batch.columns, facet_counts, *arrow.to_sparse(shares)]
            yield pa.record_batch(
                columns,
                [*batch.schema.names, "facet_counts", "facet_indices", "facet_shares"],
            )

    facet_ddl = "facet_counts array<bigint>, facet_indices array<int>, facet_shares array<double>"
    schema = f"{anchors.schema.toNullable().toDDL()}, {facet_ddl}"
    return map_facets(log, anchors, catalogue, to_sparse_batches, schema, keys, facets)


def filter_complete_profiles(profiles: DataFrame) -> DataFrame:
    """Filter ``session_facets`` output to rows with at least one preceding event for every facet."""
    return profiles.where(array_min("facet_counts") > 0)


def decode_facets(
    profiles: DataFrame, catalogue: Catalogue, facets: Facets = FACET_ACTIONS
) -> DataFrame:
    """Explode ``session_facets`` output into rows of ``facet``, ``property``, ``event_count`` and ``share``."""
    block_size = max(catalogue.vocabulary.size, 1)
    anchor_cols = [name for name in profiles.columns if not name.startswith("facet_")]
    features = profiles.select(
        "*", posexplode("facet_indices").alias("entry", "feature")
    )
    features = features.selectExpr(
        "*",
        f"int(feature DIV {block_size}) AS block",
        f"feature % {block_size} AS code",
    )
    return lookup(features, catalogue.vocabulary.table, "code").select(
        *anchor_cols,
        get(literal(list(facets), "array<string>"), "block").alias("facet"),
        "property",
        get("facet_counts", "block").alias("event_count"),
        get("facet_shares", "entry").alias("share"),
    )


def assemble_features(
    profiles: DataFrame, catalogue: Catalogue, facets: Facets = FACET_ACTIONS
) -> DataFrame:
    """Build a sparse vector per impression: the clickout's facet blocks, then the item's multi-hot properties."""
    vocab_size = catalogue.vocabulary.size
    item_features = catalogue.items.selectExpr(
        "item_id",
        f"transform(property_indices, code -> code + {len(facets) * vocab_size}) own",
    )
    candidates = attach_item_features(
        explode_impressions(profiles), item_features, "item_id"
    )
    vector_cols = {
        "vector_size": lit((len(facets) + 1) * vocab_size),
        "feature_indices": concat("facet_indices", array_or_empty("own")),
        "feature_values": concat(
            "facet_shares", array_repeat(lit(1.0), size(array_or_empty("own")))
        ),
    }
    return candidates.withColumns(vector_cols).drop(
        "own", "facet_counts", "facet_indices", "facet_shares"
    )
