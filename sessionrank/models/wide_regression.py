"""Matrix-free ridge regression of the linear click model for catalogues with any number of properties.

The known clicks are materialized once, as one sparse row each. The conjugate gradient solver then makes one
pass over them per iteration, shared by all the regressions being solved.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from sessionrank.functions import arrow
from sessionrank.functions.lists import array_or_empty
from sessionrank.models.matrix_free import SparseRows, conjugate_gradients
from sessionrank.operators.blocks import SLICES_SCHEMA, to_slice_batch, sum_slices
from sessionrank.operators.candidates import (
    explode_impressions,
    known_clicks,
    label_candidates,
)
from sessionrank.operators.catalogue import Catalogue, attach_item_features
from sessionrank.operators.facets import Facets, session_facets
from sessionrank.schemas import SESSION_ORDER
from sessionrank.sources.scratch import materialize
from sessionrank.sources.session_layout import keeps_layout

_TOLERANCE = 1e-6
# A feature whose variance is below this fraction of its mean square is constant up to rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-12


class Solutions(NamedTuple):
    """Per-regression results: a column of ``weights`` (intercept first), example count and sum of squared errors."""

    weights: np.ndarray
    counts: np.ndarray
    squares: np.ndarray


@keeps_layout
def _collect_impressions(
    log: DataFrame, catalogue: Catalogue, keys: Sequence[str]
) -> DataFrame:
    candidates = label_candidates(explode_impressions(known_clicks(log, keys)))
    entry = struct("label", array_or_empty("property_indices").alias("properties"))
    by_click = attach_item_features(candidates, catalogue.items, "item_id").groupBy(
        *keys, *SESSION_ORDER
    )
    return by_click.agg(collect_list(entry).alias("shown"))


def _build_sparse_clicks(
    log: DataFrame, catalogue: Catalogue, keys: Sequence[str], facets: Facets
) -> DataFrame:
    """Materialize one row per known click with its facets and its impressions' ``labels`` and ``properties``."""
    with_facets = session_facets(
        log, _collect_impressions(log, catalogue, keys), catalogue, keys, facets
    )
    columns = [
        "shown.label AS labels",
        "shown.properties",
        "facet_counts",
        "facet_indices",
        "facet_shares",
    ]
    return materialize(with_facets.selectExpr(*columns))


def _residual_weighted_sums(
    clicks: DataFrame,
    num_tasks: int,
    required_facets: np.ndarray,
    weights: np.ndarray,
    label: float = 0,
    power: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``r * features ** power`` and ``r ** 2`` over all examples, for ``r = features @ weights + label * y``."""
    broadcast_weights = clicks.sparkSession.sparkContext.broadcast(weights)
    (num_features, num_models), num_facets = weights.shape, len(required_facets)
    vocab_size = (num_features - 1) // (num_facets + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intercepts, facet_weights, item_weights = np.split(
            broadcast_weights.value, [1, num_features - vocab_size]
        )
        sums = np.zeros((num_features + 1, num_models))
        for batch in filter(len, batches):
            shares = SparseRows.of(
                batch["facet_indices"], num_facets * vocab_size, batch["facet_shares"]
            )
            flags = SparseRows.of(pc.list_flatten(batch["properties"]), vocab_size)
            click_index = arrow.parent_row_indices(batch["labels"])
            eligible = ~(
                (
                    arrow.flatten_values(batch["facet_counts"]).reshape(-1, num_facets)
                    == 0
                )
                @ required_facets
            )
            residuals = (intercepts + shares @ facet_weights)[
                click_index
            ] + flags @ item_weights
            residuals = (
                residuals + label * arrow.flatten_values(batch["labels"])[:, None]
            ) * eligible[click_index]
            click_sums = np.add.reduceat(
                residuals, np.searchsorted(click_index, np.arange(len(batch)))
            )
            feature_sums = [
                shares.transposed(power) @ click_sums,
                flags.transposed() @ residuals,
            ]
            sums += np.vstack(
                [
                    click_sums.sum(axis=0),
                    *feature_sums,
                    (residuals * residuals).sum(axis=0),
                ]
            )
        yield to_slice_batch(sums)

    try:
        total = sum_slices(
            clicks.mapInArrow(sum_partition, SLICES_SCHEMA),
            (num_features + 1) * num_models,
            num_tasks,
        )
    finally:
        broadcast_weights.unpersist()
    return total[:-num_models].reshape(weights.shape), total[-num_models:]


def solve_ridge(
    log: DataFrame,
    catalogue: Catalogue,
    keys: Sequence[str],
    facets: Facets,
    used_facets: np.ndarray,
    required_facets: np.ndarray,
    penalty: float,
) -> Solutions:
    """Minimise the mean squared error plus ``penalty`` times the squared weights, excluding the intercept.

    ``used_facets`` and ``required_facets`` are masks with a row per facet and a column per regression. They
    select the facets it has weights for, and the facets a clickout's history must include to be an example.
    """
    clicks = _build_sparse_clicks(log, catalogue, keys, facets)
    vocab_size = catalogue.vocabulary.size
    scan_args = clicks, clicks.rdd.getNumPartitions(), required_facets
    ones = np.ones((1, used_facets.shape[1]))
    feature_mask = np.vstack(
        [ones, np.repeat(np.vstack([used_facets, ones]), vocab_size, axis=0)]
    )
    intercept_mask = np.vstack([ones, 0 * feature_mask[1:]])
    sums, squares = (
        _residual_weighted_sums(*scan_args, intercept_mask, power=power)[0]
        for power in (1, 2)
    )
    ridge = penalty * sums[0] * (1 - intercept_mask)
    means = (1 - intercept_mask) * sums / np.maximum(sums[0], 1)
    diagonal = squares - means * sums + ridge
    scales = np.divide(
        feature_mask,
        diagonal,
        out=np.zeros_like(diagonal),
        where=diagonal > _ZERO_VARIANCE_TOLERANCE * squares,
    )

    def multiply(directions: np.ndarray) -> np.ndarray:
        return (
            feature_mask * _residual_weighted_sums(*scan_args, directions)[0]
            + ridge * directions
        )

    def precondition(residuals: np.ndarray) -> np.ndarray:
        scaled = scales * (residuals - means * residuals[0])
        return scaled - intercept_mask * (means * scaled).sum(axis=0)

    moments, _ = _residual_weighted_sums(*scan_args, 0 * feature_mask, label=1)
    weights = conjugate_gradients(
        multiply, feature_mask * moments, precondition, _TOLERANCE
    )
    return Solutions(
        weights,
        sums[0].round().astype(np.int64),
        _residual_weighted_sums(*scan_args, weights, label=-1)[1],
    )
