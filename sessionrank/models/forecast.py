"""Forecast the properties of the next clicked item from earlier item interactions.

Each property's baseline is its share of clicked items. The forecast adjusts it towards the property's mean over
all earlier items in the session and towards its lagged flags, with one learned weight per input. Per-property
weights are shrunk towards weights pooled over all properties, which stabilises the estimates for rare ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, size

from sessionrank.functions import arrow
from sessionrank.functions.events import is_clickout
from sessionrank.functions.frames import literal
from sessionrank.operators.blocks import SLICES_SCHEMA, to_slice_batch, sum_slices
from sessionrank.operators.catalogue import Catalogue, Vocabulary, attach_item_features
from sessionrank.operators.facets import session_facets
from sessionrank.operators.skew import drop_copies, lookup
from sessionrank.operators.windows import with_lagged_values
from sessionrank.schemas import EVENT_KEY, SESSION_KEY, SESSION_ORDER

# Number of recent items that get their own lag weight, in addition to contributing to the mean.
FORECAST_LAGS = 5

# L2 penalties that shrink the shared weights towards 0, and per-property weights towards the shared ones.
_SHARED_RIDGE_PENALTY = 10.0
_PROPERTY_RIDGE_PENALTY = 500.0


def build_forecast_examples(
    log: DataFrame, catalogue: Catalogue, lags: int = FORECAST_LAGS
) -> DataFrame:
    """Build one example per click on a catalogue item that follows earlier item interactions.

    Each has the ``clicked`` properties, the recent ``history`` and the property means over all earlier items.
    """
    events = attach_item_features(log, catalogue.items, "reference", "inner")
    events = events.select(
        *EVENT_KEY, "action_type", col("property_indices").alias("clicked")
    )
    properties = col("clicked")
    lagged = with_lagged_values(
        events,
        SESSION_KEY,
        SESSION_ORDER,
        properties,
        lags,
        prepare=drop_copies,
        sized_by=log,
    )
    clicks = lagged.where(is_clickout() & (size("history") > 0)).drop("action_type")
    with_means = session_facets(log, clicks, catalogue, facets={"any": None}).drop(
        "facet_counts"
    )
    return with_means.withColumnsRenamed(
        {"facet_indices": "seen", "facet_shares": "means"}
    )


def fit_forecast(
    examples: DataFrame, vocabulary: Vocabulary, lags: int = FORECAST_LAGS
) -> DataFrame:
    """Fit the model, returning each ``property`` and ``code`` with its ``share`` and ``weights`` (mean, then lags)."""
    num_inputs = 1 + lags
    vocab_size = vocabulary.size
    num_terms = 2 * num_inputs + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum the cross-products of input presence flags, input values and the label for each property."""
        sums = np.zeros((vocab_size, num_terms, num_terms))
        for batch in arrow.split_batches_by_cells(batches, vocab_size * num_terms):
            means = arrow.to_dense(batch["seen"], vocab_size, batch["means"])
            inputs = np.hstack(
                [means[:, None], arrow.to_tensor(batch["history"], lags, vocab_size)]
            )
            is_present = (
                np.arange(num_inputs) <= arrow.list_lengths(batch["history"])[:, None]
            )
            labels = arrow.to_dense(batch["clicked"], vocab_size, dtype=np.float32)
            stacked = np.hstack(
                [
                    np.broadcast_to(is_present[:, :, None], inputs.shape),
                    inputs,
                    labels[:, None],
                ]
            )
            by_property = np.ascontiguousarray(stacked.transpose(2, 1, 0))
            sums += by_property @ by_property.transpose(0, 2, 1)
        yield to_slice_batch(sums)

    partials = examples.select("clicked", "history", "seen", "means").mapInArrow(
        accumulate_moments, SLICES_SCHEMA
    )
    sums = sum_slices(partials, vocab_size * num_terms * num_terms).reshape(
        vocab_size, num_terms, num_terms
    )
    shares = sums[:, 0, -1] / np.maximum(sums[:, 0, 0], 1)

    # Centre each present input on the property's share. The mean is present in every example.
    presence_selector = np.eye(num_terms)[[*range(num_inputs), 0]]
    centring = (
        np.eye(num_terms)[num_inputs:] - shares[:, None, None] * presence_selector
    )
    centred = centring @ sums @ centring.transpose(0, 2, 1)
    gram = centred[:, :num_inputs, :num_inputs]
    rhs = centred[:, :num_inputs, num_inputs:]
    shared_weights = np.linalg.solve(
        gram.sum(axis=0) + _SHARED_RIDGE_PENALTY * np.eye(num_inputs), rhs.sum(axis=0)
    )
    weights = np.linalg.solve(
        gram + _PROPERTY_RIDGE_PENALTY * np.eye(num_inputs),
        rhs + _PROPERTY_RIDGE_PENALTY * shared_weights,
    )
    model_columns = {
        "share": get(literal(shares.tolist(), "array<double>"), "code"),
        "weights": get(
            literal(weights[:, :, 0].tolist(), "array<array<double>>"), "code"
        ),
    }
    return vocabulary.table.withColumns(model_columns)


def apply_forecast(
    examples: DataFrame, model: DataFrame, vocab_size: int, lags: int = FORECAST_LAGS
) -> DataFrame:
    """Return one row per example and property, with the ``actual`` flag and its ``forecast``."""
    exploded = examples.withColumn(
        "code", explode(literal(list(range(vocab_size)), "array<int>"))
    )
    inputs = ["coalesce(get(means, int(array_position(seen, code)) - 1), 0)"]
    inputs += [f"int(array_contains(get(history, {lag}), code))" for lag in range(lags)]
    adjustments = [
        f"coalesce(weights[{index}] * ({value} - share), 0)"
        for index, value in enumerate(inputs)
    ]
    return lookup(exploded, model, "code").selectExpr(
        *EVENT_KEY,
        "property",
        "int(array_contains(clicked, code)) AS actual",
        f"least(greatest(share + {' + '.join(adjustments)}, 0), 1) AS forecast",
    )
