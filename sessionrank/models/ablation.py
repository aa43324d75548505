"""Leave-one-facet-out ablation of the linear click model.

To avoid scanning the log once per variant, clickouts are grouped by their missing facet, and each
variant's normal equations are a submatrix of a sum of those groups' equations. When there are too
many features for that, all variants share the same conjugate gradient passes instead.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sessionrank.config import NO_FACET, AblationConfig
from sessionrank.functions import arrow
from sessionrank.models.regression import (
    LinearModel,
    facet_events,
    normal_equations,
    packed_clicks,
)
from sessionrank.models.wide_regression import solve_ridge
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.facets import ProfileBatches, map_facets
from sessionrank.schemas import SESSION_KEY


class Variant(NamedTuple):
    """An ablation variant: the excluded facet, and whether to keep only clickouts that have all other facets."""

    left_out: str
    complete_only: bool

    def uses(self, config: AblationConfig) -> np.ndarray:
        """Return a boolean mask of the facets this variant uses."""
        return np.array([name != self.left_out for name in config.facets])

    def features(self, config: AblationConfig, vocab_size: int) -> np.ndarray:
        """Return the used feature indices: the intercept, then facet and item blocks of ``vocab_size`` each."""
        return np.flatnonzero(
            np.concatenate([[True], np.repeat([*self.uses(config), True], vocab_size)])
        )


class ErrorMetrics(NamedTuple):
    """The example count and mean squared error (``None`` if undefined)."""

    count: int
    mean_squared: float | None


class Fit(NamedTuple):
    """A variant's fitted model (``None`` if there are no examples) and its training error."""

    variant: Variant
    model: LinearModel | None
    error: ErrorMetrics

    @classmethod
    def of(
        cls,
        variant: Variant,
        config: AblationConfig,
        solution: np.ndarray,
        count: int,
        sse: float,
    ) -> "Fit":
        """Build a fit from the variant's feature weights and its sum of squared errors."""
        if not count:
            return cls(variant, None, ErrorMetrics(0, None))
        facets = {
            name: action
            for name, action in config.facets.items()
            if name != variant.left_out
        }
        model = LinearModel(float(solution[0]), solution[1:].tolist(), count, facets)
        return cls(variant, model, ErrorMetrics(count, max(0.0, sse) / count))


def _fit_exact(
    events: DataFrame,
    catalogue: Catalogue,
    config: AblationConfig,
    variants: list[Variant],
) -> list[Fit]:
    facet_names = list(config.facets)
    complete_group = len(facet_names)
    multi_missing_group = len(facet_names) + 1

    def group_by_missing_facet(counts: np.ndarray) -> np.ndarray:
        missing = (counts == 0).sum(axis=1)
        return np.select(
            [missing == 0, missing == 1],
            [complete_group, counts.argmin(axis=1)],
            multi_missing_group,
        )

    groups = normal_equations(
        events,
        catalogue,
        SESSION_KEY,
        config.facets,
        group_by_missing_facet,
        len(facet_names) + 2,
    )
    total_sums = sum(groups)

    def solve(variant: Variant) -> Fit:
        eligible_groups = [
            groups[index]
            for index, name in enumerate(facet_names)
            if name == variant.left_out
        ]
        sums = (
            sum(eligible_groups, groups[complete_group])
            if variant.complete_only
            else total_sums
        )
        used = variant.features(config, catalogue.vocabulary.size)
        gram = sums[np.ix_(used, used)]
        moments = sums[used, -1]
        count = round(sums[0, 0])
        solution = (
            np.linalg.solve(
                gram + np.diag((used > 0) * count * config.penalty), moments
            )
            if count
            else moments
        )
        # Labels are 0 or 1, so the intercept's moment is also the sum of squared labels.
        sse = float(moments[0] - 2 * solution @ moments + solution @ gram @ solution)
        return Fit.of(variant, config, solution, count, sse)

    return list(map(solve, variants))


def _fit_matrix_free(
    events: DataFrame,
    catalogue: Catalogue,
    config: AblationConfig,
    variants: list[Variant],
) -> list[Fit]:
    used_facets = np.column_stack([variant.uses(config) for variant in variants])
    required_facets = used_facets & np.array(
        [variant.complete_only for variant in variants]
    )
    result = solve_ridge(
        events,
        catalogue,
        SESSION_KEY,
        config.facets,
        used_facets,
        required_facets,
        config.penalty,
    )
    return [
        Fit.of(
            variant,
            config,
            weights[variant.features(config, catalogue.vocabulary.size)],
            count,
            sse,
        )
        for variant, weights, count, sse in zip(
            variants, result.weights.T, result.counts.tolist(), result.squares.tolist()
        )
    ]


def fit_ablation_variants(
    log: DataFrame, catalogue: Catalogue, config: AblationConfig
) -> list[Fit]:
    """Fit ridge regressions with all facets and with each one excluded, for every ``complete_only`` setting."""
    variants = [
        Variant(name, complete)
        for name in [NO_FACET, *config.facets]
        for complete in config.complete_only
    ]
    fit = _fit_exact if config.solver == "exact" else _fit_matrix_free
    return fit(
        facet_events(log, SESSION_KEY, config.facets), catalogue, config, variants
    )


def evaluate_variants(
    fits: Sequence[Fit], log: DataFrame, catalogue: Catalogue, config: AblationConfig
) -> list[ErrorMetrics]:
    """Evaluate all fits in one pass over a held-out log, each on the known clicks that its variant keeps."""
    vocab_size = catalogue.vocabulary.size
    item_offset = 1 + len(config.facets) * vocab_size
    weights = np.zeros((item_offset + vocab_size, len(fits)))
    for column, (variant, model, _) in enumerate(fits):
        if model is not None:
            weights[variant.features(config, vocab_size), column] = [
                model.intercept,
                *model.weights,
            ]
    required_facets = np.column_stack(
        [fit.variant.uses(config) & fit.variant.complete_only for fit in fits]
    )

    def sum_squared_errors(profiles: ProfileBatches) -> Iterator[pa.RecordBatch]:
        for batch, counts, shares in profiles:
            shown = batch["shown"].to_numpy()
            clicks = batch["clicks"].to_numpy()
            eligible = ~((counts == 0) @ required_facets)
            base = weights[0] + shares @ weights[1:item_offset]
            shown_scores = (
                base.repeat(shown, 0)
                + arrow.unpack_bits(batch["shown_bits"], vocab_size)
                @ weights[item_offset:]
            )
            clicked_scores = (
                base.repeat(clicks, 0)
                + arrow.unpack_bits(batch["clicked_bits"], vocab_size)
                @ weights[item_offset:]
            )
            # Treat every item as a negative first, then correct p ** 2 to (1 - p) ** 2 for clicked items.
            sse = (shown_scores**2 * eligible.repeat(shown, 0)).sum(axis=0)
            sse += ((1 - 2 * clicked_scores) * eligible.repeat(clicks, 0)).sum(axis=0)
            yield pa.record_batch(
                {
                    "fit": np.arange(len(sse)),
                    "examples": shown @ eligible,
                    "squares": sse,
                }
            )

    events = facet_events(log, SESSION_KEY, config.facets)
    clickouts = packed_clicks(events, catalogue, SESSION_KEY)
    schema = "fit bigint, examples bigint, squares double"
    partials = map_facets(
        events,
        clickouts,
        catalogue,
        sum_squared_errors,
        schema,
        SESSION_KEY,
        config.facets,
    )
    errors = [ErrorMetrics(0, None)] * len(fits)
    for index, count, sse in (
        partials.groupBy("fit").sum("examples", "squares").collect()
    ):
        errors[index] = ErrorMetrics(
            count, max(0.0, sse / count) if count and fits[index].model else None
        )
    return errors
