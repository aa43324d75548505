"""Job configuration. Each config is immutable, and its string representation determines its output directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import TYPE_CHECKING, Literal, get_args

from sessionrank.schemas import CONTEXT_COLUMNS, FACET_ACTIONS

if TYPE_CHECKING:
    from sessionrank.operators.facets import Facets

SCORED_POSITIONS = 4
PRICE_SPLITS = 10

# "exact" stores a square matrix (max 4,096 features); "conjugate-gradients" has no limit but scans once per iteration.
Solver = Literal["exact", "conjugate-gradients"]


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class SplitConfig:
    """Settings for subsetting the logs, splitting them by time and masking labels.

    Attributes:
        subset_frac: Fraction of each log's clickout sessions to keep, earliest first; ``None`` keeps all.
        validation_frac: Most recent fraction of training sessions used for validation; ``None`` disables the split.
        mask_frac: Fraction of validation sessions whose last click is masked.
        seed: Random seed for selecting the sessions to mask.
    """

    subset_frac: float | None = None
    validation_frac: float | None = 0.25
    mask_frac: float = 1.0
    seed: int = 1234

    def __post_init__(self) -> None:
        for name in ("subset_frac", "validation_frac", "mask_frac"):
            _require(
                0 <= (getattr(self, name) or 0) <= 1, f"{name} must lie between 0 and 1"
            )


FULL_SPLIT = SplitConfig()
SMALL_SPLIT = SplitConfig(subset_frac=0.05)
NO_SPLIT = SplitConfig(validation_frac=None)


@dataclass(frozen=True)
class BayesConfig:
    """Features and options of the naive Bayes click model.

    Attributes:
        history_length: Number of previous items whose properties are used as features.
        add_prices: Add the price bin of each previous item.
        add_actions: Add the action of each previous event.
        add_hour: Add a feature cross of the city and the clickout hour.
        context: Clickout columns to add as features: any of platform, city and device.
        one_hot: One-hot encode categories instead of using a single "code above 0" indicator.
        skip_cold_starts: Exclude clickouts without history from both training and scoring.
        update: Also train on the known clicks of the sessions being scored.
        smoothing: Additive smoothing pseudocount for both outcomes of every feature.
        normalise: Normalise posteriors over all ``classes``, over the ``shown`` items, or use an
            ``estimate`` that exceeds the ``classes`` posterior by less than 10%. All three give the same ranking.
    """

    history_length: int = 1
    add_prices: bool = False
    add_actions: bool = False
    add_hour: bool = False
    context: tuple[str, ...] = ()
    one_hot: bool = False
    skip_cold_starts: bool = True
    update: bool = True
    smoothing: float = 1.0
    normalise: Literal["classes", "shown", "estimate"] = "classes"

    def __post_init__(self) -> None:
        _require(self.history_length >= 1, "history_length must be at least 1")
        _require(self.smoothing > 0, "smoothing must be positive")
        _require(
            set(self.context) <= set(CONTEXT_COLUMNS),
            f"context must be among {CONTEXT_COLUMNS}",
        )
        _require(
            self.normalise in ("classes", "shown", "estimate"),
            "unknown way to normalise",
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for sequence networks.

    Attributes:
        sequence_length: Sequences are truncated or padded to this many events.
        holdout_frac: Most recent fraction of sequences, held out from training for evaluation.
        epochs: Number of passes over all training sequences.
        batch_size: Number of sequences per optimiser step.
        shards: Number of model replicas trained in parallel, which caps the cores used for training.
        local_steps: Approximate maximum steps per replica before one Spark job averages all replicas.
        learning_rate: Initial Adam learning rate, which decays linearly to 0.
        weight_penalty: L2 penalty. It is relative to the total log loss, so its effect shrinks as the dataset grows.
        seed: Random seed for weight initialisation, shuffling and dropout.
    """

    sequence_length: int = 10
    holdout_frac: float = 0.2
    epochs: int = 10
    batch_size: int = 32
    shards: int = 8
    local_steps: int = 128
    learning_rate: float = 0.003
    weight_penalty: float = 10.0
    seed: int = 123

    def __post_init__(self) -> None:
        _require(
            0 <= self.holdout_frac < 1, "holdout_frac must be at least 0 and below 1"
        )
        for name in (
            "sequence_length",
            "epochs",
            "batch_size",
            "shards",
            "local_steps",
            "learning_rate",
        ):
            _require(getattr(self, name) > 0, f"{name} must be positive")


@dataclass(frozen=True)
class RegressionConfig:
    """Features and solver of the linear click model.

    Attributes:
        facets: Maps each facet name to the action whose items it describes, or to a ``Facet`` that prepares them.
        complete_only: Train only on clickouts preceded by an event for every facet.
        solver: ``exact`` solves the normal equations in one pass; ``conjugate-gradients`` and ``l-bfgs``
            are iterative and support any number of features.
        iterations: Maximum number of ``l-bfgs`` iterations; ``None`` runs until convergence.
    """

    facets: "Facets" = field(default_factory=FACET_ACTIONS.copy)
    complete_only: bool = False
    solver: Solver | Literal["l-bfgs"] = "exact"
    iterations: int | None = None

    def __post_init__(self) -> None:
        _require(bool(self.facets), "at least one facet is needed")
        _require(
            not {"item", "intercept"} & set(self.facets),
            "item and intercept are names of other blocks",
        )
        _require(self.solver in (*get_args(Solver), "l-bfgs"), "unknown solver")
        _require(
            self.iterations is None or self.solver == "l-bfgs",
            "only l-bfgs takes iterations",
        )


EXACT_REGRESSION = RegressionConfig()

# Excluded-facet label for the full model, which uses every facet.
NO_FACET = "none"


@dataclass(frozen=True)
class AblationConfig:
    """Variants of the linear click model to compare in an ablation study.

    Attributes:
        facets: Maps facet names to actions or ``Facet`` objects. Fits the full model and each leave-one-out variant.
        complete_only: Settings to evaluate; true keeps only clickouts preceded by an event for every facet in use.
        penalty: L2 coefficient: multiplies the sum of squared weights added to the mean squared error.
        solver: ``exact`` for up to 4,096 features, or ``conjugate-gradients`` for any number.
    """

    facets: "Facets" = field(
        default_factory=lambda: FACET_ACTIONS | {"search": "search for item"}
    )
    complete_only: tuple[bool, ...] = (False, True)
    penalty: float = 0.001
    solver: Solver = "exact"

    def __post_init__(self) -> None:
        _require(bool(self.facets), "at least one facet is needed")
        _require(
            not {"item", "intercept", NO_FACET} & set(self.facets),
            "item, intercept and none cannot name facets",
        )
        _require(
            0 < len(self.complete_only) == len(set(self.complete_only)),
            "complete_only needs distinct settings",
        )
        _require(self.penalty > 0, "penalty must be positive")
        _require(self.solver in get_args(Solver), "unknown solver")


DEFAULT_ABLATION = AblationConfig()


@dataclass(frozen=True)
class RankerConfig:
    """L2 penalties of the click ranker. They are relative to the total log loss, so they weaken as the dataset grows.

    Attributes:
        signal_penalty: Penalty on the small set of position, price and history weights.
        property_penalty: Penalty on the many property weights, which would otherwise overfit a small dataset.
        solver: Newton step solver: ``exact`` for up to 4,096 weights, or ``conjugate-gradients`` for any number.
    """

    signal_penalty: float = 1.0
    property_penalty: float = 100.0
    solver: Solver = "exact"

    def __post_init__(self) -> None:
        _require(
            min(self.signal_penalty, self.property_penalty) > 0,
            "penalties must be positive",
        )
        _require(self.solver in get_args(Solver), "unknown solver")


DEFAULT_RANKER = RankerConfig()


@dataclass(frozen=True)
class ConfidenceConfig:
    """Confidence thresholds for a scorer's predictions on a query.

    Attributes:
        best_score_threshold: The maximum score must exceed this for ``by_max``.
        total_score_threshold: The sum of scores must exceed this for ``by_mass``.
    """

    best_score_threshold: float = 0.1
    total_score_threshold: float = 0.001


DEFAULT_CONFIDENCE = ConfidenceConfig()


@dataclass(frozen=True)
class BandingConfig:
    """MinHash banding settings for generating and refining candidate neighbours.

    Attributes:
        bands: Number of bands. The sets are sorted by their hashes once per band.
        band_length: Number of hashes in each sort key.
        window: Number of preceding sets that each set is compared with in a band.
        refinements: Maximum number of neighbour-of-neighbour passes. Stops early once a pass yields few updates.
    """

    bands: int = 10
    band_length: int = 8
    window: int = 3
    refinements: int = 4

    def __post_init__(self) -> None:
        _require(
            min(self.bands, self.band_length, self.window) > 0,
            "bands, band_length and window must be positive",
        )


DEFAULT_BANDING = BandingConfig()


@dataclass(frozen=True)
class BlendConfig:
    """Settings for blending predictions from multiple scorers.

    Attributes:
        weights: Weight per file name; unlisted files default to 1.
        keep_empty: Keep rows whose scores sum to 0, scoring their items 0, instead of skipping them.
        clip_negative: Clip negative scores to 0. Otherwise a negative total reverses the row's ranking.
        cut_lists: Truncate the longer of a row's two lists instead of rejecting the row.
    """

    weights: Mapping[str, float] | None = None
    keep_empty: bool = False
    clip_negative: bool = False
    cut_lists: bool = False


DEFAULT_BLEND = BlendConfig()


@dataclass(frozen=True)
class StreamConfig:
    """Micro-batch size and trigger settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch; ``None`` processes all available files.
        interval_seconds: Trigger interval for polling new files; ``None`` stops after processing the available data.
    """

    files_per_batch: int | None = None
    interval_seconds: float | None = None


DEFAULT_STREAM = StreamConfig()
