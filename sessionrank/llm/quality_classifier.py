"""Document quality classifier using an additive model over text-only features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from sessionrank.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from sessionrank.llm.groups import bounded_sample
from sessionrank.llm.labels import mean_quality_by_document
from sessionrank.llm.text_statistics import SIGNALS, compute_text_counts
from sessionrank.llm.texts import (
    select_id_and_text,
    map_texts,
    make_text_udf,
    text_or_empty,
)

FEATURES = ("n_words", *SIGNALS)
KEEP_THRESHOLD = 0.7


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    counts = compute_text_counts(texts)
    signals = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in SIGNALS.values()
    ]
    return np.column_stack([counts["n_words"], *signals])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from the text of at most ``max_examples`` labelled documents.

    Examples are sampled by id hash, so the model does not depend on partitioning. Multiple labels for a document
    are averaged, and documents are deduplicated by id. With no training examples, all scores are 0.5.
    """
    sampled_labels = bounded_sample(
        mean_quality_by_document(labels), "doc_id", max_examples
    )
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features = map_texts(
        labelled_docs,
        "text",
        lambda texts: list(feature_matrix(texts).T),
        feature_schema,
    )
    examples = features.groupBy("doc_id").agg(
        F.min(struct("quality", *FEATURES)).alias("example")
    )
    table = examples.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_additive_model(matrix, table["quality"].to_numpy(), config)


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that ``text`` is high quality. Null is scored as empty text, with all features 0."""
    return make_text_udf(
        lambda texts: pa.array(model.probabilities(feature_matrix(texts))), "double"
    )(text_or_empty())


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every row, without a shuffle.

    Null ids and duplicate rows pass through, other columns are not read, and empty input returns no rows. Texts
    over a megabyte are processed in segments, using a few times their size in memory.
    """
    scored = docs.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_good_documents(
    docs: DataFrame, model: AdditiveModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, leaving all columns unchanged."""
    return docs.where(quality_score(model) >= threshold)
