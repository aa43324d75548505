"""The naive Bayes model, stored as example counts per class and feature."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from sessionrank.functions.frames import union_non_null
from sessionrank.models.bayes.features import FeatureSpace
from sessionrank.operators.catalogue import Vocabulary
from sessionrank.operators.skew import (
    repartition_packed_rows,
    split_by_hot_keys,
    find_hot_keys,
    is_small,
    lookup,
    ensure_materialized,
    estimate_explode_partitions,
)
from sessionrank.sources.workspace import Workspace

# Sentinel feature added to every example, so its count equals the class size.
CLASS_COUNT_FEATURE = -1

_FEATURE_COUNT_COLUMNS = ["feature", "example_count"]


def count_features(
    examples: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count examples by class ``item_id`` and ``feature``. A ``weight`` of -1 subtracts an example.

    A large log repeats the same item-to-item transition many times, so identical examples are aggregated
    before their features are exploded. Large inputs are partitioned by class first, so the exploded rows
    need no shuffle; only hot classes too large for one task skip this repartitioning.
    """
    keys = [*by, "item_id"]

    def count(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy(*keys, "features").agg(
            F.sum("weight").alias("example_count")
        )
        return merge_counts(
            aggregated.withColumn(
                "feature", explode(array_append("features", CLASS_COUNT_FEATURE))
            ),
            by,
        )

    examples = examples.selectExpr(
        *by, "y AS item_id", "features", f"{weight} AS weight"
    )
    if is_small(examples):
        return count(examples)
    examples = ensure_materialized(examples)
    regular, skewed = split_by_hot_keys(
        examples,
        keys,
        find_hot_keys(examples, keys),
        estimate_explode_partitions(examples, F.size("features")),
    )
    return union_non_null(
        count(regular).sortWithinPartitions(*keys, "feature"),
        None if skewed is None else count(skewed),
    )


def merge_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts by class and feature."""
    return counts.groupBy(*by, "item_id", "feature").agg(
        F.sum("example_count").alias("example_count")
    )


def _pack_counts_by_class(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pack each batch's counts into one row of two arrays per class, then repartition by class."""
    keys = [*by, "item_id"]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "list") for name in _FEATURE_COUNT_COLUMNS])
            )
            yield from grouped.rename_columns(
                [*keys, *_FEATURE_COUNT_COLUMNS]
            ).to_batches()

    # Avoid ``collect_list``, which would sort and spill all of a task's counts.
    schema = f"{counts.select(*keys).schema.toNullable().toDDL()}, feature array<int>, example_count array<bigint>"
    packed = counts.selectExpr(
        *keys, "int(feature)", "bigint(example_count)"
    ).mapInArrow(pack_batches, schema)
    return repartition_packed_rows(packed, keys)


def decode_features(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Map the first lag's feature indices to ``property`` names; class-size rows get an empty string."""
    decoded = lookup(
        counts, vocabulary.table.withColumnRenamed("code", "feature"), "feature"
    )
    return decoded.fillna({"property": ""})


@dataclass(frozen=True)
class BayesModel:
    """A naive Bayes model defined by its non-zero ``counts``, total number of features and additive smoothing."""

    counts: DataFrame
    feature_count: int
    smoothing: float = 1.0

    @classmethod
    def fit(cls, examples: DataFrame, space: FeatureSpace) -> "BayesModel":
        return cls(count_features(examples), space.size, space.config.smoothing)

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "BayesModel":
        saved = workspace.latest(name)
        return cls(saved.read(), **saved.notes)

    @classmethod
    def staged(
        cls, workspace: Workspace, name: str, build: Callable[[], "BayesModel"]
    ) -> "BayesModel":
        """Load a saved model; build and save it first if there is none."""
        return (
            cls.load(workspace, name)
            if workspace.has(name)
            else build().save(workspace, name)
        )

    def save(self, workspace: Workspace, name: str) -> "BayesModel":
        """Save the model as a new version and return the reloaded model."""
        metadata = {"feature_count": self.feature_count, "smoothing": self.smoothing}
        return replace(self, counts=workspace.save(name, self.counts, notes=metadata))

    def update(self, examples: DataFrame) -> "BayesModel":
        """Return an incrementally updated model, equivalent to refitting on the old and new examples together."""
        # Both inputs are already aggregated, so each class has few rows.
        combined = self.counts.unionByName(count_features(examples))
        if is_small(combined):
            by_class = combined.repartition("item_id")
        else:
            by_class = _pack_counts_by_class(combined).select(
                "item_id", inline(arrays_zip(*_FEATURE_COUNT_COLUMNS))
            )
        return replace(self, counts=merge_counts(by_class))

    def class_sizes(self) -> DataFrame:
        """Return the number of examples in each class as ``class_size``."""
        totals = self.counts.where(col("feature") == CLASS_COUNT_FEATURE)
        return totals.select("item_id", col("example_count").alias("class_size"))

    def probabilities(self) -> DataFrame:
        """Return the counts with a ``probability``: the unsmoothed class prior or smoothed feature likelihood."""
        total = self.class_sizes().agg(F.sum("class_size")).first()[0]
        count = col("example_count")
        likelihood = (count + self.smoothing) / (col("class_size") + 2 * self.smoothing)
        probability = when(
            col("feature") == CLASS_COUNT_FEATURE, count / lit(total)
        ).otherwise(likelihood)
        return lookup(self.counts, self.class_sizes(), "item_id").withColumn(
            "probability", probability
        )

    def profiles(self, by: Sequence[str] = (), sizes: Sequence[int] = ()) -> DataFrame:
        """Return one row per class with the terms of its log joint probability, up to a shared constant.

        The log probability is ``bias``, plus ``unseen`` for each active feature, plus the ``gains`` entry for
        each active feature in the class's ``seen`` array. The bias accounts for all inactive features.

        Restricting the model to the first ``n`` features changes only its bias, which is added as a
        ``bias_n`` column for each ``n`` in ``sizes``.
        """
        if is_small(self.counts):
            classes = self.counts.groupBy(*by, "item_id").agg(
                collect_list(struct(*_FEATURE_COUNT_COLUMNS)).alias("entries")
            )
        else:
            aggregations = [
                flatten(collect_list(name)).alias(name)
                for name in _FEATURE_COUNT_COLUMNS
            ]
            classes = (
                _pack_counts_by_class(self.counts, by)
                .groupBy(*by, "item_id")
                .agg(*aggregations)
            )
            classes = classes.withColumn("entries", arrays_zip(*_FEATURE_COUNT_COLUMNS))
        classes = classes.selectExpr(
            *by,
            "item_id",
            "array_max(entries.example_count) AS class_size",
            f"sort_array(filter(entries, entry -> entry.feature != {CLASS_COUNT_FEATURE})) AS entries",
        )
        alpha = f"{self.smoothing}D"
        absent = f"(class_size + {alpha})"

        def build_bias_sql(size: int, entries: str) -> str:
            return f"""ln(class_size) + {size} * ln({absent} / ({absent} + {alpha}))
                + aggregate({entries}.example_count, 0D, (total, n) -> total + ln(({absent} - n) / {absent}))"""

        return classes.selectExpr(
            *by,
            "item_id",
            "class_size",
            f"{build_bias_sql(self.feature_count, 'entries')} AS bias",
            *[
                f"{build_bias_sql(n, f'filter(entries, entry -> entry.feature < {n})')} AS bias_{n}"
                for n in sorted(set(sizes))
            ],
            f"ln({alpha} / {absent}) AS unseen",
            "entries.feature AS seen",
            f"transform(entries.example_count, n -> ln((n + {alpha}) / ({absent} - n) * {absent} / {alpha})) AS gains",
        )
