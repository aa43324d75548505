"""Daily expanding-window backtest, with all daily models built in one query plan rather than in a loop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lead, sequence

from sessionrank.functions.events import utc_day
from sessionrank.functions.frames import collect_at_most, create_local_dataframe
from sessionrank.models.bayes.features import FeatureSpace
from sessionrank.models.bayes.model import BayesModel, count_features
from sessionrank.models.bayes.scoring import rank_queries
from sessionrank.operators.evaluation import hit_reciprocal_rank
from sessionrank.operators.skew import lookup
from sessionrank.sources.scratch import materialize

_MAX_DAYS = 100_000


def _daily_example_counts(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return the days with examples (indexed from 0, with daily and prior example counts) and the number of days."""
    days, train_count = [], 0
    for event_day, count in sorted(
        collect_at_most(examples.groupBy("event_day").count(), _MAX_DAYS, "days")
    ):
        days.append((event_day, len(days), train_count, count))
        train_count += count
    schema = "event_day date, day int, train_count bigint, example_count bigint"
    return create_local_dataframe(examples.sparkSession, days, schema), len(days)


def _cumulative_counts_by_day(examples: DataFrame, day_count: int) -> DataFrame:
    """Forward-fill each cumulative count from the day after it changes through the day of its next change."""
    window = Window.partitionBy("item_id", "feature").orderBy("day")
    window_columns = {
        "example_count": F.sum("example_count").over(window),
        "next_change": lead("day", 1, day_count - 1).over(window),
    }
    daily = count_features(
        examples.where(col("day") < day_count - 1), ["day"]
    ).withColumns(window_columns)
    return daily.withColumn(
        "day", explode(sequence(col("day") + 1, "next_change"))
    ).drop("next_change")


def daily_backtest(log: DataFrame, space: FeatureSpace) -> DataFrame:
    """Compute the MRR of each UTC day's clicks using a model trained on all earlier days."""
    examples = materialize(
        space.examples(log, ["impressions"]).withColumn("event_day", utc_day())
    )
    calendar, day_count = _daily_example_counts(examples)
    examples = lookup(examples, calendar.select("event_day", "day"), "event_day").drop(
        "event_day"
    )
    models = BayesModel(
        _cumulative_counts_by_day(examples, day_count),
        space.size,
        space.config.smoothing,
    )
    ranked = rank_queries(
        examples.withColumnRenamed("y", "target"),
        models.profiles(["day"]),
        ["day", "item_id"],
    )
    reciprocal_rank = hit_reciprocal_rank()
    metrics = ranked.groupBy("day").agg(
        F.count(reciprocal_rank).alias("hit_count"), avg(reciprocal_rank).alias("mrr")
    )
    return calendar.join(metrics, "day", "left").fillna({"hit_count": 0}).drop("day")
