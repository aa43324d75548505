"""Jobs that build, export and audit the modelling logs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sessionrank.config import FULL_SPLIT, NO_SPLIT, SMALL_SPLIT, SplitConfig
from sessionrank.functions.frames import union_non_null, union_with_source
from sessionrank.operators import quality, sessions
from sessionrank.operators.catalogue import Vocabulary, flag_arrays, multi_hot, to_wide
from sessionrank.operators.layout import default_bucket_count, write_bucketed_log
from sessionrank.plans.job import job
from sessionrank.schemas import EVENT_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources import csv_files
from sessionrank.sources.session_layout import (
    get_layout_or_log,
    read_layout,
    stage_log,
    transform_within_sessions,
)
from sessionrank.sources.tables import ITEMS, TEST, TRAIN, Tables
from sessionrank.sources.workspace import Workspace

HALF_MASKED = SplitConfig(mask_frac=0.5)

CATALOGUE_DATASET = "df_metadata"
FULL_LOG_DATASET = "df_sessions_full"
SMALL_LOG_DATASET = "df_sessions_small"


def _modelling_log(tables: Tables, split: SplitConfig) -> DataFrame:
    return sessions.timestamps_from_epoch(
        sessions.prepare_sessions(tables[TRAIN], tables[TEST], split)
    )


def _summarise_both_logs(
    tables: Tables, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train, test = run_concurrently(
        tables.spark, lambda: summarise(tables[TRAIN]), lambda: summarise(tables[TEST])
    )
    return union_with_source(train, test)


def staged_split_log(
    workspace: Workspace, tables: Tables, split: SplitConfig, with_prices: bool = False
) -> DataFrame:
    """Stage the split training log in an experiment's workspace, dropping columns that no scorer reads."""
    unused_columns = (
        ["current_filters"] if with_prices else ["current_filters", "prices"]
    )

    def build() -> DataFrame:
        return transform_within_sessions(
            sessions.split_training_log(tables[TRAIN], split),
            lambda df: df.drop(*unused_columns),
        )

    return stage_log(workspace, "split_log", build, partition_by=["is_validation"])


@job
def lay_out_session_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write both logs bucketed and sorted by session, so later jobs avoid recounting and reshuffling them.

    Jobs with the same ``work_dir`` read the bucketed layout instead of the raw log until the source files change.
    Returns session and row counts per log, both for bucketed sessions and for long sessions stored separately.
    """
    tables = Tables(spark, data_dir, work_dir)

    def bucket_and_summarise(name: str) -> DataFrame:
        layout_dir = tables.layout_folder(name)
        raw_log = tables.as_delivered(name)
        log = read_layout(layout_dir)
        if log is None or buckets not in (None, get_layout_or_log(log).buckets):
            log = write_bucketed_log(
                raw_log, layout_dir, buckets or default_bucket_count(raw_log)
            )
        parts = [
            (False, get_layout_or_log(log).short),
            (True, get_layout_or_log(log).long),
        ]
        session_sizes = [
            df.groupBy(lit(is_long), "session_id").count()
            for is_long, df in parts
            if df is not None
        ]
        grouped = union_non_null(
            *[df.toDF("is_long", "session_id", "rows") for df in session_sizes]
        ).groupBy("is_long")
        aggregations = {
            "session_count": count("*"),
            "row_count": F.sum("rows"),
            "longest_session": F.max("rows"),
        }
        return grouped.agg(
            *[expr.alias(column) for column, expr in aggregations.items()]
        )

    return union_with_source(
        *run_concurrently(
            spark,
            lambda: bucket_and_summarise(TRAIN),
            lambda: bucket_and_summarise(TEST),
        )
    )


@job
def prepare_full_log(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitConfig = FULL_SPLIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Split training sessions by time, mask the last validation clicks, and append the test log.

    The output is partitioned by split so that each split can be read independently. It is reused until the
    parameters or the input change.
    """
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("modelling_log", [TRAIN, TEST], split)
    return workspace.stage(
        "log",
        lambda: _modelling_log(tables, split),
        partition_by=["is_train", "is_validation"],
    )


@job
def prepare_small_log(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitConfig = SMALL_SPLIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the development log: the earliest 5% of clickout sessions, with its own validation split."""
    return prepare_full_log(spark, data_dir, split=split, work_dir=work_dir)


@job
def prepare_submission_log(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build the log for a final run: every session with a clickout, with no masking."""
    return prepare_full_log(spark, data_dir, split=NO_SPLIT, work_dir=work_dir)


class CommonDatasets(NamedTuple):
    """Shared CSV exports. Each is written on first use and rewritten if a previous write was incomplete."""

    tables: Tables

    def catalogue(self) -> DataFrame:
        """Read the catalogue CSV with one flag column per property, exporting it first if needed."""
        spark = self.tables.spark
        path = self.tables.workspace("common_datasets", [ITEMS]).path(
            f"{CATALOGUE_DATASET}.csv"
        )
        if not csv_files.is_complete(spark, path):
            vocabulary = Vocabulary.fit(self.tables[ITEMS])
            csv_files.write_wide_items(
                to_wide(multi_hot(self.tables[ITEMS], vocabulary), vocabulary), path
            )
        return csv_files.read_wide_items(spark, path)

    def log(self, name: str, split: SplitConfig) -> DataFrame:
        """Read a modelling log CSV, exporting it first if needed."""
        spark = self.tables.spark
        path = self.tables.workspace("common_datasets", [TRAIN, TEST], split).path(
            f"{name}.csv"
        )
        if not csv_files.is_complete(spark, path):
            csv_files.write_csv(_modelling_log(self.tables, split), path)
        return csv_files.read_prepared_sessions(spark, path)


@job
def export_common_datasets(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the encoded catalogue, the full log and the development log as CSV for other tools.

    Reads each export back and returns its counts of rows, columns, distinct ids, and set flags or non-null targets.
    """
    datasets = CommonDatasets(Tables(spark, data_dir, work_dir))
    wide_df, full_log, small_log = run_concurrently(
        spark,
        datasets.catalogue,
        lambda: datasets.log(FULL_LOG_DATASET, FULL_SPLIT),
        lambda: datasets.log(SMALL_LOG_DATASET, SMALL_SPLIT),
    )

    def summarise(
        name: str,
        column_count: int,
        df: DataFrame,
        id_column: str,
        filled_count_expr: str,
    ) -> DataFrame:
        counts_by_id = df.groupBy(id_column).agg(
            count("*").alias("rows"), F.expr(filled_count_expr).alias("filled")
        )
        return counts_by_id.selectExpr(
            f"'{name}' AS dataset",
            "coalesce(sum(rows), 0) AS row_count",
            f"{column_count} AS column_count",
            "count(*) AS id_count",
            "coalesce(sum(filled), 0) AS filled_count",
        )

    return (
        summarise(
            CATALOGUE_DATASET,
            len(wide_df.columns),
            flag_arrays(wide_df),
            "item_id",
            "sum(size(array_remove(flags, 0)))",
        )
        .unionByName(
            summarise(
                FULL_LOG_DATASET,
                len(full_log.columns),
                full_log,
                "session_id",
                "count(target)",
            )
        )
        .unionByName(
            summarise(
                SMALL_LOG_DATASET,
                len(small_log.columns),
                small_log,
                "session_id",
                "count(target)",
            )
        )
    )


@job
def split_audit(
    spark: SparkSession, data_dir: str, *, split: SplitConfig = FULL_SPLIT
) -> DataFrame:
    """Count rows, sessions, clickouts, masked clicks and targets in each split to validate the prepared log."""
    tables = Tables(spark, data_dir)
    return quality.audit_splits(
        sessions.prepare_sessions(tables[TRAIN], tables[TEST], split)
    )


@job
def validation_targets(
    spark: SparkSession, data_dir: str, *, split: SplitConfig = FULL_SPLIT
) -> DataFrame:
    """Return each validation query's masked click, the ground truth for evaluating scorers."""
    return sessions.validation_queries(Tables(spark, data_dir)[TRAIN], split)


@job
def mask_sampled_clickouts(
    spark: SparkSession, data_dir: str, *, split: SplitConfig = HALF_MASKED
) -> DataFrame:
    """Mask the last click in a seeded, exact 50% sample of validation sessions, and return all last clicks."""
    clickouts = sessions.validation_clickouts(Tables(spark, data_dir)[TRAIN], split)
    return (
        clickouts.where("step = last_clickout_step")
        .select(*EVENT_KEY, "masked", "reference", "target")
        .distinct()
    )


@job
def session_start_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session and compute the start-time rank used to select subsets and splits."""
    return _summarise_both_logs(Tables(spark, data_dir), sessions.summarise_sessions)


@job
def event_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each log that would silently change splits, examples or metrics."""
    tables = Tables(spark, data_dir)
    items = tables[ITEMS]
    return _summarise_both_logs(tables, lambda log: quality.count_faults(log, items))


@job
def approx_log_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, sessions and items per day, to size splits and models before a run."""
    return quality.estimate_cardinalities(Tables(spark, data_dir).both_logs())
