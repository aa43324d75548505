"""Jobs that validate, explode, filter and complete scorers' prediction files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from sessionrank.config import SMALL_SPLIT, DEFAULT_CONFIDENCE, ConfidenceConfig
from sessionrank.functions.frames import literal
from sessionrank.operators import predictions, submissions
from sessionrank.operators.candidates import has_impressions
from sessionrank.operators.sessions import earliest_sessions, open_queries
from sessionrank.plans.job import job
from sessionrank.schemas import POOL_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources.prediction_files import (
    read_prediction_folder,
    write_prediction_folder,
)
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import OUTPUTS, TEST, Tables


@job
def check_prediction_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count valid and invalid rows per file, and quarantine the rows that would break blending."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("check_prediction_files", [OUTPUTS])
    outputs = read_prediction_folder(
        spark, tables.prediction_folder(workspace), keep_unreadable=True
    )
    outputs = materialize(predictions.parse_predictions(outputs))
    status_counts, _ = run_concurrently(
        spark,
        lambda: workspace.save("row_states", predictions.count_rows_by_status(outputs)),
        lambda: workspace.save("quarantine", predictions.filter_rejected(outputs)),
    )
    return status_counts


@job
def rank_prediction_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode prediction files into one row per recommended item, with its rank and normalised score."""
    rescaled = predictions.rescale_pools(
        predictions.filter_well_formed(Tables(spark, data_dir)[OUTPUTS])
    )
    ranked = predictions.rank_entries(
        predictions.with_pool_columns(rescaled, "total_score")
    )
    score_expr = "coalesce(get(given_scores, position - 1), score) AS score"
    return predictions.normalize_scores(ranked, "total_score").selectExpr(
        *POOL_KEY,
        "rank",
        "position",
        "item_id",
        score_expr,
        "share",
        "1 / rank AS reciprocal_rank"
    )


@job
def confident_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: ConfidenceConfig = DEFAULT_CONFIDENCE,
    work_dir: str | None = None
) -> DataFrame:
    """Return each scorer's queries whose maximum or total score passes its confidence threshold.

    For each input file, the well-formed rows of queries that pass on maximum score are written to a new file.
    """
    tables = Tables(spark, data_dir, work_dir)
    outputs = tables[OUTPUTS]
    pool_stats, file_names = run_concurrently(
        spark,
        lambda: predictions.summarise_pools(
            predictions.filter_well_formed(outputs), confidence
        ),
        lambda: predictions.file_names(outputs),
    )
    output_dir = tables.workspace("confident_queries", [OUTPUTS], confidence).path(
        "confident"
    )
    write_prediction_folder(
        predictions.filter_by_pools(outputs, pool_stats.where("by_max")),
        output_dir,
        file_names,
    )
    columns = [
        *POOL_KEY,
        "entry_count",
        "best_score",
        "total_score",
        "by_max",
        "by_mass",
    ]
    return pool_stats.where("by_max OR by_mass").select(*columns)


@job
def extract_subset_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    subset_frac: float = SMALL_SPLIT.subset_frac,
    work_dir: str | None = None
) -> DataFrame:
    """Filter full prediction files to the test sessions in the development subset."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace(
        "extract_subset_predictions", [TEST, OUTPUTS], subset_frac
    )
    outputs = tables[OUTPUTS]
    subset = materialize(
        submissions.restrict_predictions(
            outputs, earliest_sessions(tables[TEST], subset_frac).rows
        )
    )
    input_counts = predictions.rows_per_file(outputs)
    subset_counts = predictions.rows_per_file(subset)
    write_prediction_folder(subset, workspace.path("subset"), files=input_counts)
    workspace.report(
        "rows",
        {
            name: {"before": count, "after": subset_counts.get(name, 0)}
            for name, count in input_counts.items()
        },
    )
    return subset


@job
def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test query coverage per file: scored, all-zero, missing, mismatched and surplus query counts."""
    tables = Tables(spark, data_dir)
    return submissions.coverage(
        tables[OUTPUTS],
        predictions.file_names(tables[OUTPUTS]),
        open_queries(tables[TEST]),
    )


@job
def complete_submissions(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build a complete submission from each scorer's partial predictions, falling back to impression order."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("complete_submissions", [TEST, OUTPUTS])
    file_names = predictions.file_names(tables[OUTPUTS])
    queries = open_queries(tables[TEST])
    completed = materialize(submissions.complete(tables[OUTPUTS], file_names, queries))
    output_dir = workspace.path("submissions")
    write_prediction_folder(completed.drop("fallback"), output_dir)
    expected = queries.where(has_impressions()).withColumn(
        "file_name", explode(literal(file_names, "array<string>"))
    )
    workspace.report(
        "reconciliation",
        submissions.reconcile(
            read_prediction_folder(spark, output_dir), expected, POOL_KEY
        ),
    )
    return completed
