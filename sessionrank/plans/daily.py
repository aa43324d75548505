"""Daily pipeline: ingest deliveries, update the model with their clicks, and score the open queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sessionrank.models.bayes.model import BayesModel
from sessionrank.models.bayes.scoring import score_queries
from sessionrank.operators.candidates import RANKED_COLUMNS, pack_predictions
from sessionrank.operators.catalogue import Catalogue
from sessionrank.operators.sessions import item_events
from sessionrank.plans import ingestion
from sessionrank.plans.bayes import UPDATED_MODEL, saved_model
from sessionrank.plans.job import job
from sessionrank.plans.outputs import RANKED_TABLE, submit
from sessionrank.schemas import EVENT_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources.scratch import materialize
from sessionrank.sources.tables import EVENT_LINES, ITEM_LINES, ITEMS, TEST, Tables


@job
def daily_delivery_run(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    work_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries, update the saved naive Bayes model with their clicks, and submit open-query predictions.

    The training log is read only if ``model_dir`` has no model yet. The base model is never modified: the update
    always applies the full merged log to it and is saved in the job's workspace. Reruns and interrupted runs
    therefore never double-count a click, and corrections to events or items propagate to their training examples.
    """
    tables = Tables(spark, data_dir, work_dir)

    def merge_events() -> DataFrame:
        events = item_events(
            ingestion.merge_delivered_events(spark, data_dir, work_dir=work_dir),
            keep_null=True,
        )
        return materialize(
            events.select(*EVENT_KEY, "action_type", "reference", "impressions")
        )

    def refresh_items() -> DataFrame:
        items = ingestion.refresh_item_catalogue(spark, data_dir, work_dir=work_dir)
        return materialize(items.select("item_id", "properties"))

    base, log, items = run_concurrently(
        spark,
        lambda: saved_model(tables, model_dir=model_dir),
        merge_events,
        refresh_items,
    )
    workspace = tables.workspace(
        "daily_delivery_run", [TEST, ITEMS, EVENT_LINES, ITEM_LINES], base.folder
    )
    vocabulary = base.space.catalogue.vocabulary
    feature_space = replace(base.space, catalogue=Catalogue.encode(items, vocabulary))

    def update_model() -> BayesModel:
        vocabulary.save(workspace)
        return base.model.update(feature_space.examples(log))

    model, queries = run_concurrently(
        spark,
        lambda: BayesModel.staged(workspace, UPDATED_MODEL, update_model),
        lambda: materialize(feature_space.queries(log)),
    )
    ranked = workspace.stage(
        RANKED_TABLE,
        lambda: score_queries(queries, model, "shown").select(
            *RANKED_COLUMNS, "cold_start"
        ),
    )
    submit(workspace, pack_predictions(ranked), log)
    return ranked
