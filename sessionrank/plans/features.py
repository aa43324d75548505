"""Feature engineering jobs that build model input from the event logs and the item catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from sessionrank.config import TrainingConfig
from sessionrank.functions.events import is_clickout
from sessionrank.functions.lists import split_pipe_non_empty
from sessionrank.operators import encoding, history, sequences
from sessionrank.operators.candidates import explode_prices, label_candidates
from sessionrank.operators.catalogue import (
    Catalogue,
    Vocabulary,
    attach_item_features,
    property_bitstring,
    item_properties,
    multi_hot,
)
from sessionrank.operators.custom_facets import SEARCH_FACETS, facet_features
from sessionrank.operators.facets import (
    Facets,
    assemble_features,
    filter_complete_profiles,
    decode_facets,
    session_facets,
)
from sessionrank.operators.prices import bin_item_prices
from sessionrank.operators.screens import shown_with_features
from sessionrank.operators.sessions import open_queries
from sessionrank.operators.skew import repartition_if_small
from sessionrank.plans.job import job
from sessionrank.schemas import CONTEXT_COLUMNS, EVENT_KEY, FACET_ACTIONS
from sessionrank.session import run_concurrently
from sessionrank.sources.scratch import materialize
from sessionrank.sources.session_layout import transform_within_sessions
from sessionrank.sources.tables import ITEMS, TEST, TRAIN, Tables

_CODE_COLUMNS = {
    "action_type": "action_code",
    "platform": "platform_code",
    "city": "city_code",
    "device": "device_code",
    "city_hour": "city_hour_code",
}


@job
def encode_item_catalogue(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Fit the property vocabulary, multi-hot encode each item's properties, and save both."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("encode_item_catalogue", [ITEMS])

    def encode_items() -> DataFrame:
        vocabulary = Vocabulary.staged(workspace, tables[ITEMS])
        flags = property_bitstring(vocabulary.size).alias("flags")
        return multi_hot(repartition_if_small(tables[ITEMS]), vocabulary).select(
            "item_id", "property_indices", flags
        )

    return workspace.stage("encoded_items", encode_items)


@job
def label_vocabularies(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Fit and save label encodings for actions, context columns and city-hours over the train and test logs."""
    tables = Tables(spark, data_dir, work_dir)
    labels = encoding.fit_label_encoding(
        tables.both_logs(), encoding.CATEGORIES_WITH_HOUR
    )
    return tables.workspace("label_vocabularies", [TRAIN, TEST]).save("labels", labels)


@job
def encode_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each event's categorical columns and add the price bin of its item."""
    log = Tables(spark, data_dir).both_logs()
    labels, price_bins = run_concurrently(
        spark,
        lambda: materialize(encoding.fit_label_encoding(log, list(_CODE_COLUMNS))),
        lambda: bin_item_prices(log),
    )
    events = log.select(
        "source", *EVENT_KEY, "reference", *encoding.CATEGORIES
    ).distinct()
    encoded = encoding.label_encode(events, labels, _CODE_COLUMNS)
    with_price_bins = attach_item_features(
        encoded, price_bins.select("item_id", "price_bin"), "reference"
    )
    return with_price_bins.select(
        "source", *EVENT_KEY, "reference", *_CODE_COLUMNS.values(), "price_bin"
    )


@job
def click_class_vocabulary(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build and save the vocabulary of items a click classifier can predict, with click counts per log."""
    tables = Tables(spark, data_dir, work_dir)
    classes = encoding.class_vocabulary(tables.both_logs())
    return tables.workspace("click_class_vocabulary", [TRAIN, TEST]).save(
        "classes", classes
    )


@job
def clickout_event_history(
    spark: SparkSession, data_dir: str, *, history_length: int | None = None
) -> DataFrame:
    """Pair each training clickout with its history of item events, numbered by distance from the clickout."""
    return history.event_history(Tables(spark, data_dir)[TRAIN], history_length)


@job
def training_examples(
    spark: SparkSession,
    data_dir: str,
    *,
    history_length: int = 3,
    work_dir: str | None = None
) -> DataFrame:
    """Build and save one example per labelled click: previous items, their properties, context and label."""
    tables = Tables(spark, data_dir, work_dir)
    clicks = history.clicks_with_history(tables[TRAIN], history_length, CONTEXT_COLUMNS)
    examples = history.with_lag_properties(clicks, tables[ITEMS], history_length)
    examples = examples.select(
        *EVENT_KEY, "y", *history.lag_columns(history_length), *CONTEXT_COLUMNS
    )
    return tables.workspace("training_examples", [TRAIN, ITEMS], history_length).save(
        "examples", examples
    )


@job
def scoring_examples(
    spark: SparkSession, data_dir: str, *, history_length: int = 3
) -> DataFrame:
    """Build the model input for each test query, flagging queries without history as cold starts."""
    tables = Tables(spark, data_dir)
    queries = history.queries_with_history(
        tables[TEST], history_length, CONTEXT_COLUMNS
    )
    shown_items = split_pipe_non_empty("impressions").alias("shown_items")
    examples = history.with_lag_properties(queries, tables[ITEMS], history_length)
    return examples.select(
        *EVENT_KEY,
        shown_items,
        *history.lag_columns(history_length),
        *CONTEXT_COLUMNS,
        "cold_start"
    )


@job
def labelled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per impression with its position, price, click label and property count."""
    tables = Tables(spark, data_dir)
    clickouts = tables.both_logs().where(is_clickout())
    clickouts = clickouts.select(
        "source", *EVENT_KEY, "reference", "impressions", "prices"
    )
    property_counts = item_properties(tables[ITEMS]).select(
        "item_id", size("properties").alias("property_count")
    )
    candidates = label_candidates(
        shown_with_features(
            clickouts, property_counts, lambda df: explode_prices(df.distinct())
        )
    )
    return candidates.select(
        "source", *EVENT_KEY, "position", "item_id", "price", "label", "property_count"
    )


@job
def clickout_facet_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    facets: Facets = FACET_ACTIONS,
    complete_only: bool = False
) -> DataFrame:
    """Aggregate the item properties of earlier session interactions for each training clickout and facet.

    ``complete_only`` keeps only clickouts preceded by at least one event of every facet.
    """
    tables = Tables(spark, data_dir)
    log = tables[TRAIN]
    catalogue = Catalogue.encode(tables[ITEMS])
    clickouts = transform_within_sessions(
        log, lambda df: df.where(is_clickout()).select(*EVENT_KEY)
    )
    profiles = session_facets(log, clickouts, catalogue, facets=facets)
    return decode_facets(
        filter_complete_profiles(profiles) if complete_only else profiles,
        catalogue,
        facets,
    )


@job
def export_custom_facets(
    spark: SparkSession,
    data_dir: str,
    *,
    facets: Facets = SEARCH_FACETS,
    work_dir: str | None = None
) -> DataFrame:
    """Save the mean features of earlier session events for each clickout and user-defined facet.

    Each facet pairs a name with a ``Facet``: an action type and a function that preprocesses its events. A facet
    without that function uses the property flags of the event's item. The default facets are the active filters, the
    selected sort orders, and the position and price of earlier clicks. The output is partitioned by ``source``.
    """
    tables = Tables(spark, data_dir, work_dir)
    log = tables.both_logs()
    items = tables[ITEMS] if ITEMS in tables else None
    features = facet_features(
        log, log.where(is_clickout()), facets, items, ["source", "session_id"]
    )
    features = features.select(
        "source", *EVENT_KEY, "facet", "feature", "event_count", "value"
    )
    workspace = tables.workspace("export_custom_facets", [TRAIN, TEST], list(facets))
    return workspace.save("features", features, partition_by=["source"])


@job
def candidate_feature_vectors(
    spark: SparkSession, data_dir: str, *, facets: Facets = FACET_ACTIONS
) -> DataFrame:
    """Assemble the regression model's sparse feature vector for each candidate item of each test query."""
    tables = Tables(spark, data_dir)
    log = tables[TEST]
    catalogue = Catalogue.encode(tables[ITEMS])
    vectors = assemble_features(
        session_facets(log, open_queries(log), catalogue, facets=facets),
        catalogue,
        facets,
    )
    return vectors.select(
        *EVENT_KEY,
        "position",
        "item_id",
        "vector_size",
        "feature_indices",
        "feature_values"
    )


@job
def export_session_sequences(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Save the vocabulary and each session's labelled sequence of property vectors, partitioned by ``source``."""
    tables = Tables(spark, data_dir, work_dir)
    workspace = tables.workspace("export_session_sequences", [TRAIN, TEST, ITEMS])
    catalogue = Catalogue.staged(workspace, tables[ITEMS])
    session_keys = ["source", "session_id"]
    sequence_parts = sequences.build_sequences(
        tables.both_logs(), catalogue, session_keys
    )
    return sequences.join_parts(
        workspace.save("sequences", sequence_parts, partition_by=["source"]),
        session_keys,
    )


@job
def padded_sequence_tensors(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = TrainingConfig.sequence_length
) -> DataFrame:
    """Truncate or pad training sequences to a fixed length and normalise along the time axis for neural networks."""
    tables = Tables(spark, data_dir)
    catalogue = Catalogue.encode(tables[ITEMS])
    truncated = sequences.recent_sequences(tables[TRAIN], catalogue, sequence_length)
    return sequences.pad_sequences(
        truncated, sequence_length, catalogue.vocabulary.size
    )
