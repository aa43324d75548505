"""Ordering sessions by time, cutting subsets and validation splits, and hiding last clicks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from sessionrank import schemas
from sessionrank.config import FULL_SPLIT, SplitConfig
from sessionrank.functions.events import is_clickout, is_item_event, is_query
from sessionrank.functions.numbers import exact
from sessionrank.operators.ordering import NumberedRows, number_rows
from sessionrank.operators.skew import lookup, ensure_materialized
from sessionrank.schemas import EVENT_KEY, SESSION_KEY
from sessionrank.session import run_concurrently
from sessionrank.sources.session_layout import keeps_layout, transform_within_sessions

SPLITS = ("train", "validation", "test")

_START_ORDER = ["start_timestamp", "session_id"]


@keeps_layout
def filter_actions(log: DataFrame, action_types: Iterable[str]) -> DataFrame:
    """The events with one of the given actions."""
    return log.where(col("action_type").isin(*action_types))


def item_events(log: DataFrame, keep_null: bool = False) -> DataFrame:
    """The events that refer to an item id and, with ``keep_null``, those whose item is hidden."""
    return log.where(
        is_item_event() | isnull("reference") if keep_null else is_item_event()
    )


@keeps_layout
def open_queries(log: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """The distinct clickouts whose item has to be predicted, with what they show."""
    return log.where(is_query()).select(*keys, "impressions").dropDuplicates(list(keys))


def filter_by_sessions(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """All rows of the sessions that a table lists."""
    listed = ensure_materialized(sessions)
    return transform_within_sessions(
        log, lambda rows: lookup(rows, listed, SESSION_KEY, "left_semi")
    )


def sessions_having(log: DataFrame, condition: Column) -> DataFrame:
    """All rows of the sessions in which some event meets the condition."""
    return filter_by_sessions(log, log.where(condition).select(*SESSION_KEY).distinct())


def _session_boundary_aggs() -> list[Column]:
    return [
        F.max(when(is_clickout(), col("step"))).alias("last_clickout_step"),
        F.min(when(col("step") == 1, col("timestamp"))).alias("start_timestamp"),
    ]


def _is_rankable() -> Column:
    return isnotnull("last_clickout_step") & isnotnull("start_timestamp")


@keeps_layout
def _rankable_sessions(log: DataFrame) -> DataFrame:
    relevant = log.where(is_clickout() | (col("step") == 1))
    return (
        relevant.groupBy(*SESSION_KEY)
        .agg(*_session_boundary_aggs())
        .where(_is_rankable())
    )


def session_starts(log: DataFrame) -> NumberedRows:
    """The sessions that have both a clickout and a step 1, ranked by the time of that step."""
    return number_rows(_rankable_sessions(log), _START_ORDER, "start_rank")


def summarise_sessions(log: DataFrame) -> DataFrame:
    """Every session with its counts of distinct events and, if it has one, its rank in time."""
    events = log.select(
        *EVENT_KEY, "action_type", is_query().alias("is_query")
    ).distinct()
    sessions = events.groupBy(*SESSION_KEY).agg(
        count("*").alias("event_count"),
        count_if(is_clickout()).alias("clickout_count"),
        count_if("is_query").alias("query_count"),
        *_session_boundary_aggs(),
    )
    ranked = number_rows(
        sessions, [desc(_is_rankable()), *_START_ORDER], "start_rank"
    ).rows
    return ranked.withColumn("start_rank", when(_is_rankable(), col("start_rank")))


def earliest_sessions(log: DataFrame, fraction: float | None) -> NumberedRows:
    """The first ``fraction`` of ``session_starts``, with halves rounded to even; all for ``None``."""
    sessions, total = session_starts(log)
    if fraction is None:
        return NumberedRows(sessions, total)
    kept = round(total * exact(fraction))
    return NumberedRows(sessions.where(col("start_rank") <= kept), kept)


def earliest_rows(log: DataFrame, fraction: float | None) -> DataFrame:
    """All rows of the ``earliest_sessions``; the whole log for ``None``."""
    if fraction is None:
        return log
    return filter_by_sessions(log, earliest_sessions(log, fraction).rows)


def temporal_split(train: DataFrame, config: SplitConfig = FULL_SPLIT) -> DataFrame:
    """The kept training sessions, with ``is_validation``, ``last_clickout_step`` and ``masked``.

    The masked sessions are those with the smallest seeded hashes of their ids. That makes the sample
    exact in size and independent of how the log is ordered or stored.
    """
    sessions, total = earliest_sessions(train, config.subset_frac)
    training = round(total * (1 - exact(config.validation_frac or 0)))
    is_validation = (col("start_rank") > training).alias("is_validation")
    sessions = sessions.select("session_id", is_validation, "last_clickout_step")
    if config.mask_frac == 1:
        return sessions.withColumn("masked", col("is_validation"))
    lottery = [
        desc("is_validation"),
        xxhash64(lit(config.seed), "session_id"),
        "session_id",
    ]
    drawn = number_rows(sessions, lottery, "draw").rows
    winners = round((total - training) * exact(config.mask_frac))
    return drawn.withColumn("masked", col("draw") <= winners).drop("draw")


def mask_last_clickout(train: DataFrame, sessions: DataFrame) -> DataFrame:
    """The rows of ``temporal_split`` sessions, with each masked click moved into ``target``."""
    hidden = col("masked") & is_clickout() & (col("step") == col("last_clickout_step"))
    clicked = col("reference")
    listed = ensure_materialized(sessions)
    masking = {"target": when(hidden, clicked), "reference": when(~hidden, clicked)}
    return transform_within_sessions(
        train,
        lambda rows: lookup(rows, listed, SESSION_KEY, "inner").withColumns(masking),
    )


def validation_clickouts(
    train: DataFrame, config: SplitConfig = FULL_SPLIT
) -> DataFrame:
    """The clickouts of the validation sessions after masking, copies included."""
    return mask_last_clickout(
        train.where(is_clickout()), temporal_split(train, config).where("is_validation")
    )


def validation_queries(
    train: DataFrame, config: SplitConfig = FULL_SPLIT, keep: Sequence[str] = ()
) -> DataFrame:
    """The distinct queries of the validation split: event key, ``target`` and the ``keep`` columns."""
    return (
        validation_clickouts(train, config)
        .where(is_query())
        .select(*EVENT_KEY, "target", *keep)
        .distinct()
    )


@keeps_layout
def _as_modelling_log(log: DataFrame, is_train: bool) -> DataFrame:
    defaults = {"is_validation": lit(False), "target": lit(None).cast("string")}
    absent = {
        name: value for name, value in defaults.items() if name not in log.columns
    }
    return log.withColumns({"is_train": lit(is_train), **absent}).select(
        *schemas.PREPARED_LOG.names
    )


def split_training_log(train: DataFrame, config: SplitConfig = FULL_SPLIT) -> DataFrame:
    """The part of the modelling log that comes from the training log."""
    return _as_modelling_log(
        mask_last_clickout(train, temporal_split(train, config)), True
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """One log with ``is_train``, ``is_validation`` and ``target``, whether or not it was split."""
    return _as_modelling_log(train, True).unionByName(_as_modelling_log(test, False))


def prepare_sessions(
    train: DataFrame, test: DataFrame, config: SplitConfig = FULL_SPLIT
) -> DataFrame:
    """The modelling log: both logs, cut and masked as configured, still in epoch seconds.

    A subset keeps the earliest sessions of each log. A validation split keeps the training sessions
    that can be placed in time. With neither, only sessions without any clickout are left out.
    """
    train = schemas.enforce_schema(train, schemas.EVENTS, "training log")
    test = schemas.enforce_schema(test, schemas.EVENTS, "test log")
    if config.subset_frac is None and config.validation_frac is None:
        return sessions_having(union_splits(train, test), is_clickout()).select(
            *schemas.PREPARED_LOG.names
        )
    cuts = [
        lambda: split_training_log(train, config),
        lambda: earliest_rows(test, config.subset_frac),
    ]
    return union_splits(*run_concurrently(train.sparkSession, *cuts))


def timestamps_from_epoch(log: DataFrame) -> DataFrame:
    """Turn ``timestamp`` from epoch seconds into an instant."""
    return log.withColumn("timestamp", timestamp_seconds("timestamp"))


def to_epoch_seconds(log: DataFrame) -> DataFrame:
    """Turn ``timestamp`` from an instant back into epoch seconds."""
    return log.withColumn("timestamp", unix_seconds("timestamp"))


def split_name() -> Column:
    """The split that a row of the modelling log belongs to."""
    return (
        when(col("is_validation"), "validation")
        .when(col("is_train"), "train")
        .otherwise("test")
    )


@keeps_layout
def select_split(log: DataFrame, name: str) -> DataFrame:
    """One split of the modelling log, without the flags. On a saved log only its files are read."""
    if name not in SPLITS:
        raise ValueError(f"the splits are {SPLITS}")
    chosen = (col("is_train") == (name != "test")) & (
        col("is_validation") == (name == "validation")
    )
    return log.where(chosen).drop("is_train", "is_validation")
