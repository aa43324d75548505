"""Predicates and time arithmetic on log events. Nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    pmod,
    regexp_extract,
    timestamp_seconds,
)

from sessionrank.schemas import CLICKOUT

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def is_digit_string(text: Column, max_length: int | None = None) -> Column:
    """Whether the text is one or more ASCII digits and nothing else."""
    return text.rlike(rf"\A[0-9]{{1,{max_length or ''}}}\z")


def is_clickout() -> Column:
    """Whether the event is a click on one of the items on screen."""
    return col("action_type") == CLICKOUT


def is_query() -> Column:
    """Whether the event is a clickout whose clicked item has to be predicted."""
    return is_clickout() & isnull("reference")


def is_item_event() -> Column:
    """Whether the event refers to an item id rather than to free text or nothing."""
    return is_digit_string(col("reference"))


def utc_day(epoch_seconds: str = "timestamp") -> Column:
    """The UTC date of an epoch time."""
    return date_from_unix_date(floor(col(epoch_seconds) / _SECONDS_PER_DAY).cast("int"))


def hour_start(epoch_seconds: str = "timestamp") -> Column:
    """The first instant of the UTC hour holding an epoch time."""
    return timestamp_seconds(
        floor(col(epoch_seconds) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def city_hour() -> Column:
    """The city crossed with the time of day: its name followed by the unpadded UTC hour."""
    hour = pmod(floor(col("timestamp") / _SECONDS_PER_HOUR), lit(24))
    return concat("city", hour.cast("string"))


def composite_key() -> Column:
    """User, session and step joined by underscores, for exports. It need not be unique, so never join on it."""
    return concat_ws("_", "user_id", "session_id", "step")


def split_composite_key(key: str) -> list[Column]:
    """Undo ``composite_key``. Any further underscores are taken to belong to the user id."""
    user_id, session_id, step = (
        regexp_extract(key, r"(?s)(.*)_(.*)_(.*)", group) for group in (1, 2, 3)
    )
    return [
        user_id.alias("user_id"),
        session_id.alias("session_id"),
        step.try_cast("int").alias("step"),
    ]
