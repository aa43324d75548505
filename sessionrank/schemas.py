"""Schemas, keys and constants for the clickstream data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_KEY = ["user_id", "session_id", "timestamp", "step"]
SESSION_KEY = ["session_id"]
PREPARED_SESSION_KEY = ["is_train", "session_id"]
SESSION_ORDER = ["step", "timestamp", "user_id"]
CONTEXT_COLUMNS = ["platform", "city", "device"]
LINE_KEY = ["file_name", "line_no"]
POOL_KEY = ["file_name", *EVENT_KEY]

CLICKOUT = "clickout item"

# The five action types whose items represent a session's preferences, in feature-block order.
FACET_ACTIONS = {
    "img": "interaction item image",
    "cout": CLICKOUT,
    "rat": "interaction item rating",
    "info": "interaction item info",
    "deal": "interaction item deals",
}

ENSEMBLE_FILE = "ensemble.csv"
# Corrupt record column: the raw text of a prediction row that does not match its file's header, otherwise null.
UNREADABLE_ROW = "unreadable_row"


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_TEXT = StringType()
_KEY_TYPES = dict(
    user_id=_TEXT, session_id=_TEXT, timestamp=LongType(), step=IntegerType()
)
_EVENT_TYPES = dict(
    _KEY_TYPES,
    action_type=_TEXT,
    reference=_TEXT,
    platform=_TEXT,
    city=_TEXT,
    device=_TEXT,
    current_filters=_TEXT,
    impressions=_TEXT,
    prices=_TEXT,
)

EVENTS = _struct(**_EVENT_TYPES)
PREPARED_LOG = _struct(
    **dict(_EVENT_TYPES, timestamp=TimestampType()),
    is_train=BooleanType(),
    is_validation=BooleanType(),
    target=_TEXT,
)
ITEMS = _struct(item_id=LongType(), properties=_TEXT)
SUBMISSION = _struct(**_KEY_TYPES, item_recommendations=_TEXT)
PREDICTIONS = _struct(**_KEY_TYPES, item_recommendations=_TEXT, item_probs=_TEXT)
MODEL_OUTPUTS = _struct(
    file_name=_TEXT, **_KEY_TYPES, item_recommendations=_TEXT, item_probs=_TEXT
)
DELIVERED_LINES = _struct(file_name=_TEXT, line_no=LongType(), raw_line=_TEXT)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the schema's columns from ``df`` in order, raising ``SchemaError`` if any is missing or mistyped."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return df if df.columns == schema.names else df.select(*schema.names)
