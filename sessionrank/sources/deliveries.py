"""Parse incoming CSV lines into typed rows, with a rejection reason for each invalid line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_csv, isnull, max_by, struct, when
from pyspark.sql.types import StructType

from sessionrank import schemas
from sessionrank.functions.events import is_digit_string
from sessionrank.functions.frames import evaluate_once
from sessionrank.schemas import LINE_KEY
from sessionrank.sources.csv_files import DIALECT

OK = "ok"

_OPTIONAL_EVENT_FIELDS = ("reference", "current_filters", "impressions", "prices")

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _parse_records(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Drop empty and header lines, and parse the rest into a ``record`` struct of strings (null if malformed).

    Spark's CSV parser silently repairs unescaped quotes, so each line is validated against a regex first.
    """
    line = col("raw_line")
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(field_names) - 1}}}\z"
    )
    record = from_csv(
        line, ", ".join(f"{name} string" for name in field_names), DIALECT
    )
    return evaluate_once(
        lines_df.where(~line.isin("", ",".join(field_names))),
        record=when(is_well_formed, record),
    )


def _cast_records(
    records_df: DataFrame, status: Column, schema: StructType
) -> DataFrame:
    typed_cols = [
        when(
            col("status") == OK, col(f"record.{field.name}").try_cast(field.dataType)
        ).alias(field.name)
        for field in schema
    ]
    return evaluate_once(records_df, status=status).select(
        *LINE_KEY, "status", "raw_line", *typed_cols
    )


def parse_event_lines(lines_df: DataFrame) -> DataFrame:
    """Parse event lines into a validation ``status`` and twelve typed columns, populated only for ``ok`` rows."""
    required_cols = [
        f"record.{name}"
        for name in schemas.EVENTS.names
        if name not in _OPTIONAL_EVENT_FIELDS
    ]
    step = col("record.step")
    has_valid_numbers = (
        is_digit_string(col("record.timestamp"), 10)
        & is_digit_string(step, 9)
        & (step.try_cast("int") != 0)
    )
    status = (
        when(isnull("record"), "malformed")
        .when(
            expr(" OR ".join(f"{name} IS NULL" for name in required_cols)),
            "missing_field",
        )
        .when(has_valid_numbers, OK)
        .otherwise("bad_number")
    )
    return _cast_records(
        _parse_records(lines_df, schemas.EVENTS.names), status, schemas.EVENTS
    )


def parse_item_lines(lines_df: DataFrame) -> DataFrame:
    """Parse item lines into a validation ``status``, plus ``item_id`` and ``properties`` for ``ok`` rows."""
    has_valid_id = is_digit_string(col("record.item_id"), 18)
    status = (
        when(isnull("record"), "malformed")
        .when(has_valid_id, OK)
        .otherwise("bad_number")
    )
    return _cast_records(
        _parse_records(lines_df, schemas.ITEMS.names), status, schemas.ITEMS
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines with their file name, line number and parsed fields."""
    return parsed_df.where(col("status") == OK).drop("status", "raw_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their file name, line number, rejection reason and raw text."""
    return parsed_df.where(col("status") != OK).select(*LINE_KEY, "status", "raw_line")


def deduplicate_lines(accepted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last record ordered by file name, then line number."""
    latest_record = max_by(struct(*accepted_df.columns), struct(*LINE_KEY))
    return accepted_df.groupBy(*keys).agg(latest_record.alias("line")).select("line.*")
