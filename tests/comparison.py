"""Test helpers for running DuckDB SQL, comparing rows regardless of order and reading output files."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: object) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in Path(str(data_dir)).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(_normalize_type(data_type.value_type))
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _normalize_schema(table: pa.Table) -> pa.Schema:
    return pa.schema(
        [(field.name, _normalize_type(field.type)) for field in table.schema]
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding errors do not change the row order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return table.cast(_normalize_schema(table)).sort_by(sort_keys)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_near_zero = 0 < abs(left) < 1e-18 and 0 < abs(right) < 1e-18
        return math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-300 if both_near_zero else 1e-13
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)}\n!=\n{_normalize_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in [
        name for name in actual.column_names if not actual[name].equals(expected[name])
    ]:
        pairs = enumerate(zip(actual[name].to_pylist(), expected[name].to_pylist()))
        mismatches = [
            index for index, (left, right) in pairs if not _is_close(left, right)
        ]
        assert (
            not mismatches
        ), f"{len(mismatches)} rows differ: {[table.take(mismatches[:1]).to_pylist() for table in (actual, expected)]}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_file_mtimes(folder: object) -> dict[str, int]:
    """Map each file under ``folder`` to its modification time, so that tests can detect writes."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(str(folder)).rglob("*")
        if path.is_file()
    }


def job_folder(work_dir: str, job: str) -> Path:
    """Return the job's workspace directory. Exactly one must exist."""
    (folder,) = (Path(work_dir) / job).iterdir()
    return folder


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read records from a directory of CSV part files without using Spark."""
    parts = sorted(folder.glob("part-*.csv"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]
