"""Check that jobs with exact results match their reference SQL and use scalable physical plans."""

import importlib
import pkgutil
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

import sessionrank
from sessionrank.jobs import discover_jobs, get_job_defaults
from tests.comparison import assert_same_rows, physical_plan, run_sql

JOBS = discover_jobs()
SQL = {
    name.lower(): sql
    for module in pkgutil.walk_packages(sessionrank.__path__, "sessionrank.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}

# SparkSession and data fixtures per scenario. The edge-case ("odd") tables exercise the large-data code paths.
SCENARIOS = {
    "given": ("spark", "small_dir"),
    "odd": ("strained_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}

# Matches cross joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\([^,]* (ASC|DESC)"
)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[dict[tuple, Future]]:
    """Yield a future per selected job and scenario. Small jobs mostly wait on Spark, so they run concurrently."""

    def run_job(name: str, session, data_dir: str, work_dir: str):
        options = (
            {"work_dir": work_dir} if "work_dir" in get_job_defaults(JOBS[name]) else {}
        )
        result_df = JOBS[name](session, data_dir, **options)
        assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(result_df))
        return result_df.toArrow()

    def init_with_plan_check(writer: DataFrameWriter, df) -> None:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(df))
        original_init(writer, df)

    original_init = DataFrameWriter.__init__
    patch = pytest.MonkeyPatch()
    patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
    request.addfinalizer(patch.undo)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["setting"], case["name"]): pool.submit(
            run_job,
            case["name"],
            *map(request.getfixturevalue, SCENARIOS[case["setting"]]),
            str(tmp_path_factory.mktemp("job")),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("setting", SCENARIOS)
def test_job_matches_sql(request, results, setting, name):
    expected = run_sql(SQL[name], request.getfixturevalue(SCENARIOS[setting][1]))
    assert expected.num_rows or setting == "empty"
    assert_same_rows(results[setting, name].result(), expected)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL])
@pytest.mark.parametrize("setting", ["empty"])
def test_jobs_without_reference_sql_handle_empty_tables(results, setting, name):
    rows = results[setting, name].result().to_pylist()
    assert not any(
        isinstance(value, float) and value != 0
        for row in rows
        for value in row.values()
    )
