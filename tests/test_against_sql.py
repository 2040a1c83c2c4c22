"""Compare each query with the DuckDB statement of the same name in its package's sql directory."""

from functools import partial
from importlib import import_module
from pathlib import Path

import pytest

import loadbay
from loadbay.parallel import run_concurrently
from tests.support import INPUT_SETTINGS, assert_equals_sql, get_query_plan

# Exclude the LLM corpus operators, which read different tables and have their own tests.
SQL_FILES = [
    sql_file
    for sql_file in sorted(Path(loadbay.__file__).parent.glob("*/sql/*.sql"))
    if sql_file.parent.parent.name != "llm"
]


def get_query_for_sql_file(sql_file):
    package_dir = sql_file.parent.parent
    modules = [
        f"loadbay.{package_dir.name}.{file.stem}"
        for file in package_dir.glob("[a-z]*.py")
    ]
    (query,) = {
        vars(import_module(module)).get(sql_file.stem) for module in modules
    } - {None}
    return query


@pytest.fixture(scope="module")
def inputs(request, spark):
    """Map each dataset directory to its own Spark session so the checks can run concurrently."""
    sessions = {}
    for dataset, settings in INPUT_SETTINGS.items():
        session = sessions[request.getfixturevalue(f"{dataset}_dir")] = (
            spark.newSession()
        )
        for name, value in settings.items():
            session.conf.set(name, value)
    return sessions


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda sql_file: sql_file.stem)
def test_query_matches_reference_sql(spark, inputs, statement):
    query = get_query_for_sql_file(statement)

    def check_query(data_dir, session):
        result_df = query(session, data_dir)
        plan = get_query_plan(result_df)
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "EvalPython",
        ):
            assert slow_operator not in plan
        assert_equals_sql(result_df, data_dir, statement.read_text(encoding="utf-8"))

    run_concurrently(spark, *(partial(check_query, *args) for args in inputs.items()))
