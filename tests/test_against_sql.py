"""Check that every query with reference SQL returns exactly the same result as DuckDB."""

import re
import sys
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

from marquee.cli import commands
from tests.comparing import assert_same_table, run_sql
from tests.limits import lowered_limits

QUERIES = commands()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - REFERENCE_SQL.keys())

COMMAND_DOCS_PATH = Path(__file__).parents[1] / "docs" / "commands.md"
DOCUMENTED_COLUMNS = dict(
    re.findall(
        r"^### (\w+)$.*?^Columns: `(.*?)`$",
        COMMAND_DOCS_PATH.read_text("utf-8"),
        re.M | re.S,
    )
)

# Maps each scenario to (data directory fixture, whether to lower the size limits).
INPUTS = {
    "sample tables": ("small_dir", False),
    "awkward rows": ("awkward_dir", False),
    "awkward rows with small limits": ("awkward_dir", True),
    "empty tables": ("empty_dir", False),
}


def run_and_check_columns(spark, name: str, data_dir: str):
    result = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == " ".join(
        DOCUMENTED_COLUMNS[name].split()
    )
    return result


def run_selected(
    request: pytest.FixtureRequest, query_names, action
) -> dict[str, Future]:
    """Run ``action`` for each query selected by pytest, concurrently because small queries mostly wait."""
    selected = {
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(action, name) for name in query_names if name in selected
        }


@pytest.fixture(scope="module", params=INPUTS)
def comparisons(spark, request):
    dir_fixture, use_lowered_limits = INPUTS[request.param]
    data_dir = request.getfixturevalue(dir_fixture)

    def check_query(name):
        result = run_and_check_columns(spark, name, data_dir)
        assert_same_table(result, run_sql(REFERENCE_SQL[name], data_dir))
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
            if node in plan
        ]

    with lowered_limits(spark) if use_lowered_limits else nullcontext():
        return run_selected(request, REFERENCE_SQL, check_query)


@pytest.fixture(scope="module")
def sizes_without_input(spark, request, empty_dir):
    return run_selected(
        request,
        QUERIES_WITHOUT_SQL,
        lambda name: run_and_check_columns(spark, name, empty_dir).count(),
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_handle_empty_tables(sizes_without_input, query):
    expected_counts = {
        "random_split_summary": 2,
        "model_comparison": 4,
        "tune_factor_model": 4,
    }
    expected_counts |= {"batch_recommender_job": 1, "temporal_holdout_metrics": 1}
    assert sizes_without_input[query].result() == expected_counts.get(query, 0)
