"""Run every query against sample, edge-case and empty tables.

Each query must return its documented columns, avoid physical operators that do not scale,
and match its reference SQL, if any.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from aerogrid.queries.catalog import has_sql, get_named_queries, load_sql
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.compare import assert_matches_sql, connect, get_physical_plan
from tests.limits import as_if_large

QUERIES = get_named_queries()
QUERY_DOCS = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    """Yield the input directory, treating edge-case tables as large to force salting and shuffles."""
    if request.param == "sample":
        yield sample_dir
    elif request.param == "empty":
        yield write_empty_tables(tmp_path_factory.mktemp("empty"))
    else:
        with as_if_large(spark):
            yield write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def connection(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, because small jobs leave most cores idle."""
    tests = (item for item in request.session.items if item.function is test_query)
    selected = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result, result.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in selected}


def get_documented_columns(name):
    (line,) = (
        line for line in QUERY_DOCS.splitlines() if line.startswith(f"| `{name}` |")
    )
    return line.split("|")[-2].strip().split(", ")


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, results, connection):
    result, arrow_table = results[name].result()
    assert result.columns == get_documented_columns(name)
    plan = get_physical_plan(result)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
    if has_sql(name):
        assert_matches_sql(arrow_table, connection, load_sql(name))
