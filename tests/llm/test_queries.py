"""Check the predefined corpus queries against their reference SQL."""

import duckdb
import pytest

from aerogrid.llm import queries
from aerogrid.sources.tables import table_path
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.similar_documents,
        queries.archived_pages,
        queries.similar_embeddings,
        queries.benchmark_leaks,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(sample_dir, name)}'"
        )
    result = query(spark, sample_dir).toArrow()
    assert_matches_sql(result, connection, queries.get_reference_sql(query.__name__))
