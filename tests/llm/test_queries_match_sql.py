"""Tests that the exact corpus queries match naive SQL reference implementations."""

import pytest

from demandkit.llm import equivalent_sql, queries
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    queries.near_duplicate_groups: equivalent_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passages: equivalent_sql.REPEATED_PASSAGES_SQL,
    queries.repeated_bytes: equivalent_sql.REPEATED_BYTES_SQL,
    queries.nearest_vectors: equivalent_sql.NEAREST_VECTORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)
