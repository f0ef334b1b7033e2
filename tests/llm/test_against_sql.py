"""Check queries that can be expressed in SQL against their reference statements."""

import pytest

from siteledger.llm import queries, queries_sql
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    queries.exact_neighbours: queries_sql.INTEGER_NEIGHBOURS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.phrase_collocations: queries_sql.COLLOCATIONS,
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder) > 0
