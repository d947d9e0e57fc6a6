import duckdb
import pytest

from carryover.llm import queries, statements
from tests.support import to_multiset, collect_rows

REFERENCE_SQL = {
    queries.find_near_duplicates: statements.NEAR_DUPLICATE_CLASSES_SQL,
    queries.remove_repeated_passages: statements.REMOVED_PASSAGES_SQL,
    queries.search_exactly: statements.HIGHEST_INNER_PRODUCTS_SQL,
    queries.archive_pages: statements.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "embeddings"):
            conn.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        result = conn.sql(REFERENCE_SQL[query])
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    actual = collect_rows(query(spark, corpus))
    assert list(actual[0]) == list(expected[0])
    assert to_multiset(actual) == to_multiset(expected)
