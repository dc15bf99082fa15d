import pytest

from lienbook.llm import queries
from tests.support import assert_frames_equal, run_duckdb


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.near_duplicates])
def test_query_matches_reference_sql(spark, sample_book, query):
    reference_sql = (queries.SQL_FOLDER / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )
    assert_frames_equal(
        query(spark, sample_book), run_duckdb(sample_book, reference_sql)
    )
