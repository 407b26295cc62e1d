import pytest

from swapmeet.llm import queries
from tests.compare import to_multiset, run_sql

DEFINITIONS = {
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
}


@pytest.mark.concurrent
@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_sql_definition(spark, data_root, query):
    actual = query(spark, f"{data_root}/sf0.01")
    expected = run_sql(DEFINITIONS[query], data_root / "sf0.01")
    assert actual.columns == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
