"""Tests that every query with reference SQL returns the same rows and types as DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from labelmend.queries.catalog import get_all_queries, get_reference_sql
from labelmend.queries.reconciliation import reconcile_predictions
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, tables, dirty_copies, odd_tables, empty_tables, query
):
    def check_query(folder):
        try:
            result_df = query(spark, folder)
            assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))
            assert_matches_sql(result_df, get_reference_sql(query), folder)
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    folders = [tables, *dirty_copies, odd_tables]
    if query is not reconcile_predictions:
        folders.append(empty_tables)
    with ThreadPoolExecutor() as executor:
        list(executor.map(check_query, folders))


def test_reconcile_raises_without_prediction_files(spark, empty_tables):
    with pytest.raises(
        FileNotFoundError, match="No prediction file starts with 'cat_pred'"
    ):
        reconcile_predictions(spark, empty_tables)


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE) == list(
        get_all_queries()
    )
