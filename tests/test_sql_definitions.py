"""Test that each query with a SQL definition returns the same columns, types and rows as that SQL."""

import importlib
import inspect
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import martforge
from martforge.sql_definitions import has_sql, sql_for_query
from tests.support.compare import assert_same_table, run_sql

PACKAGE = Path(martforge.__file__).parent
ALL_QUERIES = [
    function
    for path in sorted(PACKAGE.glob("*/queries.py"))
    if path.parent.name != "llm"
    for module in [importlib.import_module(f"martforge.{path.parent.name}.queries")]
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]
SQL_QUERIES = list(filter(has_sql, ALL_QUERIES))


@pytest.fixture(scope="module")
def results(request, spark, any_folder) -> Iterator[dict[Callable, Future]]:
    """Run the selected queries concurrently; serial execution would leave most cores idle on tables this small."""

    def run_query(query: Callable) -> pa.Table:
        return query(spark, any_folder).toArrow()

    selected_queries = [
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(run_query, query)
            for query in SQL_QUERIES
            if query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(query, results, any_folder):
    assert_same_table(
        results[query].result(), run_sql(any_folder, sql_for_query(query))
    )


def test_every_sql_file_is_used():
    sql_files = list(PACKAGE.glob("*/sql/*.sql"))
    sources = [
        path.read_text(encoding="utf-8")
        for path in (*sql_files, *Path(__file__).parent.glob("*.py"))
    ]
    referenced_names = set(re.findall(r"\w+", " ".join(sources))) | {
        query.__name__ for query in SQL_QUERIES
    }
    assert [path.name for path in sql_files if path.stem not in referenced_names] == []


def test_docs_list_every_query_with_its_docstring():
    docs = (PACKAGE.parent / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [
        query
        for query in ALL_QUERIES
        if f"`{query.__name__}`: {query.__doc__}" not in docs
    ] == []
