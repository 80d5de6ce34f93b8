"""Check that every query with an exact result matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from railtally.cli import named_queries
from railtally.statements import statement, list_statement_names
from tests.comparing import assert_same_rows, open_archive

QUERIES = named_queries()
QUERY_NAMES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())
ARCHIVES = ("sample_archive", "awkward_archive", "empty_archive")

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module", params=QUERY_NAMES_WITH_SQL)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def answers(spark, request, name):
    """Return a future with the query's rows and physical plan for each archive.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def run_query(archive_dir):
        result_df = QUERIES[name](spark, archive_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with ThreadPoolExecutor() as pool:
        return {
            archive: pool.submit(run_query, request.getfixturevalue(archive))
            for archive in ARCHIVES
        }


@pytest.mark.parametrize("archive", ARCHIVES)
def test_query_matches_reference_sql(request, name, answers, archive):
    actual, plan = answers[archive].result()
    database = open_archive(request.getfixturevalue(archive))
    assert_same_rows(actual, database.sql(statement(name)).to_arrow_table())
    assert actual.num_rows > 0 or archive == "empty_archive"
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
