"""Compare each query with its DuckDB SQL equivalent on generated, dirty and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from creaseline.duckdb_sql import STATEMENT_FILES, statement
from creaseline.queries import QUERIES
from creaseline.schemas import INPUT_TABLES
from tests.records import assert_same_table, write_input_folder

QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENT_FILES]


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def folder(request, awkward_dir, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_input_folder(tmp_path_factory.mktemp("empty"))
    return (
        awkward_dir
        if request.param == "awkward"
        else str(request.getfixturevalue("data_root") / "sf0.01")
    )


@pytest.fixture(scope="module")
def duck(folder):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield futures for the selected queries, run concurrently because one query on small tables leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_returns_what_its_sql_states"
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(lambda query: query(spark, folder).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_returns_what_its_sql_states(results, duck, name):
    assert_same_table(
        results[name].result(), duck.sql(statement(name)).to_arrow_table()
    )
