"""Check every query that has reference SQL against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from skyledger.queries import discover_queries
from skyledger.sources.schemas import TABLES
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_same_rows, collect_dicts, run_sql, write_tables

QUERIES = discover_queries()


def get_sql_statement(query_name):
    sql_module = import_module(
        QUERIES[query_name].__module__.replace(".queries", ".sql")
    )
    return getattr(sql_module, f"{query_name.upper()}_SQL", None)


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    write_tables(root / "awkward", **generate_edge_case_tables(seed=1))
    write_tables(root / "empty", **{name: [] for name in TABLES})
    return {
        "sample": data_dir / "sf0.01",
        "awkward": root / "awkward",
        "empty": root / "empty",
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected cases concurrently, since each uses only one core on small tables."""

    def run_query(query_name, dataset):
        return collect_dicts(QUERIES[query_name](spark, str(folders[dataset])))

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_query_equals_its_statement"
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_equals_its_statement(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_sql(get_sql_statement(name), folders[tables]),
    )
