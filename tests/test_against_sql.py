"""Compare every job, stream and report that has a SQL equivalent with its reference query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from chaintrail import analytics, plans, streaming
from chaintrail.operators.slices import SLICE_ROWS_SETTING
from tests.generated import generate_random_tables
from tests.support import assert_same_rows, run_sql, settings, write_tables

# Force small inputs through the large-input code paths: skewed-key handling and shuffle joins.
LARGE_INPUT_CONF = {SLICE_ROWS_SETTING: 4, "spark.sql.autoBroadcastJoinThreshold": -1}


def discover_sql_queries():
    """Yield (function, SQL) for each public function with a matching SQL constant in its package."""
    for package in (plans, analytics, streaming):
        statements = vars(importlib.import_module(f"{package.__name__}.sql"))
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, query in vars(module).items():
                defined_in_module = (
                    getattr(query, "__module__", None) == module.__name__
                )
                if (
                    defined_in_module
                    and not name.startswith("_")
                    and name.upper() in statements
                ):
                    yield pytest.param(query, statements[name.upper()], id=name)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def kind(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(kind, medium_dir, tmp_path_factory):
    if kind == "sample":
        return medium_dir
    tables = generate_random_tables(seed=1) if kind == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(kind), tables)


@pytest.fixture(scope="module")
def results(request, spark, kind, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    queries = dict.fromkeys(item.callspec.params["query"] for item in tests)
    with settings(
        spark, LARGE_INPUT_CONF if kind == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {
            q: pool.submit(lambda query: query(spark, data_dir).toArrow(), q)
            for q in queries
        }


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(results, kind, data_dir, query, sql):
    result = results[query].result()
    expected = run_sql(data_dir, sql)
    assert result.column_names == expected.column_names
    assert expected.num_rows or kind == "empty"
    assert_same_rows(result, expected)
