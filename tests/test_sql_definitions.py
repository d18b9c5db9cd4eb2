"""Tests that each exact query matches its SQL definition on sample, edge-case and empty tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from mailtally import catalog
from mailtally.session import session_settings
from tests.compare import assert_matches_sql
from tests.samples import write_data_folder

QUERIES = catalog.all_queries()
DEFINITIONS = catalog.sql_definitions()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, data_root, odd_dir, tmp_path_factory) -> Iterator[str]:
    if request.param == "sample":
        yield str(data_root / "sf0.01")
    elif request.param == "empty":
        yield write_data_folder(tmp_path_factory.mktemp("empty"), {})
    else:
        # Some edge-case timestamps fall in this time zone's spring DST gap.
        with session_settings(
            spark, {"spark.sql.session.timeZone": "America/New_York"}
        ):
            yield odd_dir


@pytest.fixture(scope="module")
def check(request, spark, data_dir) -> Iterator[Callable[[str], Future]]:
    """Run the selected queries concurrently, since one small query leaves most cores idle."""

    def check_query(name: str) -> None:
        result = QUERIES[name](spark, data_dir)
        if name in DEFINITIONS:
            assert_matches_sql(result, DEFINITIONS[name], data_dir)
        else:
            result.collect()

    tests = [item for item in request.session.items if item.module is request.module]
    selected_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(check_query, name) for name in selected_names}
        yield futures.get
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(check, name):
    check(name).result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_query_without_definition_completes(check, name):
    check(name).result()
