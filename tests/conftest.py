import inspect
import os
import tempfile
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from swapmeet.session import session_builder
from swapmeet.sources.dataset import TABLE_SCHEMAS
from tests.tables import add_rows, make_low_cardinality_tables

_MAX_CONCURRENT_TESTS = 4
_outcomes: dict[pytest.Item, Future] = {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a non-UTC time zone to expose time zone assumptions."""
    settings = {
        "spark.driver.host": "127.0.0.1",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = (
        session_builder("swapmeet-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_sets(data_root, tmp_path_factory) -> dict[str, str]:
    """Map names to paths for the sample datasets and two generated datasets."""
    generated = {
        "crowded": make_low_cardinality_tables(seed=1),
        "empty": {table: [] for table in TABLE_SCHEMAS},
    }
    samples = {name: str(data_root / name) for name in ("sf0.001", "sf0.01", "sf0.1")}
    return samples | {
        name: add_rows(tmp_path_factory.mktemp(name), **tables)
        for name, tables in generated.items()
    }


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all selected cases of a test marked ``concurrent`` in a thread pool when the first case is called.

    On small tables, single-threaded query planning dominates runtime, so this makes the suite several
    times faster. All cases share the first case's fixtures, but each passes or fails independently.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if pyfuncitem not in _outcomes:
        cases = [
            case
            for case in pyfuncitem.session.items
            if case.function is pyfuncitem.function
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_TESTS) as pool:
            _outcomes.update(
                {
                    case: pool.submit(_run_test_case, case, pyfuncitem.funcargs)
                    for case in cases
                }
            )
    _outcomes[pyfuncitem].result()
    return True


def _run_test_case(case: pytest.Function, fixtures: dict) -> None:
    arguments = fixtures | case.callspec.params
    if "tmp_path" in arguments:
        arguments["tmp_path"] = Path(tempfile.mkdtemp(dir=arguments["tmp_path"]))
    case.function(
        **{
            name: arguments[name]
            for name in inspect.signature(case.function).parameters
        }
    )
