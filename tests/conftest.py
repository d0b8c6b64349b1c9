import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import made_up, odd_tables
from tickerpulse.plans.inputs import Inputs
from tickerpulse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Generated code is short-lived in tests, so the JVM's C1 compiler is sufficient.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Differs from both UTC and New York, and has a DST gap on 1 October 2023, in the middle of the sample data.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(spark, samples, tmp_path_factory) -> dict[str, Path]:
    """Return a directory with all input tables for each dataset: 'sample', 'odd' (edge cases) and 'empty'."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(edge_case_dir)
    for table in made_up.TABLE_SCHEMAS:
        made_up.append_rows(empty_dir, table, [])
    return {"sample": samples / "sf0.01", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="session")
def words(spark, tmp_path_factory) -> Inputs:
    """Return the `made_up` lookup tables: stop words, symbols, lexicon and modifiers."""
    lookup_dir = tmp_path_factory.mktemp("words")
    made_up.write_lookup_tables(lookup_dir)
    return Inputs(spark, lookup_dir)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run the selected cases of a parametrized test concurrently, since one small job leaves most cores idle.

    Yields a function that submits a check for each case and returns the futures, keyed by parameter values.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test: Callable, check: Callable) -> dict[frozenset, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test
        ]
        return {frozenset(case.values()): pool.submit(check, **case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
