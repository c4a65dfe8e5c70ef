from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pitchlake.session import build_session
from tests.support.query_runs import QueryRun, capture_write_plans, run_query
from tests.support.tangled import write_fuzz_dataset

_RESULT_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR that whole queries are run on",
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the result of a test that was started in the background instead of running it again."""
    if _RESULT_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_RESULT_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the dataset paths: 'supplied' is realistic data; 'tangled' is fuzz data, mostly nulls, duplicates and conflicts."""
    return {
        "supplied": os.path.join(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
        ),
        "tangled": write_fuzz_dataset(tmp_path_factory.mktemp("tangled")),
    }


@pytest.fixture(scope="session", autouse=True)
def query_runs(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future[QueryRun]]]:
    """Run each query used by the selected tests once per dataset.

    Small Spark jobs leave most cores idle, so the queries are submitted to a thread pool at session start.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if {"name", "data"} <= set(item.fixturenames)
    ]
    data_dirs = request.getfixturevalue("data_dirs") if test_params else {}
    pool = ThreadPoolExecutor(4)
    with capture_write_plans():
        yield {
            (name, dataset): pool.submit(
                run_query,
                spark,
                name,
                data_dirs[dataset],
                as_if_large=dataset == "tangled",
            )
            for name, dataset in dict.fromkeys(
                (params["name"], params["data"]) for params in test_params
            )
        }
        pool.shutdown(cancel_futures=True)
