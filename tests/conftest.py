"""Shared Spark session and season dataset fixtures, and support for the `side_by_side` marker.

On small datasets, Spark's runtime is dominated by single-threaded query planning. Tests marked `side_by_side` are
therefore submitted to a thread pool at session start. They may use only the session-scoped fixtures in this file.
"""

import inspect
import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchside.session import HEAVY_KEY_ROWS, build_session
from tests.odd_season import write_edge_case_season
from tests.worked_season import write_worked_example_season

pytest.register_assert_rewrite("tests.comparing")

_THREADS = 8
_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def new_folder(tmp_path_factory) -> Callable[[], Path]:
    """Return a factory that creates an empty temporary directory on each call."""
    root = tmp_path_factory.mktemp("folders")
    return lambda: Path(tempfile.mkdtemp(prefix="test", dir=root))


@pytest.fixture(scope="session")
def spark(new_folder) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(new_folder()),
        "spark.driver.memory": "8g",
        # Little code in these tests runs long enough to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Return a session that forces the code paths for large, skewed data and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_ROWS, "15")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_season(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_season(samples) -> str:
    """Return the path to a season with enough matches to evaluate model accuracy."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def odd_season(new_folder) -> str:
    return write_edge_case_season(new_folder())


@pytest.fixture(scope="session")
def worked_season(new_folder) -> str:
    return write_worked_example_season(new_folder())


@pytest.fixture(scope="session")
def seasons(
    spark, strained_spark, sample_season, large_season, odd_season
) -> dict[str, tuple[SparkSession, str]]:
    """Map each season name to its Spark session and data directory."""
    return {
        "sample": (spark, sample_season),
        "large": (spark, large_season),
        "odd": (strained_spark, odd_season),
    }


@pytest.fixture(scope="session", autouse=True)
def _run_side_by_side(request) -> Iterator[None]:
    pool = ThreadPoolExecutor(_THREADS)
    for item in request.session.items:
        if item.get_closest_marker("side_by_side"):
            params = item.callspec.params if hasattr(item, "callspec") else {}
            fixture_names = (
                inspect.signature(item.obj).parameters.keys() - params.keys()
            )
            kwargs = params | {
                name: request.getfixturevalue(name) for name in fixture_names
            }
            item.stash[_OUTCOME_KEY] = pool.submit(item.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the result of a test submitted to the thread pool instead of running it again."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
