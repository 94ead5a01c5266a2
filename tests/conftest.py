"""Fixtures for the session, the data folders, planned crashes and hand-fed streams."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from candlemill.plans.registry import Plan
from candlemill.session import build_session
from tests.awkward import write_edge_case_tables
from tests.compare import get_physical_plan
from tests.crashes import CrashInjector
from tests.rows import ManualFeed, TempPaths, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A zone with a half-hour UTC offset and DST exposes any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("candlemill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_ahead(request, spark):
    """Yield a helper that submits ``job`` for each value of a parameter in the selected tests.

    A job on small tables leaves most cores idle, so running concurrently is several times faster.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_jobs(param_name: str, job: Callable) -> dict[object, Future]:
        tests = (
            item for item in request.session.items if param_name in item.fixturenames
        )
        values = dict.fromkeys(item.callspec.params[param_name] for item in tests)
        return {value: pool.submit(job, value) for value in values}

    yield submit_jobs
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def plan_runs(spark, run_ahead, data_dir) -> dict[object, Future]:
    def run_plan(plan: Plan) -> tuple[DataFrame, pa.Table]:
        df = plan(spark, data_dir)
        return df, df.toArrow()

    return run_ahead("plan", run_plan)


@pytest.fixture
def result(plan_runs, plan) -> pa.Table:
    """Return the output of the test's ``plan`` for ``data_dir``."""
    return plan_runs[plan].result()[1]


@pytest.fixture
def physical_plan(plan_runs, plan) -> str:
    """Return the Spark physical plan that produced ``result``."""
    return get_physical_plan(plan_runs[plan].result()[0])


@pytest.fixture(scope="session")
def crashes():
    injector = CrashInjector()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("candlemill.sources.table.publish_version", injector.publish)
        yield injector


@pytest.fixture
def paths(tmp_path) -> TempPaths:
    return TempPaths(tmp_path)


@pytest.fixture
def feed(spark, tmp_path) -> ManualFeed:
    return ManualFeed(spark, tmp_path / "feed")
