import os
from collections.abc import Callable, Iterator
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import EDGE_CASE_ROWS
from tests.tables import write_table
from wardlens.settings import BROADCAST_BYTES, HOT_GROUPS, LOCAL_SORT_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a non-UTC SparkSession, since results must not depend on the time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def landed() -> str:
    """Return the directory of landed tables used to validate results."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in EDGE_CASE_ROWS.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in EDGE_CASE_ROWS:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plans_run_by(spark: SparkSession) -> Callable[[Callable[[], object]], list[str]]:
    """Return a function that runs a job and captures the physical plan of each executed query."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_latest_executions() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    def capture_plans(job: Callable[[], object]) -> list[str]:
        last_id = next(
            (execution.executionId() for execution in iter_latest_executions()), -1
        )
        job()
        new_executions = takewhile(
            lambda e: e.executionId() > last_id, iter_latest_executions()
        )
        return [execution.physicalPlanDescription() for execution in new_executions]

    return capture_plans


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Lower the size thresholds so that small inputs exercise the cluster-scale code paths."""
    configure(BROADCAST_BYTES.name, 90)
    configure(HOT_GROUPS.name, 1)
    configure(LOCAL_SORT_ROWS.name, 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 2)


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default thresholds and once with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
