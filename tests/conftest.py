import os

import pytest

from reservelake.plans.lake import Lake
from reservelake.queries.inputs import TABLE_SCHEMAS
from reservelake.session import CHECKPOINT_DIR_KEY, build_session
from tests.building import StageFolder, create_external_raw_table

# The tests run many short jobs, which are fastest with the C1 JIT compiler and the parallel GC.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("work")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Mimic a cluster, where executors can't import the library from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stage(spark, tmp_path):
    return StageFolder(spark, tmp_path / "stage")


@pytest.fixture
def raw_results(spark, tmp_path):
    return create_external_raw_table(
        spark, tmp_path / "results", TABLE_SCHEMAS["actuarial_results"]
    )


@pytest.fixture
def raw_metadata(spark, tmp_path):
    return create_external_raw_table(
        spark, tmp_path / "metadata", TABLE_SCHEMAS["run_metadata"]
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins, as if every table were too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
