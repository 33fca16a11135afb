import os

import pytest

from fitmill.session import build_session
from fitmill.sinks.run_folder import RunFolder
from tests import made_up
from tests.helpers import read_input_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # A half-hour offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "+05:30",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the folder containing the input tables at three scale factors."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the tables"
    )


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_tables(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables(spark, small_tables, tmp_path_factory):
    """Write small tables of edge-case rows, along with the stored model weights."""
    weight_tables = {
        name: read_input_rows(small_tables, name)
        for name in ("model_weights", "backbone_weights")
    }
    return write_tables(
        tmp_path_factory.mktemp("odd"), **weight_tables, **made_up.tables()
    )


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, tmp_path):
    return RunFolder(spark, f"{tmp_path}/run")


@pytest.fixture
def query_run(run, monkeypatch):
    """Redirect query output from scratch space to this test's run folder."""
    monkeypatch.setattr(RunFolder, "scratch", lambda *_: run)
    return run


@pytest.fixture(scope="session")
def salting_spark(spark):
    """Return a session with auto-broadcast disabled, so that joins use the code path for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
