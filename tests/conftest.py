from __future__ import annotations

import os
import shutil
import uuid
from pathlib import Path

import pytest

from shapegrid.queries.inputs import Inputs
from shapegrid.runtime import start_session
from tests import made_up
from tests.support import enable_crash_injection, lower_size_limits

FAST_JVM_OPTIONS = "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:MetaspaceSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Thousands of tiny stages run fastest with a small heap and only the C1 JIT compiler.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results are defined in UTC regardless of the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_folder(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {name: table.slice(0, 0) for name, table in made_up.odd_tables().items()}
    return made_up.write_folder(
        tmp_path_factory.mktemp("empty"),
        {**tables, "projection_vectors": made_up.vectors()},
    )


@pytest.fixture(scope="session")
def new_odd_index(spark, odd_dir):
    """Return a factory that copies a prebuilt index of the edge-case dataset and returns the copy's path."""
    index_path = Inputs(spark, odd_dir).stored_index().store.path
    return lambda: shutil.copytree(index_path, f"{index_path}-{uuid.uuid4().hex}")


@pytest.fixture(scope="session", autouse=True)
def crashes():
    with pytest.MonkeyPatch.context() as patch:
        enable_crash_injection(patch)
        yield


@pytest.fixture
def tight_limits(monkeypatch):
    lower_size_limits(monkeypatch)
