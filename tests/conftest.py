import os
import tempfile

import pytest

from demand_engine.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "demand_engine_tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="demand-engine-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def scale_dir(data_root, scale):
    path = os.path.join(data_root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


def rows(df, order):
    return [r.asDict() for r in df.orderBy(*order).collect()]
