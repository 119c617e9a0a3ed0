"""Shared fixtures: one local Spark session and the folders of sample tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
sample folders.
"""

import os
import tempfile

import pytest

from parcelkit.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="parcelkit-test-")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return data_dir("sf0.01")
