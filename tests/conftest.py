"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder comes from the TEST_DATA_DIR environment variable; it holds
``sf0.001``, ``sf0.01`` and ``sf0.1`` sub-folders of Parquet tables.
"""

import os
import tempfile

import pytest

from platewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="platewise-tests-")
    session = build_session("local[4]", "platewise-tests", shuffle_partitions=8, extra={
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01"])
def base(request, data_root):
    return os.path.join(data_root, request.param)
