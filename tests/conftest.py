"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from siteledger import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, which the optimising JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Checksum files would double the file operations, which dominate run time on a local disk.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the 300-site dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the path to the sample dataset with nulls, duplicates and misfiled reports; skip if missing."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return (
        folder
        if os.path.isdir(folder)
        else pytest.skip("TEST_DATA_DIR has no odd tables")
    )


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the 3,000-site dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session", params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def pages_in_plan(monkeypatch):
    """Skip materializing a schedule's pages so that its query plan includes the underlying scan."""
    monkeypatch.setattr(
        "siteledger.plans.joins.broadcast_if_small", lambda pages: pages
    )


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf
