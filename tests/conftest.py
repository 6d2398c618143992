"""Fixtures for the shared Spark session and the sample data directories."""

import os

import pytest

from tests import odd_tables
from tests.support import SMALL_ENSEMBLES
from tillcast.models.training import ModelSettings
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory with views, models and requests, but empty order and prediction tables."""
    empty_tables = ("order_export", "export_files", "order_history", "prediction_log")
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def small_ensembles(monkeypatch):
    """Patch in smaller ensembles for code that does not accept model settings."""
    monkeypatch.setattr(
        ModelSettings, "estimator", staticmethod(SMALL_ENSEMBLES.estimator)
    )
