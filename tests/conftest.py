"""Shared fixtures: the Spark session and the datasets used to test the named queries."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with a half-hour offset and DST, to expose any dependence on the local time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample dataset, with a few thousand typical rows per table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to the edge-case dataset, with a few hundred rows per table."""
    return awkward_dataset.write(
        tmp_path_factory.mktemp("awkward"), awkward_dataset.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset of empty tables."""
    return awkward_dataset.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    """Dataset path, parametrised over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
