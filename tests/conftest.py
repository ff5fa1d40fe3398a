"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from homeroom.plans.training import fit_boosted_trees
from homeroom.session import start_session
from homeroom.sources.storage import Folder
from tests.sample_tables import messy_tables, write_tables


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Return the data directory for a school network with 100 students."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def network_dir():
    """Return the data directory for a school network with 1,000 students."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the data directory for a school network with 10,000 students."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows as source tables and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def configure(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_settings.items():
        spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def run_with_stops(monkeypatch):
    """Retry a job to completion, injecting one crash just before each marker write or commit."""
    original_add_text = Folder.add_text
    crash_points = set()

    def crash_on_first_write(folder, name, text=""):
        if (folder.path, name) not in crash_points:
            crash_points.add((folder.path, name))
            raise SimulatedCrash
        original_add_text(folder, name, text)

    def run_with_retries(job):
        for attempt in range(20):
            assert len(crash_points) == attempt, "the job failed without being stopped"
            with suppress(SimulatedCrash, StreamingQueryException):
                result = job()
                assert attempt >= 2
                return result
        raise AssertionError("the job never finished")

    monkeypatch.setattr(Folder, "add_text", crash_on_first_write)
    return run_with_retries


@pytest.fixture(scope="session")
def fit(spark, network_dir, tmp_path_factory):
    """Fit the full model on ``network_dir`` once per session and return its path and tree summary."""
    path = str(tmp_path_factory.mktemp("fit") / "model")
    return path, fit_boosted_trees(spark, network_dir, output=path).toPandas()


@pytest.fixture(scope="session")
def model_path(fit):
    return fit[0]
