"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from boletim.operators.joins import BROADCAST_SETTING, HOT_KEY_SETTING
from boletim.session import CHECKPOINT_SETTING, build_session
from boletim.sources.csv_files import SPLIT_SIZE_SETTING
from boletim.warehouse.buckets import BUCKET_SETTING
from boletim.warehouse.catalog import create_scratch_warehouse
from boletim.warehouse.staging import SHARD_SETTING
from tests.support.awkward import write_edge_case_tables

EDGE_CASE_DATASET = "awkward"
ODD = "odd"

# Low thresholds let a few hundred rows exercise the code paths meant for large datasets.
LARGE_SCALE_SETTINGS = {
    BROADCAST_SETTING: "3",
    BUCKET_SETTING: "100",
    HOT_KEY_SETTING: "3",
    SPLIT_SIZE_SETTING: "150",
    SHARD_SETTING: "800",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help=f"folders of TEST_DATA_DIR that whole jobs run on; `{EDGE_CASE_DATASET}` is made by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        # Prefer the dataset with injected nulls and duplicates if it exists, as it is the harder case.
        has_dirty_dataset = Path(os.environ["TEST_DATA_DIR"], ODD).is_dir()
        default_datasets = (
            f"{ODD if has_dirty_dataset else 'sf0.01'},{EDGE_CASE_DATASET}"
        )
        dataset_names = metafunc.config.getoption("--tables", None) or default_datasets
        metafunc.parametrize("data_dir", dataset_names.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Four cores, with one retry per task.
        "local[4,2]",
        {
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark config: `with settings({...})`."""

    @contextmanager
    def override_settings(overrides):
        original_values = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_values.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def as_if_large(settings):
    with settings(LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def given_tables():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return str(write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET)))


@pytest.fixture
def data_dir(request):
    if request.param != EDGE_CASE_DATASET:
        return str(request.getfixturevalue("given_tables") / request.param)
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def warehouse(spark):
    return create_scratch_warehouse(spark)
