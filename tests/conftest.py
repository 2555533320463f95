"""Shared fixtures for the Spark session and test data."""

import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from fareline.session import changed_setting, create_spark_session
from fareline.sources.tables import DataFolder
from fareline.sources.warehouse import Warehouse
from tests import samples


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder below TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # Tests check stage input metrics, so Spark must not evict stages in the middle of a test.
        "spark.ui.retainedStages": "100000",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to catch code that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with create_spark_session("local[*]", settings) as session:
        yield session


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the directory of the synthetic city dataset at the selected scale."""
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")))


@pytest.fixture(scope="session")
def data(spark, data_dir):
    return DataFolder(spark, data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, duplicates, ties and unparseable text."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes rows to a new directory, defaulting to three zones and otherwise empty tables."""

    def write_tables(**rows_by_table):
        return samples.write_tables(
            tmp_path_factory.mktemp("tables"),
            **({"taxi_zones": samples.ZONES} | rows_by_table)
        )

    return write_tables


@pytest.fixture
def warehouse(tmp_path):
    return Warehouse(str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    with ExitStack() as stack:

        def override_settings(settings):
            for key, value in settings.items():
                stack.enter_context(changed_setting(spark, key, value))

        yield override_settings


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows its tasks read from storage."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_input_records(action):
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_records


@pytest.fixture
def binned_trees_only(monkeypatch):
    """Fails a test that fits trees from feature vectors, which holds every one-hot slot of every row."""
    for regressor_class in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(
            regressor_class,
            "_fit",
            lambda *_: pytest.fail("Trees were fitted from feature vectors"),
        )
