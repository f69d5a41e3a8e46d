import pytest
from pyspark.sql import SparkSession

from shelfwash.session import start_session
from shelfwash.warehouse.catalog import Warehouse
from tests import made_up_data
from tests.support import get_dataset_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Start a local session in a time zone with daylight saving to expose UTC assumptions."""
    return start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.for_one_run(spark)


@pytest.fixture(scope="session")
def given_data() -> str:
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return made_up_data.write(
        made_up_data.generate_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up_data.write({}, tmp_path_factory.mktemp("empty"))
