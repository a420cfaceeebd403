import pytest

from playmart import Warehouse, build_session
from tests.awkward_data import generate_edge_case_rows, write_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())
