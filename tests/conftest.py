import pytest

from starmart.session import build_session
from tests import made_up
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return made_up.write_folder(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return made_up.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes the given rows to a data folder, leaving all other tables empty."""
    return lambda **tables: made_up.write_folder(
        tmp_path_factory.mktemp("tables"), **tables
    )
