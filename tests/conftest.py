import pytest

from advertmill import schemas
from advertmill.operators.tagging import Dictionaries
from advertmill.session import build_session, temporary_settings
from advertmill.sources.store import Store
from tests.odd_tables import DICTIONARY_ENTRIES, write_edge_case_tables
from tests.support import create_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Many cluster nodes have no UTF-8 locale, and results must not depend on one.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    return build_session("advertmill-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def dictionaries(spark):
    return Dictionaries(create_df(spark, schemas.DICTIONARIES, DICTIONARY_ENTRIES))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_on_large_data(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield
