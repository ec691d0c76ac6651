import pytest

from litlode import session
from tests.brute_force import ExpectedResults
from tests.files import sample_folder
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
    }
    spark = session.build_session("local[4]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Return brute-force expected results for the edge-case tables written to `odd.data_dir`."""
    return ExpectedResults(write_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def sample():
    """Return brute-force expected results for 1,000 sample articles and their related tables."""
    return ExpectedResults(sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def large_sample():
    """Like `sample` but ten times larger, for model quality tests that need more training data."""
    return ExpectedResults(sample_folder("sf0.1"))


@pytest.fixture
def nothing_is_small(spark):
    """Force every operator onto the code path for inputs too large to broadcast or fit in a single task."""
    settings = {
        session.BROADCAST_BYTES.key: 0,
        session.SORT_SLICE_ROWS.key: 7,
        session.SEARCH_TILE_ROWS.key: 16,
        session.MATRIX_TILE_ENTRIES.key: 400,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
