import os
import tempfile

import pytest

from macropanel.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="macropanel-tests", conf={"spark.driver.memory": "4g"})
    session.conf.set("macropanel.output.dir", tempfile.mkdtemp(prefix="macropanel-out-"))
    yield session
