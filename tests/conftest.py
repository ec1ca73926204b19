import tempfile

import pytest

from plantpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="plantpulse-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plantpulse-tests-"))
    yield session
    session.stop()
