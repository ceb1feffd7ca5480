import pytest
from tests.support import get_data_dir, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session", params=["supplied", "odd"])
def data_dir(request):
    """Parametrize a test over the supplied dataset and a small edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")
