import os
import tempfile

import pytest

from marquee.session import local_session


def data_dir(name: str) -> str:
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"test tables {name} are not present")
    return path


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="marquee-llm-tests-")
    session = local_session("marquee-llm-tests", cores=4, checkpoint_dir=folder, shuffle_partitions=4)
    yield session
    session.stop()
