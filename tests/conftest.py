import os
import tempfile

import pytest

from tickfeatures.session import ensure_checkpoint_dir, local_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tickfeatures-tests")
    scratch = tempfile.mkdtemp(prefix="tickfeatures-tests-")
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    session.conf.set("tickfeatures.output.dir", os.path.join(scratch, "output"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
