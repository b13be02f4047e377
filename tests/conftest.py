import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))



def data_dir(scale: str) -> str:
    """Folder of one scale of the source tables, under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from monedero.session import build_session

    session = build_session(
        "local[8]",
        app_name="monedero-tests",
        shuffle_partitions=8,
        checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
