import os

import pytest


@pytest.fixture(scope="session")
def small(data_dir):
    """The folder of the small test tables."""
    return os.path.join(data_dir, "sf0.001")
