"""Shared fixtures. Set ``TEST_DATA_DIR`` to the folder containing sf0.001, sf0.01 and sf0.1."""

import pytest

from tallyhouse.sources.warehouse import Warehouse
from tests.support import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
