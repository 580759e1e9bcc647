from __future__ import annotations

import pytest

from tests.made_up import generate_edge_case_tables
from tests.support import create_local_session, write_extract
from tierhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, ties, duplicates and hot keys."""
    return write_extract(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"), {})
