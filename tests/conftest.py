"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and the small ``odd`` copy with nulls and repeats next to them).
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from panelforge.session import local_session

    s = local_session(4, shuffle_partitions=8)
    yield s
    s.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small() -> str:
    """The smallest scale folder."""
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(os.path.dirname(_data_root()), "odd")
    if not os.path.isdir(path):
        path = f"{_data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return path


@pytest.fixture(params=["small", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)
