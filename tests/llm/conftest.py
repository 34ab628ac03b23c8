"""Fixture for the largest sample tables, which have enough labels for training."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
