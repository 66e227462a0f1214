"""Fixtures for the corpus tests."""

import os

import pytest

from tests.support import NO_BROADCAST_SETTINGS, settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield
